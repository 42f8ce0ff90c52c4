"""Unit prices and discount shares of a basket line.

With S = SALES_VALUE, R = RETAIL_DISC, C = COUPON_DISC, M = COUPON_MATCH_DISC
(discounts stored as negative amounts) and N = QUANTITY:

    shelf_price  = (S - R - M) / N      what the shelf asked per unit
    paid_price   = (S + C) / N          what the household paid per unit
    pct_disc     = (shelf - paid) / shelf
    pct_retail_disc        = (-R / N) / shelf   loyalty-card share
    pct_coupon_disc        = ((-C - M) / N) / shelf   coupon share
    pct_coupon_match_disc  = (-M / N) / shelf   retailer's coupon match share

Division uses `try_divide`, so a zero quantity or shelf price gives NULL
rather than an error (ANSI mode) or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _line():
    return tuple(F.col(c) for c in ("SALES_VALUE", "RETAIL_DISC", "COUPON_DISC", "COUPON_MATCH_DISC", "QUANTITY"))


def shelf_price() -> Column:
    S, R, C, M, N = _line()
    return F.try_divide(S - R - M, N)


def paid_price() -> Column:
    S, R, C, M, N = _line()
    return F.try_divide(S + C, N)


def price_columns(with_match_share: bool = False) -> dict[str, Column]:
    """The price and share columns, each a pure expression of the line's columns."""
    S, R, C, M, N = _line()
    shelf = shelf_price()
    paid = paid_price()
    # Adding 0.0 turns the -0.0 that negated zero discounts produce into 0.0.
    cols = {
        "shelf_price": shelf,
        "paid_price": paid,
        "pct_disc": F.try_divide(shelf - paid, shelf) + 0.0,
        "pct_retail_disc": F.try_divide(F.try_divide(-R, N), shelf) + 0.0,
        "pct_coupon_disc": F.try_divide(F.try_divide(-C - M, N), shelf) + 0.0,
    }
    if with_match_share:
        cols["pct_coupon_match_disc"] = F.try_divide(F.try_divide(-M, N), shelf) + 0.0
    return cols


def valid_price() -> Column:
    """Quantity, shelf price and paid price all positive; NULL fails the test."""
    N = F.col("QUANTITY")
    return F.coalesce((N > 0) & (shelf_price() > 0) & (paid_price() > 0), F.lit(False))
