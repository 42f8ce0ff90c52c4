"""Category selection, product attributes and the category rows.

Category rows are the grain of the category table: price-valid lines of the
chosen categories, one per household, basket and product, the last line in
file order winning when a basket repeats a product.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialcart.functions.prices import valid_price
from trialcart.sources.schemas import PRODUCT_ATTRIBUTES, TRANSACTION_COLUMNS

DEFAULT_CATEGORIES = ("YOGURT",)


def as_list(categories: str | Iterable[str]) -> list[str]:
    return [categories] if isinstance(categories, str) else list(categories)


def category_products(product: DataFrame, categories: str | Iterable[str]) -> DataFrame:
    """Products whose COMMODITY_DESC equals one of the categories exactly (case and spaces matter)."""
    return product.filter(F.col("COMMODITY_DESC").isin(as_list(categories)))


def with_product(lines: DataFrame, product: DataFrame, how: str = "left") -> DataFrame:
    """Attach the six product attributes by PRODUCT_ID."""
    return lines.join(product.select("PRODUCT_ID", *PRODUCT_ATTRIBUTES), "PRODUCT_ID", how)


def category_lines(lines: DataFrame, product: DataFrame, categories: str | Iterable[str] = DEFAULT_CATEGORIES) -> DataFrame:
    """Lines of the categories with their product attributes; lines without a product row drop out.

    The product side is filtered before the join, so the scan of the product
    table pushes the category predicate down and the join only carries the
    category's products; AQE broadcasts that side when it is measured small.
    """
    joined = lines.join(category_products(product, categories).select("PRODUCT_ID", *PRODUCT_ATTRIBUTES), "PRODUCT_ID")
    return joined.select(*TRANSACTION_COLUMNS, *PRODUCT_ATTRIBUTES)


def valid_price_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with positive quantity, shelf price and paid price (NULL fails)."""
    return lines.filter(valid_price())


def keep_last(df: DataFrame, keys: Sequence[str], order: str = "ROW_ID") -> DataFrame:
    """One row per key: the whole row with the greatest `order` (NULL keys are equal).

    Written as `max_by` in a grouped aggregation rather than a window, so a
    key holding a large share of the rows is combined map-side before the
    shuffle instead of being sorted in one task.
    """
    others = [c for c in df.columns if c not in keys]
    reduced = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_last"))
    return reduced.select(*[F.col(c) for c in keys], *[F.col(f"_last.{c}").alias(c) for c in others]).select(*df.columns)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the whole row with the least `order` tuple, NULLs sorting last."""
    others = [c for c in df.columns if c not in keys]
    rank = F.struct(*[F.col(c).isNull().alias(f"_null_{i}") for i, c in enumerate(order)],
                    *[F.col(c).alias(f"_key_{i}") for i, c in enumerate(order)])
    reduced = df.groupBy(*keys).agg(F.min_by(F.struct(*others), rank).alias("_first"))
    return reduced.select(*[F.col(c) for c in keys], *[F.col(f"_first.{c}").alias(c) for c in others]).select(*df.columns)


def category_rows(lines: DataFrame, product: DataFrame, categories: str | Iterable[str] = DEFAULT_CATEGORIES) -> DataFrame:
    """Price-valid category lines, one per (household_key, BASKET_ID, PRODUCT_ID), highest ROW_ID kept.

    Repeated basket lines are collapsed without summing them before
    promotions are joined.
    """
    priced = valid_price_lines(category_lines(lines, product, categories))
    return keep_last(priced, ["household_key", "BASKET_ID", "PRODUCT_ID"])


def trim_weeks(df: DataFrame, through_week: int) -> DataFrame:
    """Drop WEEK_NO <= through_week: the under-captured early weeks (12) or the warm-up window (30)."""
    return df.filter(F.col("WEEK_NO") > through_week)


def coupon_lines(df: DataFrame, kind: str = "match") -> DataFrame:
    """Lines with a retailer coupon match (COUPON_MATCH_DISC < 0) or, for kind 'redeemed', a matched
    redemption (CAMPAIGN > 0); NULL fails either test."""
    if kind == "match":
        return df.filter(F.col("COUPON_MATCH_DISC") < 0)
    if kind == "redeemed":
        return df.filter(F.col("CAMPAIGN") > 0)
    raise ValueError(f"unknown coupon line kind {kind!r}")


def sort_rows(df: DataFrame, by: Sequence[str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Multi-key sort with NULLs last in either direction."""
    flags = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    return df.orderBy(*[F.col(c).asc_nulls_last() if up else F.col(c).desc_nulls_last() for c, up in zip(by, flags)])
