"""Coupon redemptions expanded to products and matched to purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def redeemed_products(redemptions: DataFrame, coupon: DataFrame) -> DataFrame:
    """Each redemption paired with every coupon row of the same COUPON_UPC and CAMPAIGN.

    Repeated rows on either side multiply, as in any SQL left join; a
    redemption whose coupon is unknown appears once with NULL PRODUCT_ID.
    """
    return (redemptions.select("household_key", "DAY", "COUPON_UPC", "CAMPAIGN")
            .join(coupon.select("COUPON_UPC", "CAMPAIGN", "PRODUCT_ID"), ["COUPON_UPC", "CAMPAIGN"], "left")
            .select("household_key", "DAY", "COUPON_UPC", "CAMPAIGN", "PRODUCT_ID"))


def with_redemption(lines: DataFrame, redeemed: DataFrame) -> DataFrame:
    """Pair each line with every same-day redemption of its product by its household (fan-out kept)."""
    hits = redeemed.filter(F.col("PRODUCT_ID").isNotNull()).select(
        "household_key", "PRODUCT_ID", "DAY", "COUPON_UPC", "CAMPAIGN")
    return lines.join(hits, ["household_key", "PRODUCT_ID", "DAY"], "left")
