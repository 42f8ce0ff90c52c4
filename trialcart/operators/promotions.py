"""In-store display and mailer promotions by product, store and week."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialcart.operators.lines import category_products

PROMO_KEY = ["PRODUCT_ID", "STORE_ID", "WEEK_NO"]


def reduce_promotions(causal: DataFrame) -> DataFrame:
    """One record per (PRODUCT_ID, STORE_ID, WEEK_NO): the last record's codes and the record count.

    Reducing before the join keeps a repeated promotion key from multiplying
    basket lines.
    """
    return (causal.groupBy(*PROMO_KEY)
            .agg(F.max_by(F.struct("display", "mailer"), F.col("ROW_ID")).alias("_last"),
                 F.count(F.lit(1)).alias("records"))
            .select(*PROMO_KEY, F.col("_last.display").alias("display"), F.col("_last.mailer").alias("mailer"),
                    "records"))


def category_promotions(causal: DataFrame, product: DataFrame, categories: str | Iterable[str]) -> DataFrame:
    """Promotion records of the category's products, reduced per key."""
    cat = category_products(product, categories).select("PRODUCT_ID")
    return reduce_promotions(causal.join(cat, "PRODUCT_ID", "left_semi"))


def with_promotion(rows: DataFrame, promotions: DataFrame) -> DataFrame:
    """Attach display and mailer of the line's (PRODUCT_ID, STORE_ID, WEEK_NO); NULL when none.

    `promotions` must already be reduced to one record per key (see
    `reduce_promotions` / `category_promotions`), so a line never repeats.  A
    NULL STORE_ID matches nothing.
    """
    return rows.join(promotions.select(*PROMO_KEY, "display", "mailer"), PROMO_KEY, "left")
