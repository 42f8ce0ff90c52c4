"""Category screening and source-wide counts.

The entry question: which categories have enough volume, and what share of
their lines is a household's first line of a product?
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialcart.operators.aggregates import one_row_join, value_counts
from trialcart.operators.lines import with_product
from trialcart.sources.tables import RetailTables


def category_trial_rates(t: RetailTables) -> DataFrame:
    """Lines and first-line share per COMMODITY_DESC (as stored); unknown products and NULL categories drop out.

    Every household-product pair has exactly one first line, and all lines of
    a pair share its product's category, so a category's first lines number
    its distinct pairs: the share needs no per-line flag and no join back to
    the lines.  The distinct count aggregates per (category, household,
    product) first, combined map-side.
    """
    lined = t.transactions.select("household_key", "PRODUCT_ID").join(
        t.product.select("PRODUCT_ID", "COMMODITY_DESC"), "PRODUCT_ID")
    return (lined.filter(F.col("COMMODITY_DESC").isNotNull())
            .groupBy("COMMODITY_DESC")
            .agg(F.count(F.lit(1)).alias("lines"),
                 (F.count_distinct("household_key", "PRODUCT_ID") / F.count(F.lit(1))).alias("first_share")))


def screen_categories(t: RetailTables, min_lines: int = 40000) -> DataFrame:
    """Categories with at least `min_lines` lines, largest first (ties by name)."""
    return (category_trial_rates(t).filter(F.col("lines") >= min_lines)
            .orderBy(F.col("lines").desc(), F.col("COMMODITY_DESC").asc()))


def line_value_counts(t: RetailTables, column: str = "COMMODITY_DESC") -> DataFrame:
    """Frequencies of one line or product column over lines joined to products (unknown products kept)."""
    return value_counts(with_product(t.transactions, t.product, "left"), column)


def distinct_counts(t: RetailTables) -> DataFrame:
    """Exact distinct counts of the main keys across the sources, as one row.

    Each count is its own small aggregate (combined map-side), and the
    one-row results are joined on a constant; no count holds more than the
    distinct values of one key.
    """
    tx = t.transactions
    unlisted = (tx.select("PRODUCT_ID").distinct().join(t.product.select("PRODUCT_ID"), "PRODUCT_ID", "left_anti")
                .agg(F.count(F.lit(1)).alias("unlisted_products")))
    parts = [
        tx.agg(F.count_distinct("household_key").alias("households"), F.count_distinct("PRODUCT_ID").alias("products"),
               F.count_distinct("BASKET_ID").alias("baskets"), F.count_distinct("STORE_ID").alias("stores")),
        t.product.agg(F.count_distinct("PRODUCT_ID").alias("listed_products")),
        unlisted,
        t.coupon.agg(F.count_distinct("COUPON_UPC").alias("coupons")),
        t.redemptions.agg(F.count_distinct("household_key").alias("redeeming_households")),
        t.campaign_table.agg(F.count_distinct("household_key").alias("targeted_households")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = one_row_join(out, p)
    return out


def approx_distinct_buyers(t: RetailTables, rsd: float = 0.01) -> DataFrame:
    """Per category: exact lines and HyperLogLog++ estimates of distinct households and products.

    With a relative standard deviation of 1% the estimates stay well inside
    5% of the exact counts; the sketches merge map-side, so no task ever
    holds the distinct values themselves.
    """
    lined = t.transactions.join(t.product.select("PRODUCT_ID", "COMMODITY_DESC"), "PRODUCT_ID")
    return (lined.filter(F.col("COMMODITY_DESC").isNotNull())
            .groupBy("COMMODITY_DESC")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("household_key", rsd).cast("double").alias("households_approx"),
                 F.approx_count_distinct("PRODUCT_ID", rsd).cast("double").alias("products_approx")))


CATEGORY_TRIAL_RATES_SQL = """
WITH flagged AS (
  SELECT t.*, CASE WHEN row_number() OVER (PARTITION BY household_key, PRODUCT_ID ORDER BY DAY, ROW_ID) = 1
                   THEN 1 ELSE 0 END AS first_line
  FROM transaction_data t)
SELECT p.COMMODITY_DESC, count(*) AS lines, avg(first_line) AS first_share
FROM flagged f JOIN product p ON f.PRODUCT_ID = p.PRODUCT_ID
WHERE p.COMMODITY_DESC IS NOT NULL
GROUP BY p.COMMODITY_DESC"""

SCREEN_CATEGORIES_SQL = """
WITH flagged AS (
  SELECT t.*, CASE WHEN row_number() OVER (PARTITION BY household_key, PRODUCT_ID ORDER BY DAY, ROW_ID) = 1
                   THEN 1 ELSE 0 END AS first_line
  FROM transaction_data t)
SELECT p.COMMODITY_DESC, count(*) AS lines, avg(first_line) AS first_share
FROM flagged f JOIN product p ON f.PRODUCT_ID = p.PRODUCT_ID
WHERE p.COMMODITY_DESC IS NOT NULL
GROUP BY p.COMMODITY_DESC HAVING count(*) >= 40000
ORDER BY lines DESC, COMMODITY_DESC"""

VALUE_COUNTS_SQL = """
SELECT CAST(p.COMMODITY_DESC AS VARCHAR) AS value, count(*) AS count
FROM transaction_data t LEFT JOIN product p ON t.PRODUCT_ID = p.PRODUCT_ID
WHERE p.COMMODITY_DESC IS NOT NULL
GROUP BY 1 ORDER BY count DESC, value"""

DISTINCT_COUNTS_SQL = """
SELECT
  (SELECT count(DISTINCT household_key) FROM transaction_data) AS households,
  (SELECT count(DISTINCT PRODUCT_ID) FROM transaction_data) AS products,
  (SELECT count(DISTINCT BASKET_ID) FROM transaction_data) AS baskets,
  (SELECT count(DISTINCT STORE_ID) FROM transaction_data) AS stores,
  (SELECT count(DISTINCT PRODUCT_ID) FROM product) AS listed_products,
  (SELECT count(DISTINCT PRODUCT_ID) FROM transaction_data
    WHERE PRODUCT_ID NOT IN (SELECT PRODUCT_ID FROM product WHERE PRODUCT_ID IS NOT NULL)) AS unlisted_products,
  (SELECT count(DISTINCT COUPON_UPC) FROM coupon) AS coupons,
  (SELECT count(DISTINCT household_key) FROM coupon_redempt) AS redeeming_households,
  (SELECT count(DISTINCT household_key) FROM campaign_table) AS targeted_households"""
