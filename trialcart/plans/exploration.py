"""Exploration jobs: first lines, purchase spans, coupon matches, audits, previews.

These are the data deep dive as distributed jobs over whole tables: how households first meet a product, how often they come
back, how coupons and promotions show up on the lines, and how clean the
lines are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trialcart.functions.prices import price_columns, shelf_price
from trialcart.operators.aggregates import purchase_spans
from trialcart.operators.labels import first_line_flags, first_purchase_lines, first_values
from trialcart.operators.lines import category_lines, coupon_lines
from trialcart.operators.redemptions import redeemed_products, with_redemption
from trialcart.plans import sql_parts as q
from trialcart.sources.tables import RetailTables

SOFT_DRINKS = ("SOFT DRINKS",)
YOGURT = ("YOGURT",)


def line_first_flags(t: RetailTables) -> DataFrame:
    return first_line_flags(t.transactions)


def category_first_lines(t: RetailTables, categories=SOFT_DRINKS, from_week: int = 13,
                         keep_from_week: int = 30) -> DataFrame:
    return first_purchase_lines(category_lines(t.transactions, t.product, categories), from_week, keep_from_week)


def coupon_match_lines(t: RetailTables, categories=SOFT_DRINKS) -> DataFrame:
    """Category lines with a retailer coupon match (COUPON_MATCH_DISC < 0), with shelf price and shares.

    No price filter: a zero quantity gives NULL prices, never an error."""
    lines = coupon_lines(category_lines(t.transactions, t.product, categories), "match")
    cols = price_columns(with_match_share=True)
    return lines.select("ROW_ID", "QUANTITY", shelf_price().alias("shelf_price"),
                        cols["pct_retail_disc"].alias("pct_retail_disc"),
                        cols["pct_coupon_match_disc"].alias("pct_coupon_match_disc"))


def pair_first_values(t: RetailTables, categories=YOGURT) -> DataFrame:
    """Per household and product, the first non-NULL value of each line column in purchase order."""
    lines = category_lines(t.transactions, t.product, categories)
    columns = ["BASKET_ID", "DAY", "TRANS_TIME", "WEEK_NO", "QUANTITY", "SALES_VALUE", "STORE_ID", "RETAIL_DISC",
               "COUPON_DISC", "COUPON_MATCH_DISC", "CURR_SIZE_OF_PRODUCT"]
    return first_values(lines, ["household_key", "PRODUCT_ID"], ["DAY", "TRANS_TIME", "ROW_ID"], columns)


def category_spans(t: RetailTables, categories=SOFT_DRINKS, from_week: int = 13) -> DataFrame:
    lines = category_lines(t.transactions, t.product, categories).filter(F.col("WEEK_NO") >= from_week)
    return purchase_spans(lines)


def new_pairs(t: RetailTables, categories=SOFT_DRINKS, from_week: int = 13, new_from_week: int = 30) -> DataFrame:
    spans = category_spans(t, categories, from_week)
    return (spans.filter(F.col("first_week") >= new_from_week)
            .select("household_key", "PRODUCT_ID", "first_week", "last_week", "lines"))


def redemptions_by_product(t: RetailTables) -> DataFrame:
    return redeemed_products(t.redemptions, t.coupon)


def redemption_matches(t: RetailTables, categories=SOFT_DRINKS) -> DataFrame:
    lines = category_lines(t.transactions, t.product, categories).select("ROW_ID", "household_key", "PRODUCT_ID", "DAY")
    return with_redemption(lines, redeemed_products(t.redemptions, t.coupon)).select(
        "ROW_ID", "household_key", "PRODUCT_ID", "DAY", "COUPON_UPC", "CAMPAIGN")


def sorted_first_rows(t: RetailTables, n: int = 1000) -> DataFrame:
    """The first n lines in purchase order, numbered from 1.

    `orderBy(...).limit(n)` is planned as a top-k (each task keeps its n
    best, the driver merges them); the numbering window then runs over
    those n rows only.
    """
    order = [F.col(c).asc_nulls_last() for c in ("household_key", "PRODUCT_ID", "DAY", "TRANS_TIME")] + [F.col("ROW_ID")]
    top = t.transactions.select("ROW_ID", "household_key", "PRODUCT_ID", "DAY", "TRANS_TIME").orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ROW_ID", "household_key", "PRODUCT_ID",
                      "DAY", "TRANS_TIME")


FIRST_LINE_FLAGS_SQL = """
SELECT ROW_ID, household_key, PRODUCT_ID,
  CAST(CASE WHEN row_number() OVER (PARTITION BY household_key, PRODUCT_ID ORDER BY DAY, ROW_ID) = 1
       THEN 1 ELSE 0 END AS INTEGER) AS first_line
FROM transaction_data"""

FIRST_PURCHASE_LINES_SQL = "WITH " + q.cat_lines(SOFT_DRINKS) + """
SELECT ROW_ID, household_key, PRODUCT_ID, BASKET_ID, DAY, WEEK_NO, TRANS_TIME, QUANTITY, SALES_VALUE
FROM (SELECT *, row_number() OVER (PARTITION BY household_key, PRODUCT_ID ORDER BY DAY, ROW_ID) AS rn
      FROM cat_lines WHERE WEEK_NO >= 13)
WHERE rn = 1 AND WEEK_NO >= 30"""

COUPON_MATCH_LINES_SQL = "WITH " + q.cat_lines(SOFT_DRINKS) + """,
s AS (SELECT *, (SALES_VALUE - RETAIL_DISC - COUPON_MATCH_DISC) / NULLIF(QUANTITY, 0) AS shelf_price
      FROM cat_lines WHERE COUPON_MATCH_DISC < 0)
SELECT ROW_ID, QUANTITY, shelf_price,
  ((-RETAIL_DISC) / NULLIF(QUANTITY, 0)) / NULLIF(shelf_price, 0) + 0.0 AS pct_retail_disc,
  ((-COUPON_MATCH_DISC) / NULLIF(QUANTITY, 0)) / NULLIF(shelf_price, 0) + 0.0 AS pct_coupon_match_disc
FROM s"""

_LINE_KEY = "household_key, BASKET_ID, STORE_ID, DAY, TRANS_TIME, PRODUCT_ID"

REPEATED_BASKET_LINES_SQL = f"""
SELECT * FROM (
  SELECT ROW_ID, {_LINE_KEY}, QUANTITY, SALES_VALUE,
    count(*) OVER (PARTITION BY {_LINE_KEY}) AS copies,
    ROW_ID = max(ROW_ID) OVER (PARTITION BY {_LINE_KEY}) AS is_last
  FROM transaction_data)
WHERE copies > 1"""

DEDUPE_BASKET_LINES_SQL = f"""
SELECT ROW_ID, household_key, BASKET_ID, DAY, PRODUCT_ID, QUANTITY, SALES_VALUE, STORE_ID, RETAIL_DISC,
       TRANS_TIME, WEEK_NO, COUPON_DISC, COUPON_MATCH_DISC
FROM transaction_data
QUALIFY row_number() OVER (PARTITION BY {_LINE_KEY} ORDER BY ROW_ID DESC) = 1"""


def _first_value_sql(col: str) -> str:
    return (f"first({col} ORDER BY DAY, TRANS_TIME, ROW_ID) FILTER (WHERE {col} IS NOT NULL) AS {col}")


FIRST_VALUES_PER_PAIR_SQL = "WITH " + q.cat_lines(YOGURT) + """
SELECT household_key, PRODUCT_ID, """ + ",\n  ".join(_first_value_sql(c) for c in [
    "BASKET_ID", "DAY", "TRANS_TIME", "WEEK_NO", "QUANTITY", "SALES_VALUE", "STORE_ID", "RETAIL_DISC",
    "COUPON_DISC", "COUPON_MATCH_DISC", "CURR_SIZE_OF_PRODUCT"]) + """
FROM cat_lines GROUP BY household_key, PRODUCT_ID"""

PURCHASE_SPANS_SQL = "WITH " + q.cat_lines(SOFT_DRINKS) + """,
s AS (SELECT household_key, PRODUCT_ID, min(WEEK_NO) AS first_week, max(WEEK_NO) AS last_week, count(*) AS lines
      FROM cat_lines WHERE WEEK_NO >= 13 GROUP BY household_key, PRODUCT_ID)
SELECT household_key, PRODUCT_ID, first_week, last_week, lines,
  CAST(CASE WHEN lines > 1 THEN last_week - first_week END AS INTEGER) AS time_lag,
  CASE WHEN lines > 1 THEN CAST(last_week - first_week AS DOUBLE) / lines END AS freq_weeks
FROM s"""

NEW_PAIRS_SQL = "WITH " + q.cat_lines(SOFT_DRINKS) + """
SELECT household_key, PRODUCT_ID, min(WEEK_NO) AS first_week, max(WEEK_NO) AS last_week, count(*) AS lines
FROM cat_lines WHERE WEEK_NO >= 13 GROUP BY household_key, PRODUCT_ID HAVING min(WEEK_NO) >= 30"""

REDEEMED_PRODUCTS_SQL = """
SELECT r.household_key, r.DAY, r.COUPON_UPC, r.CAMPAIGN, c.PRODUCT_ID
FROM coupon_redempt r LEFT JOIN coupon c ON r.COUPON_UPC = c.COUPON_UPC AND r.CAMPAIGN = c.CAMPAIGN"""

REDEMPTION_MATCHES_SQL = "WITH " + q.cat_lines(SOFT_DRINKS) + """,
red AS (SELECT r.household_key, r.DAY, r.COUPON_UPC, r.CAMPAIGN, c.PRODUCT_ID
        FROM coupon_redempt r JOIN coupon c ON r.COUPON_UPC = c.COUPON_UPC AND r.CAMPAIGN = c.CAMPAIGN)
SELECT l.ROW_ID, l.household_key, l.PRODUCT_ID, l.DAY, red.COUPON_UPC, red.CAMPAIGN
FROM cat_lines l LEFT JOIN red
  ON l.household_key = red.household_key AND l.PRODUCT_ID = red.PRODUCT_ID AND l.DAY = red.DAY"""

SORTED_FIRST_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY household_key NULLS LAST, PRODUCT_ID NULLS LAST, DAY NULLS LAST,
                               TRANS_TIME NULLS LAST, ROW_ID) AS INTEGER) AS rank,
       ROW_ID, household_key, PRODUCT_ID, DAY, TRANS_TIME
FROM transaction_data
ORDER BY rank LIMIT 1000"""
