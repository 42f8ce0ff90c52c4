"""Common table expressions for the SQL statements that restate a job's result.

Each job that can be stated in SQL carries a statement (a module-level
constant next to its code) written against the source tables by name.  The
statements are deliberately naive -- windows and joins exactly as the rules
read -- so they act as an independent check of the distributed plans.
"""

from __future__ import annotations


def quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def cat_lines(categories) -> str:
    return f"""cat_lines AS (
  SELECT t.*, p.MANUFACTURER, p.DEPARTMENT, p.BRAND, p.COMMODITY_DESC, p.SUB_COMMODITY_DESC,
         p.CURR_SIZE_OF_PRODUCT
  FROM transaction_data t JOIN product p ON t.PRODUCT_ID = p.PRODUCT_ID
  WHERE p.COMMODITY_DESC IN ({quoted(categories)}))"""


LABELLED = """labelled AS (
  SELECT *,
    (rank() OVER (PARTITION BY household_key, PRODUCT_ID ORDER BY DAY, TRANS_TIME) = 1)
    AND household_key IS NOT NULL AND BASKET_ID IS NOT NULL AND DAY IS NOT NULL AND PRODUCT_ID IS NOT NULL
    AND QUANTITY IS NOT NULL AND SALES_VALUE IS NOT NULL AND STORE_ID IS NOT NULL AND RETAIL_DISC IS NOT NULL
    AND TRANS_TIME IS NOT NULL AND WEEK_NO IS NOT NULL AND COUPON_DISC IS NOT NULL AND COUPON_MATCH_DISC IS NOT NULL
    AND MANUFACTURER IS NOT NULL AND DEPARTMENT IS NOT NULL AND BRAND IS NOT NULL AND COMMODITY_DESC IS NOT NULL
    AND SUB_COMMODITY_DESC IS NOT NULL AND CURR_SIZE_OF_PRODUCT IS NOT NULL AS first_purchase
  FROM cat_lines)"""

PRICED = """priced AS (
  SELECT *,
    (SALES_VALUE - RETAIL_DISC - COUPON_MATCH_DISC) / NULLIF(QUANTITY, 0) AS shelf_price,
    (SALES_VALUE + COUPON_DISC) / NULLIF(QUANTITY, 0) AS paid_price
  FROM labelled),
shares AS (
  SELECT *,
    (shelf_price - paid_price) / NULLIF(shelf_price, 0) + 0.0 AS pct_disc,
    ((-RETAIL_DISC) / NULLIF(QUANTITY, 0)) / NULLIF(shelf_price, 0) + 0.0 AS pct_retail_disc,
    ((-COUPON_DISC - COUPON_MATCH_DISC) / NULLIF(QUANTITY, 0)) / NULLIF(shelf_price, 0) + 0.0 AS pct_coupon_disc,
    ((-COUPON_MATCH_DISC) / NULLIF(QUANTITY, 0)) / NULLIF(shelf_price, 0) + 0.0 AS pct_coupon_match_disc
  FROM priced)"""

ROWS = """valid AS (
  SELECT * FROM shares WHERE QUANTITY > 0 AND shelf_price > 0 AND paid_price > 0),
cat_rows AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY household_key, BASKET_ID, PRODUCT_ID ORDER BY ROW_ID DESC) = 1)"""

PROMO = """promo AS (
  SELECT PRODUCT_ID, STORE_ID, WEEK_NO, display, mailer, count(*) OVER (PARTITION BY PRODUCT_ID, STORE_ID, WEEK_NO) AS records
  FROM causal_data
  QUALIFY row_number() OVER (PARTITION BY PRODUCT_ID, STORE_ID, WEEK_NO ORDER BY ROW_ID DESC) = 1)"""


def elig(categories) -> str:
    return f"""elig AS (
  SELECT DISTINCT ct.household_key, c.PRODUCT_ID, c.CAMPAIGN
  FROM coupon c JOIN campaign_table ct ON c.CAMPAIGN = ct.CAMPAIGN
  WHERE c.COUPON_UPC > 0
    AND c.PRODUCT_ID IN (SELECT PRODUCT_ID FROM product WHERE COMMODITY_DESC IN ({quoted(categories)})))"""


ACTIVE = """act AS (
  SELECT r.ROW_ID, min(e.CAMPAIGN) AS CAMPAIGN, count(*) AS active_count
  FROM cat_rows r
  JOIN elig e ON r.household_key = e.household_key AND r.PRODUCT_ID = e.PRODUCT_ID
  JOIN campaign_desc d ON d.CAMPAIGN = e.CAMPAIGN
  WHERE r.DAY BETWEEN d.START_DAY AND d.END_DAY
  GROUP BY r.ROW_ID),
act_desc AS (
  SELECT a.ROW_ID, a.CAMPAIGN, d.DESCRIPTION, a.active_count
  FROM act a LEFT JOIN campaign_desc d ON a.CAMPAIGN = d.CAMPAIGN)"""

ORDINALS = """ords AS (
  SELECT household_key, AGE_DESC,
    CAST(CASE AGE_DESC WHEN '19-24' THEN 1 WHEN '25-34' THEN 2 WHEN '35-44' THEN 3 WHEN '45-54' THEN 4
         WHEN '55-64' THEN 5 WHEN '65+' THEN 6 END AS INTEGER) AS age_ordinal,
    CAST(CASE INCOME_DESC WHEN 'Under 15K' THEN 10 WHEN '15-24K' THEN 19.5 WHEN '25-34K' THEN 29.5
         WHEN '35-49K' THEN 39.5 WHEN '50-74K' THEN 62 WHEN '75-99K' THEN 87 WHEN '100-124K' THEN 112
         WHEN '125-149K' THEN 137 WHEN '150-174K' THEN 162 WHEN '175-199K' THEN 187 WHEN '200-249K' THEN 224.5
         WHEN '250K+' THEN 250 END AS DOUBLE) AS income_ordinal,
    CAST(CASE HOUSEHOLD_SIZE_DESC WHEN '1' THEN 1 WHEN '2' THEN 2 WHEN '3' THEN 3 WHEN '4' THEN 4
         WHEN '5+' THEN 5 END AS INTEGER) AS hhsize_ordinal
  FROM hh_demographic)"""


def category_ctes(categories, *extra: str) -> str:
    parts = [cat_lines(categories), LABELLED, PRICED, ROWS, *extra]
    return "WITH " + ",\n".join(parts)
