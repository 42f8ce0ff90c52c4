"""The category table and the rows it is made of.

Grain: one row per (household_key, BASKET_ID, PRODUCT_ID) of the chosen
categories -- price-valid lines, the last line in file order kept.  Each row
carries the first-purchase label, unit prices and discount shares, the
in-store promotion of its product, store and week, the lowest running coupon
campaign that targets the household for the product, and the household's
demographic bands.

Plan shape: the label is computed on all category lines (before the price
filter, so a repeat purchase is never relabelled as a trial) by a grouped
minimum joined back on (pair, DAY, TRANS_TIME); the price filter is a narrow
filter; the basket-level collapse is a grouped `max_by`; promotions are
reduced per key before their join; campaigns are matched from the purchases
(see `operators.campaigns`) and joined back on the unique ROW_ID.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialcart.functions.bands import known_age, ordinal_columns
from trialcart.functions.prices import price_columns, valid_price
from trialcart.operators.aggregates import crosstab_share, means_by_label, one_row_join
from trialcart.operators.campaigns import campaign_eligibility, with_active_campaign
from trialcart.operators.demographics import demographic_levels, household_ordinals
from trialcart.operators.encode import long_levels, vocabulary
from trialcart.operators.labels import with_first_purchase
from trialcart.operators.lines import DEFAULT_CATEGORIES, category_lines, keep_last, trim_weeks
from trialcart.operators.promotions import category_promotions, with_promotion
from trialcart.plans import sql_parts as q
from trialcart.sources.schemas import TRANSACTION_COLUMNS
from trialcart.sources.tables import RetailTables, write_table

ROW_KEY = ["household_key", "BASKET_ID", "PRODUCT_ID"]


def labelled_lines(t: RetailTables, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Category lines (12 line + 6 product columns, ROW_ID) with the model label."""
    return with_first_purchase(category_lines(t.transactions, t.product, categories))


def labelled_rows(t: RetailTables, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Category rows with label and prices: price-valid labelled lines collapsed per basket and product."""
    lines = labelled_lines(t, categories)
    priced = lines.filter(valid_price()).withColumns(price_columns())
    return keep_last(priced, ROW_KEY)


def promoted_rows(t: RetailTables, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Labelled, priced category rows with display and mailer attached."""
    return with_promotion(labelled_rows(t, categories), category_promotions(t.causal, t.product, categories))


def enriched_rows(t: RetailTables, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Promoted rows with the active campaign and the household's ordinal bands."""
    rows = promoted_rows(t, categories)
    rows = with_active_campaign(rows, t.product, t.coupon, t.campaign_desc, t.campaign_table, categories)
    return rows.join(household_ordinals(t.demographics), "household_key", "left")


CATEGORY_FACT_COLUMNS = [
    "ROW_ID", "household_key", "PRODUCT_ID", "BASKET_ID", "DAY", "WEEK_NO", "first_purchase",
    "shelf_price", "paid_price", "pct_disc", "pct_retail_disc", "pct_coupon_disc", "display", "mailer",
    "CAMPAIGN", "DESCRIPTION", "age_ordinal", "income_ordinal", "hhsize_ordinal",
]


def category_facts(t: RetailTables, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """The fixed-width core of the category table (no week cut)."""
    return enriched_rows(t, categories).select(*CATEGORY_FACT_COLUMNS)


def write_category_facts(t: RetailTables, path: str, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Write the category facts as a Parquet table (replacing an earlier run) and return it read back."""
    return write_table(category_facts(t, categories), path)


def model_rows(t: RetailTables, categories=DEFAULT_CATEGORIES, through_week: int = 30) -> DataFrame:
    """Promoted rows after the warm-up cut (WEEK_NO > through_week), labelled."""
    return trim_weeks(promoted_rows(t, categories), through_week)


def with_age_band(rows: DataFrame, t: RetailTables) -> DataFrame:
    """Attach AGE_DESC (NULL without demographics) for the known-band filters."""
    return rows.join(t.demographics.select("household_key", "AGE_DESC"), "household_key", "left")


def label_balance(t: RetailTables, categories=DEFAULT_CATEGORIES, through_week: int = 30) -> DataFrame:
    """Rows per label after the warm-up cut, their share, and how many have a known age band."""
    rows = with_age_band(model_rows(t, categories, through_week), t)
    counts = rows.groupBy("first_purchase").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(known_age(), F.lit(1))).alias("with_demographics"))
    total = counts.agg(F.sum("rows").alias("_total"))
    return one_row_join(counts, total).select(
        "first_purchase", "rows", (F.col("rows") / F.col("_total")).alias("share"), "with_demographics")


def eligibility(t: RetailTables, categories=DEFAULT_CATEGORIES) -> DataFrame:
    return campaign_eligibility(t.product, t.coupon, t.campaign_desc, t.campaign_table, categories)


def category_lines_table(t: RetailTables, categories=DEFAULT_CATEGORIES) -> DataFrame:
    return category_lines(t.transactions, t.product, categories).select(
        "ROW_ID", "household_key", "BASKET_ID", "DAY", "WEEK_NO", "PRODUCT_ID", "MANUFACTURER", "DEPARTMENT",
        "BRAND", "COMMODITY_DESC", "SUB_COMMODITY_DESC", "CURR_SIZE_OF_PRODUCT")


# ---------------------------------------------------------------- SQL restatements
CATEGORY_LINES_SQL = q.category_ctes(DEFAULT_CATEGORIES) + """
SELECT ROW_ID, household_key, BASKET_ID, DAY, WEEK_NO, PRODUCT_ID, MANUFACTURER, DEPARTMENT, BRAND,
       COMMODITY_DESC, SUB_COMMODITY_DESC, CURR_SIZE_OF_PRODUCT
FROM cat_lines"""

FIRST_PURCHASE_LABELS_SQL = q.category_ctes(DEFAULT_CATEGORIES) + """
SELECT ROW_ID, household_key, PRODUCT_ID, DAY, TRANS_TIME, first_purchase FROM labelled"""

PRICED_LINES_SQL = q.category_ctes(DEFAULT_CATEGORIES) + """
SELECT ROW_ID, shelf_price, paid_price, pct_disc, pct_retail_disc, pct_coupon_disc, pct_coupon_match_disc
FROM valid"""

CATEGORY_PROMOTIONS_SQL = "WITH " + q.PROMO + f"""
SELECT PRODUCT_ID, STORE_ID, WEEK_NO, display, mailer, records FROM promo
WHERE PRODUCT_ID IN (SELECT PRODUCT_ID FROM product WHERE COMMODITY_DESC IN ({q.quoted(DEFAULT_CATEGORIES)}))"""

PROMOTED_LINES_SQL = q.category_ctes(DEFAULT_CATEGORIES, q.PROMO) + """
SELECT r.ROW_ID, r.household_key, r.BASKET_ID, r.PRODUCT_ID, r.STORE_ID, r.WEEK_NO, p.display, p.mailer
FROM cat_rows r LEFT JOIN promo p
  ON r.PRODUCT_ID = p.PRODUCT_ID AND r.STORE_ID = p.STORE_ID AND r.WEEK_NO = p.WEEK_NO"""

CAMPAIGN_ELIGIBILITY_SQL = "WITH " + q.elig(DEFAULT_CATEGORIES) + """
SELECT e.household_key, e.PRODUCT_ID, e.CAMPAIGN, d.DESCRIPTION, d.START_DAY, d.END_DAY
FROM elig e LEFT JOIN campaign_desc d ON e.CAMPAIGN = d.CAMPAIGN"""

ACTIVE_CAMPAIGNS_SQL = q.category_ctes(DEFAULT_CATEGORIES, q.elig(DEFAULT_CATEGORIES), q.ACTIVE) + """
SELECT r.ROW_ID, r.household_key, r.PRODUCT_ID, r.BASKET_ID, r.DAY, a.CAMPAIGN, a.DESCRIPTION,
       coalesce(a.active_count, 0) AS active_count
FROM cat_rows r LEFT JOIN act_desc a ON r.ROW_ID = a.ROW_ID"""

CATEGORY_FACTS_SQL = q.category_ctes(DEFAULT_CATEGORIES, q.PROMO, q.elig(DEFAULT_CATEGORIES), q.ACTIVE, q.ORDINALS) + """
SELECT r.ROW_ID, r.household_key, r.PRODUCT_ID, r.BASKET_ID, r.DAY, r.WEEK_NO, r.first_purchase,
       r.shelf_price, r.paid_price, r.pct_disc, r.pct_retail_disc, r.pct_coupon_disc, p.display, p.mailer,
       a.CAMPAIGN, a.DESCRIPTION, o.age_ordinal, o.income_ordinal, o.hhsize_ordinal
FROM cat_rows r
LEFT JOIN promo p ON r.PRODUCT_ID = p.PRODUCT_ID AND r.STORE_ID = p.STORE_ID AND r.WEEK_NO = p.WEEK_NO
LEFT JOIN act_desc a ON r.ROW_ID = a.ROW_ID
LEFT JOIN ords o ON r.household_key = o.household_key"""

MODEL_LABEL_BALANCE_SQL = q.category_ctes(DEFAULT_CATEGORIES) + """,
kept AS (
  SELECT r.first_purchase, d.AGE_DESC FROM cat_rows r LEFT JOIN hh_demographic d USING (household_key)
  WHERE r.WEEK_NO > 30)
SELECT first_purchase, count(*) AS rows, count(*) / (SELECT count(*) FROM kept) AS share,
       count(*) FILTER (WHERE AGE_DESC IN ('19-24', '25-34', '35-44', '45-54', '55-64', '65+')) AS with_demographics
FROM kept GROUP BY first_purchase"""

HOUSEHOLD_ORDINALS_SQL = "WITH " + q.ORDINALS + """
SELECT household_key, age_ordinal, income_ordinal, hhsize_ordinal FROM ords"""


# ---------------------------------------------------------------- indicators
def marketing_families() -> dict:
    """Marketing indicator families and their level expressions ('0' means no promotion)."""
    return {
        "display": F.when(F.col("display") != "0", F.col("display")),
        "mailer": F.when(F.col("mailer") != "0", F.col("mailer")),
        "campaign": F.col("CAMPAIGN").cast("string"),
        "description": F.col("DESCRIPTION"),
    }


def marketing_rows(t: RetailTables, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Promoted rows with the active campaign attached (the marketing side of the category table)."""
    return with_active_campaign(promoted_rows(t, categories), t.product, t.coupon, t.campaign_desc,
                                t.campaign_table, categories)


def line_indicators(rows: DataFrame) -> DataFrame:
    """(ROW_ID, family, level) for every set marketing indicator of each row."""
    return long_levels(rows, marketing_families(), key="ROW_ID")


def indicator_levels(rows: DataFrame, demographics: DataFrame) -> DataFrame:
    """(family, level) observed on the category rows: marketing levels of the rows and demographic
    levels of the households that have rows, without the unknown baselines."""
    marketing = long_levels(rows, marketing_families())
    households = demographics.join(rows.select("household_key"), "household_key", "left_semi")
    return marketing.unionByName(demographic_levels(households).select("family", "level"))


def indicator_vocabulary(t: RetailTables, categories=DEFAULT_CATEGORIES) -> DataFrame:
    return vocabulary(indicator_levels(marketing_rows(t, categories), t.demographics))


# ---------------------------------------------------------------- label contrasts
def known_band_rows(t: RetailTables, categories=DEFAULT_CATEGORIES, through_week: int = 30) -> DataFrame:
    """Rows after the warm-up cut whose household has one of the known age bands, with demographics."""
    rows = model_rows(t, categories, through_week)
    return rows.join(t.demographics, "household_key").filter(known_age())


def label_crosstab(t: RetailTables, attribute: str = "AGE_DESC", categories=DEFAULT_CATEGORIES,
                   through_week: int = 30) -> DataFrame:
    return crosstab_share(known_band_rows(t, categories, through_week), attribute, "first_purchase").select(
        "first_purchase", "value", "rows", "share")


CONTRAST_FEATURES = ["shelf_price", "pct_disc", "pct_retail_disc", "pct_coupon_disc", "age_ordinal",
                     "income_ordinal", "hhsize_ordinal"]


def label_feature_means(t: RetailTables, categories=DEFAULT_CATEGORIES, through_week: int = 30) -> DataFrame:
    rows = known_band_rows(t, categories, through_week).withColumns(ordinal_columns())
    return means_by_label(rows, "first_purchase", CONTRAST_FEATURES)


_DEMO_UNION = "\nUNION ALL ".join(
    f"SELECT household_key, '{fam}' AS family, {col} AS level FROM {{src}} WHERE {col} IS NOT NULL"
    + (f" AND {col} <> '{base}'" if base else "")
    for fam, col, base in [("age", "AGE_DESC", None), ("income", "INCOME_DESC", None),
                           ("hhsize", "HOUSEHOLD_SIZE_DESC", None), ("marital_status", "MARITAL_STATUS_CODE", "U"),
                           ("homeowner", "HOMEOWNER_DESC", "Unknown"), ("hhcomp", "HH_COMP_DESC", "Unknown"),
                           ("kid_category", "KID_CATEGORY_DESC", None)])

DEMOGRAPHIC_INDICATORS_SQL = _DEMO_UNION.format(src="hh_demographic")

_MARKETING = q.category_ctes(DEFAULT_CATEGORIES, q.PROMO, q.elig(DEFAULT_CATEGORIES), q.ACTIVE) + """,
mk AS (
  SELECT r.ROW_ID, r.household_key, p.display, p.mailer, a.CAMPAIGN, a.DESCRIPTION
  FROM cat_rows r
  LEFT JOIN promo p ON r.PRODUCT_ID = p.PRODUCT_ID AND r.STORE_ID = p.STORE_ID AND r.WEEK_NO = p.WEEK_NO
  LEFT JOIN act_desc a ON r.ROW_ID = a.ROW_ID),
li AS (
  SELECT ROW_ID, 'display' AS family, display AS level FROM mk WHERE display IS NOT NULL AND display <> '0'
  UNION ALL SELECT ROW_ID, 'mailer', mailer FROM mk WHERE mailer IS NOT NULL AND mailer <> '0'
  UNION ALL SELECT ROW_ID, 'campaign', CAST(CAMPAIGN AS VARCHAR) FROM mk WHERE CAMPAIGN IS NOT NULL
  UNION ALL SELECT ROW_ID, 'description', DESCRIPTION FROM mk WHERE DESCRIPTION IS NOT NULL)"""

LINE_INDICATORS_SQL = _MARKETING + "\nSELECT ROW_ID, family, level FROM li"

INDICATOR_VOCABULARY_SQL = _MARKETING + """,
hh AS (SELECT * FROM hh_demographic WHERE household_key IN (SELECT household_key FROM cat_rows)),
demo AS (""" + _DEMO_UNION.format(src="hh") + """),
lv AS (SELECT DISTINCT family, level FROM li UNION SELECT DISTINCT family, level FROM demo)
SELECT family, level, CAST(row_number() OVER (PARTITION BY family ORDER BY
    CASE WHEN family = 'campaign' THEN CAST(level AS BIGINT) END NULLS LAST, level) - 1 AS INTEGER) AS position
FROM lv"""

_KNOWN = q.category_ctes(DEFAULT_CATEGORIES, q.ORDINALS) + """,
kb AS (
  SELECT r.*, d.AGE_DESC, d.INCOME_DESC, d.HOUSEHOLD_SIZE_DESC, d.MARITAL_STATUS_CODE, d.HOMEOWNER_DESC,
         d.HH_COMP_DESC, d.KID_CATEGORY_DESC, o.age_ordinal, o.income_ordinal, o.hhsize_ordinal
  FROM cat_rows r JOIN hh_demographic d ON r.household_key = d.household_key
  JOIN ords o ON r.household_key = o.household_key
  WHERE r.WEEK_NO > 30 AND d.AGE_DESC IN ('19-24', '25-34', '35-44', '45-54', '55-64', '65+'))"""

LABEL_CROSSTAB_SQL = _KNOWN + """,
cells AS (SELECT first_purchase, CAST(AGE_DESC AS VARCHAR) AS value, count(*) AS rows FROM kb
          WHERE AGE_DESC IS NOT NULL GROUP BY 1, 2)
SELECT first_purchase, value, rows, rows / sum(rows) OVER (PARTITION BY first_purchase) AS share FROM cells"""

LABEL_FEATURE_MEANS_SQL = _KNOWN + ",\nm AS (\n" + "\nUNION ALL ".join(
    f"SELECT '{f}' AS feature, avg({f}) FILTER (WHERE first_purchase) AS mean_true, "
    f"avg({f}) FILTER (WHERE NOT first_purchase) AS mean_false FROM kb" for f in CONTRAST_FEATURES) + """)
SELECT feature, mean_true, mean_false, mean_true - mean_false AS difference FROM m"""


def long_levels_of(rows: DataFrame, families: dict) -> DataFrame:
    """(family, level) of the given code columns, with '0' kept as a level."""
    return long_levels(rows, families)


# ---------------------------------------------------------------- trial rates by marketing
def promotion_trial_rates(t: RetailTables, categories=DEFAULT_CATEGORIES, through_week: int = 30) -> DataFrame:
    """Per promotion family (display, mailer) and code as stored (NULL: no promotion record):
    category rows after the warm-up cut, how many are first purchases, and their share."""
    rows = model_rows(t, categories, through_week)
    long = rows.select("first_purchase", F.explode(F.array(
        F.struct(F.lit("display").alias("family"), F.col("display").alias("code")),
        F.struct(F.lit("mailer").alias("family"), F.col("mailer").alias("code")))).alias("_p"))
    return (long.groupBy("_p.family", "_p.code")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("first_purchase"), 1)).alias("first_purchases"))
            .withColumn("first_share", F.col("first_purchases") / F.col("rows")))


def campaign_trial_rates(t: RetailTables, categories=DEFAULT_CATEGORIES, through_week: int = 30) -> DataFrame:
    """Per active campaign type (NULL: no campaign running for the household and product that day):
    category rows after the warm-up cut, first purchases and their share."""
    rows = trim_weeks(marketing_rows(t, categories), through_week)
    return (rows.groupBy("DESCRIPTION")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("first_purchase"), 1)).alias("first_purchases"))
            .withColumn("first_share", F.col("first_purchases") / F.col("rows")))


PROMOTION_TRIAL_RATES_SQL = q.category_ctes(DEFAULT_CATEGORIES, q.PROMO) + """,
pr AS (SELECT r.first_purchase, p.display, p.mailer FROM cat_rows r
       LEFT JOIN promo p ON r.PRODUCT_ID = p.PRODUCT_ID AND r.STORE_ID = p.STORE_ID AND r.WEEK_NO = p.WEEK_NO
       WHERE r.WEEK_NO > 30),
lv AS (SELECT 'display' AS family, display AS code, first_purchase FROM pr
       UNION ALL SELECT 'mailer', mailer, first_purchase FROM pr)
SELECT family, code, count(*) AS rows, count(*) FILTER (WHERE first_purchase) AS first_purchases,
       count(*) FILTER (WHERE first_purchase) / count(*) AS first_share
FROM lv GROUP BY family, code"""

CAMPAIGN_TRIAL_RATES_SQL = q.category_ctes(DEFAULT_CATEGORIES, q.elig(DEFAULT_CATEGORIES), q.ACTIVE) + """
SELECT a.DESCRIPTION, count(*) AS rows, count(*) FILTER (WHERE r.first_purchase) AS first_purchases,
       count(*) FILTER (WHERE r.first_purchase) / count(*) AS first_share
FROM cat_rows r LEFT JOIN act_desc a ON r.ROW_ID = a.ROW_ID
WHERE r.WEEK_NO > 30 GROUP BY a.DESCRIPTION"""


def household_trial_counts(t: RetailTables, categories=DEFAULT_CATEGORIES, through_week: int = 30) -> DataFrame:
    """Per household: category rows after the warm-up cut, distinct products among them, first
    purchases, and distinct products bought for the first time.  Distinct counts aggregate per
    (household, product) first, so a shared card holding many lines is combined map-side."""
    rows = model_rows(t, categories, through_week)
    per_pair = rows.groupBy("household_key", "PRODUCT_ID").agg(
        F.count(F.lit(1)).alias("_rows"), F.count(F.when(F.col("first_purchase"), 1)).alias("_firsts"))
    return per_pair.groupBy("household_key").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("products"),
        F.sum("_firsts").alias("first_purchases"), F.count(F.when(F.col("_firsts") > 0, 1)).alias("trial_products"))


HOUSEHOLD_TRIAL_COUNTS_SQL = q.category_ctes(DEFAULT_CATEGORIES) + """
SELECT household_key, count(*) AS rows, count(DISTINCT PRODUCT_ID) AS products,
       count(*) FILTER (WHERE first_purchase) AS first_purchases,
       count(DISTINCT PRODUCT_ID) FILTER (WHERE first_purchase) AS trial_products
FROM cat_rows WHERE WEEK_NO > 30 GROUP BY household_key"""
