"""Where new buyers come from and whether they stay: campaigns, brands, repeats and coupons.

Also the audit that the sources agree with each other, which these answers rest on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trialcart.operators.aggregates import one_row_join
from trialcart.operators.labels import first_purchase_lines
from trialcart.operators.lines import DEFAULT_CATEGORIES, category_lines, category_rows, trim_weeks
from trialcart.operators.redemptions import redeemed_products
from trialcart.plans import sql_parts as q
from trialcart.session import run_dir
from trialcart.sources.tables import RetailTables, write_table

SOFT_DRINKS = ("SOFT DRINKS",)


def campaign_recruitment(t: RetailTables, after_week: int = 30) -> DataFrame:
    """Per campaign, how many targeted and other shoppers bought one of its products for the first time, and the lift.

    The calendar is spread to one row per campaign and day, so lines meet it by
    their day; households and days are made distinct before they do.
    """
    calendar = t.campaign_desc.select("CAMPAIGN", "START_DAY", "END_DAY").distinct()
    days = F.broadcast(calendar.filter("START_DAY <= END_DAY").withColumn("DAY", F.explode(F.sequence("START_DAY", "END_DAY"))))
    visits = t.transactions.filter(F.col("WEEK_NO") > after_week).select("household_key", "DAY").distinct()
    key = ["CAMPAIGN", "START_DAY", "END_DAY"]
    shoppers = visits.join(days, "DAY").select(*key, "household_key").distinct()
    firsts = t.transactions.groupBy("household_key", "PRODUCT_ID").agg(F.min(F.struct("DAY", (-F.col("WEEK_NO")).alias("minus_week"))).alias("_f")).select(
        "household_key", "PRODUCT_ID", "_f.DAY", (-F.col("_f.minus_week")).alias("WEEK_NO")).filter(F.col("WEEK_NO") > after_week)
    covered = t.coupon.select("PRODUCT_ID", "CAMPAIGN").distinct()
    recruits = firsts.join(covered, "PRODUCT_ID").join(days, ["CAMPAIGN", "DAY"]).select(*key, "household_key").distinct()
    targeted = t.campaign_table.select("CAMPAIGN", "household_key").distinct()
    marked = (shoppers.join(targeted.withColumn("is_target", F.lit(True)), ["CAMPAIGN", "household_key"], "left")
              .join(recruits.withColumn("is_recruit", F.lit(True)), [*key, "household_key"], "left"))
    target, recruit = F.col("is_target").isNotNull(), F.col("is_recruit").isNotNull()
    counts = marked.groupBy(*key).agg(
        F.count_if(target).alias("targeted"), F.count_if(target & recruit).alias("targeted_recruits"),
        F.count_if(~target).alias("others"), F.count_if(~target & recruit).alias("other_recruits"))
    numbers = ["targeted", "targeted_recruits", "others", "other_recruits"]
    out = t.campaign_desc.join(counts, key, "left").select(
        "CAMPAIGN", "DESCRIPTION", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in numbers])
    return out.withColumn("lift", F.try_divide(F.try_divide("targeted_recruits", "targeted"), F.try_divide("other_recruits", "others")))


def brand_penetration(t: RetailTables, categories=DEFAULT_CATEGORIES, after_week: int = 12, new_after_week: int = 30) -> DataFrame:
    """Per manufacturer: its buyers, how many are new, how often they buy, and its share of sales and of its buyers' needs."""
    rows = trim_weeks(category_rows(t.transactions, t.product, categories), after_week)
    buyers = rows.groupBy("household_key", "MANUFACTURER").agg(
        F.min("WEEK_NO").alias("first_week"), F.count_distinct("BASKET_ID").alias("baskets"), F.sum("SALES_VALUE").alias("sales"))
    needs = buyers.groupBy("household_key").agg(F.sum("sales").alias("needs"), F.count(F.lit(1)).alias("makers"))
    makers = buyers.join(needs, "household_key").groupBy("MANUFACTURER").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("first_week") > new_after_week).alias("new_buyers"),
        F.sum("baskets").alias("baskets"), F.sum("sales").alias("sales"), F.sum("needs").alias("needs"),
        F.count_if(F.col("makers") == 1).alias("sole_buyers"))
    whole = needs.agg(F.count(F.lit(1)).alias("households"), F.sum("needs").alias("all_sales"))
    return one_row_join(makers, whole).select(
        "MANUFACTURER", "buyers", F.try_divide("buyers", "households").alias("penetration"), "new_buyers",
        F.try_divide("baskets", "buyers").alias("baskets_per_buyer"), F.try_divide("sales", "all_sales").alias("sales_share"),
        F.try_divide("sales", "needs").alias("requirement_share"), "sole_buyers")


def brand_switching(t: RetailTables, categories=DEFAULT_CATEGORIES, from_week: int = 13) -> DataFrame:
    """Manufacturers bought on the last category day before a product's trial, against the trial's manufacturer.

    A trial's day is itself a category day, so each household's day before it
    is found once per day and not once per trial.
    """
    lines = category_lines(t.transactions, t.product, categories)
    trials = first_purchase_lines(lines, from_week).select("household_key", "PRODUCT_ID", "DAY").join(
        t.product.select("PRODUCT_ID", F.col("MANUFACTURER").alias("to_manufacturer")), "PRODUCT_ID")
    bought = lines.filter(F.col("WEEK_NO") >= from_week).select("household_key", "DAY", "MANUFACTURER").distinct()
    earlier = F.lag("DAY").over(Window.partitionBy("household_key").orderBy("DAY"))
    before = bought.select("household_key", "DAY").distinct().withColumn("last_day", earlier)
    sources = bought.select("household_key", F.col("DAY").alias("last_day"), F.col("MANUFACTURER").alias("from_manufacturer"))
    totals = trials.groupBy("to_manufacturer").agg(F.count(F.lit(1)).alias("all_trials"))
    pairs = trials.join(before, ["household_key", "DAY"]).groupBy("household_key", "last_day", "to_manufacturer").agg(
        F.count(F.lit(1)).alias("n")).join(sources, ["household_key", "last_day"], "left")
    return pairs.groupBy("from_manufacturer", "to_manufacturer").agg(F.sum("n").alias("trials")).join(totals, "to_manufacturer").select(
        "from_manufacturer", "to_manufacturer", "trials", (F.col("trials") / F.col("all_trials")).alias("share"))


def trial_repeat_curve(t: RetailTables, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Share of trials repeated within each number of weeks, for discounted and full-price trials.

    Trials not repeated yet count as at risk until the last day of the data
    (the product-limit estimate).
    """
    pair = ["household_key", "PRODUCT_ID"]
    lines = category_lines(t.transactions, t.product, categories)
    cut = [F.coalesce(F.col(c) < 0, F.lit(False)) for c in ("RETAIL_DISC", "COUPON_DISC", "COUPON_MATCH_DISC")]
    trials = first_purchase_lines(lines).select("ROW_ID", *pair, F.col("DAY").alias("trial_day")).join(
        lines.select("ROW_ID", (cut[0] | cut[1] | cut[2]).alias("discounted")), "ROW_ID")
    later = trials.join(lines.select(*pair, "DAY").distinct(), pair).groupBy("ROW_ID", "discounted", "trial_day").agg(
        F.min(F.when(F.col("DAY") > F.col("trial_day"), F.col("DAY"))).alias("repeat_day"))
    timed = one_row_join(later, t.transactions.agg(F.max("DAY").alias("last_day")))
    week = F.floor((F.coalesce("repeat_day", "last_day") - F.col("trial_day")) / 7).cast("int")
    ended = timed.groupBy("discounted", week.alias("week")).agg(F.count(F.lit(1)).alias("ended"), F.count("repeat_day").alias("repeats"))
    weeks = ended.groupBy("discounted").agg(F.max("week").alias("last")).select("discounted", F.explode(F.sequence(F.lit(0), "last")).alias("week"))
    full = weeks.join(ended, ["discounted", "week"], "left").fillna(0, ["ended", "repeats"])
    # A few hundred rows at most, one for each week of the calendar.
    group = Window.partitionBy("discounted")
    full = full.withColumn("at_risk", F.sum("ended").over(group.orderBy(F.desc("week"))))
    kept = F.product(1 - F.col("repeats") / F.col("at_risk")).over(group.orderBy("week"))
    return full.select("discounted", "week", "at_risk", "repeats", (1 - kept).alias("repeat_share"))


def redeemed_first_lines(t: RetailTables, categories=SOFT_DRINKS) -> DataFrame:
    """First purchases made with a redeemed coupon, once for each redemption that covers them."""
    firsts = first_purchase_lines(category_lines(t.transactions, t.product, categories))
    redeemed = redeemed_products(t.redemptions, t.coupon).filter(F.col("CAMPAIGN") > 0)
    return firsts.join(redeemed, ["household_key", "PRODUCT_ID", "DAY"]).select(
        "ROW_ID", "household_key", "PRODUCT_ID", "BASKET_ID", "DAY", "SALES_VALUE", "COUPON_UPC", "CAMPAIGN")


def audit_sources(t: RetailTables) -> DataFrame:
    """Rows checked and failed for each rule between the sources.

    Failing rows are written, as JSON with the name of their check, to an
    `audit-failures` folder among the run's tables.
    """
    lines, coupon, redemptions = t.transactions, t.coupon, t.redemptions
    known = t.product.select("PRODUCT_ID").distinct()
    mixed = lines.groupBy("BASKET_ID").agg(*[(F.min(c) != F.max(c)).alias(c) for c in ("household_key", "DAY", "TRANS_TIME")]).filter(
        "household_key or DAY or TRANS_TIME").select("BASKET_ID")
    offer, bought = ["COUPON_UPC", "CAMPAIGN"], ["household_key", "DAY", "PRODUCT_ID"]
    used = (redemptions.distinct().join(coupon.distinct(), offer).join(lines.select(*bought).distinct(), bought)
            .select("household_key", "DAY", *offer).distinct())
    checks = {
        "line_product": (lines, lines.join(known, "PRODUCT_ID", "left_anti")),
        "line_week": (lines, lines.filter(F.col("WEEK_NO") != F.floor((F.col("DAY") - 1) / 7) + 1)),
        "line_basket": (lines, lines.join(mixed, "BASKET_ID", "left_semi")),
        "promotion_product": (t.causal, t.causal.join(known, "PRODUCT_ID", "left_anti")),
        "coupon_product": (coupon, coupon.join(known, "PRODUCT_ID", "left_anti")),
        "target_type": (t.campaign_table, t.campaign_table.join(t.campaign_desc, ["CAMPAIGN", "DESCRIPTION"], "left_anti")),
        "redemption_coupon": (redemptions, redemptions.join(coupon, offer, "left_anti")),
        "redemption_target": (redemptions, redemptions.join(t.campaign_table, ["household_key", "CAMPAIGN"], "left_anti")),
        "redemption_purchase": (redemptions, redemptions.join(used, ["household_key", "DAY", *offer], "left_anti")),
    }
    failing = checked = None
    for name, (rows, bad) in checks.items():
        bad = bad.select(F.lit(name).alias("check_name"), F.to_json(F.struct(*bad.columns)).alias("row"))
        n = rows.agg(F.count(F.lit(1)).alias("checked")).select(F.lit(name).alias("check_name"), "checked")
        failing, checked = (bad, n) if failing is None else (failing.union(bad), checked.union(n))
    failed = write_table(failing, run_dir(t.spark, "audit-failures")).groupBy("check_name").agg(F.count(F.lit(1)).alias("failed"))
    return checked.join(failed, "check_name", "left").select("check_name", "checked", F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"))


CAMPAIGN_RECRUITMENT_SQL = """
WITH c AS (SELECT *, row_number() OVER () AS n FROM campaign_desc),
f AS (SELECT household_key, PRODUCT_ID, min(DAY) AS first_day FROM transaction_data GROUP BY ALL),
k AS (SELECT DISTINCT CAMPAIGN, PRODUCT_ID FROM coupon),
h AS (
  SELECT c.n, c.CAMPAIGN, t.household_key, bool_or(t.DAY = f.first_day AND k.PRODUCT_ID IS NOT NULL) AS recruit
  FROM c JOIN transaction_data t ON t.DAY BETWEEN c.START_DAY AND c.END_DAY AND t.WEEK_NO > 30
  JOIN f ON f.household_key = t.household_key AND f.PRODUCT_ID = t.PRODUCT_ID
  LEFT JOIN k ON k.CAMPAIGN = c.CAMPAIGN AND k.PRODUCT_ID = t.PRODUCT_ID
  GROUP BY ALL),
m AS (SELECT h.*, (CAMPAIGN, household_key) IN (SELECT (CAMPAIGN, household_key) FROM campaign_table) AS target FROM h),
s AS (SELECT n, count(*) FILTER (target) AS a, count(*) FILTER (target AND recruit) AS b,
        count(*) FILTER (NOT target) AS x, count(*) FILTER (NOT target AND recruit) AS y FROM m GROUP BY n)
SELECT c.CAMPAIGN, c.DESCRIPTION, coalesce(a, 0) AS targeted, coalesce(b, 0) AS targeted_recruits,
  coalesce(x, 0) AS others, coalesce(y, 0) AS other_recruits, (b / nullif(a, 0)) / nullif(y / nullif(x, 0), 0) AS lift
FROM c LEFT JOIN s ON c.n = s.n"""

BRAND_PENETRATION_SQL = q.category_ctes(DEFAULT_CATEGORIES) + """,
r AS (SELECT * FROM cat_rows WHERE WEEK_NO > 12),
b AS (SELECT DISTINCT MANUFACTURER, household_key FROM r)
SELECT MANUFACTURER, count(DISTINCT household_key) AS buyers,
  count(DISTINCT household_key) / (SELECT count(DISTINCT household_key) FROM r) AS penetration,
  count(DISTINCT household_key) - count(DISTINCT household_key) FILTER (WEEK_NO <= 30) AS new_buyers,
  count(DISTINCT (household_key, BASKET_ID)) / count(DISTINCT household_key) AS baskets_per_buyer,
  sum(SALES_VALUE) / nullif((SELECT sum(SALES_VALUE) FROM r), 0) AS sales_share,
  sum(SALES_VALUE) / nullif((SELECT sum(o.SALES_VALUE) FROM r o JOIN b ON b.household_key = o.household_key
                             WHERE b.MANUFACTURER = r.MANUFACTURER), 0) AS requirement_share,
  count(DISTINCT household_key) FILTER (household_key IN (
    SELECT household_key FROM b GROUP BY household_key HAVING count(*) = 1)) AS sole_buyers
FROM r GROUP BY MANUFACTURER"""

_TRIALS = """,
trials AS (
  SELECT * FROM (SELECT * FROM cat_lines WHERE WEEK_NO >= 13
                 QUALIFY row_number() OVER (PARTITION BY household_key, PRODUCT_ID ORDER BY DAY, ROW_ID) = 1)
  WHERE WEEK_NO >= 30)"""

BRAND_SWITCHING_SQL = "WITH " + q.cat_lines(DEFAULT_CATEGORIES) + _TRIALS + """,
d AS (SELECT t.ROW_ID, t.household_key, t.MANUFACTURER AS to_manufacturer, max(l.DAY) AS last_day
      FROM trials t LEFT JOIN cat_lines l ON l.household_key = t.household_key AND l.DAY < t.DAY AND l.WEEK_NO >= 13
      GROUP BY ALL),
s AS (SELECT DISTINCT d.ROW_ID, d.to_manufacturer, l.MANUFACTURER AS from_manufacturer
      FROM d LEFT JOIN cat_lines l ON l.household_key = d.household_key AND l.DAY = d.last_day AND l.WEEK_NO >= 13)
SELECT from_manufacturer, to_manufacturer, count(*) AS trials,
  count(*) / (SELECT count(*) FROM trials t WHERE t.MANUFACTURER = s.to_manufacturer) AS share
FROM s GROUP BY from_manufacturer, to_manufacturer"""

TRIAL_REPEAT_CURVE_SQL = "WITH " + q.cat_lines(DEFAULT_CATEGORIES) + _TRIALS + """,
x AS (SELECT t.ROW_ID, t.DAY, coalesce(t.RETAIL_DISC < 0, false) OR coalesce(t.COUPON_DISC < 0, false)
        OR coalesce(t.COUPON_MATCH_DISC < 0, false) AS discounted, min(l.DAY) AS again
      FROM trials t LEFT JOIN cat_lines l
        ON l.household_key = t.household_key AND l.PRODUCT_ID = t.PRODUCT_ID AND l.DAY > t.DAY GROUP BY ALL),
y AS (SELECT *, CAST((coalesce(again, (SELECT max(DAY) FROM transaction_data)) - DAY) // 7 AS INTEGER) AS time FROM x),
w AS (SELECT discounted, CAST(unnest(range(max(time) + 1)) AS INTEGER) AS week FROM y GROUP BY discounted),
z AS (SELECT w.discounted, w.week, count(*) AS at_risk, count(*) FILTER (again IS NOT NULL AND time = week) AS repeats
      FROM w JOIN y ON y.discounted = w.discounted AND y.time >= w.week GROUP BY ALL)
SELECT *, 1 - product(1 - repeats / at_risk) OVER (PARTITION BY discounted ORDER BY week) AS repeat_share FROM z"""

REDEEMED_FIRST_LINES_SQL = "WITH " + q.cat_lines(SOFT_DRINKS) + _TRIALS + """
SELECT t.ROW_ID, t.household_key, t.PRODUCT_ID, t.BASKET_ID, t.DAY, t.SALES_VALUE, r.COUPON_UPC, r.CAMPAIGN
FROM trials t JOIN coupon_redempt r ON r.household_key = t.household_key AND r.DAY = t.DAY AND r.CAMPAIGN > 0
JOIN coupon c ON c.COUPON_UPC = r.COUPON_UPC AND c.CAMPAIGN = r.CAMPAIGN AND c.PRODUCT_ID = t.PRODUCT_ID"""

AUDIT_SOURCES_SQL = """
WITH b AS (SELECT BASKET_ID FROM transaction_data GROUP BY BASKET_ID HAVING count(DISTINCT (household_key, DAY, TRANS_TIME)) > 1)
SELECT 'line_product' AS check_name, count(*) AS checked,
  count(*) FILTER (PRODUCT_ID NOT IN (SELECT PRODUCT_ID FROM product)) AS failed FROM transaction_data
UNION ALL SELECT 'line_week', count(*), count(*) FILTER (WEEK_NO <> (DAY - 1) // 7 + 1) FROM transaction_data
UNION ALL SELECT 'line_basket', count(*), count(*) FILTER (BASKET_ID IN (SELECT BASKET_ID FROM b)) FROM transaction_data
UNION ALL SELECT 'promotion_product', count(*), count(*) FILTER (PRODUCT_ID NOT IN (SELECT PRODUCT_ID FROM product)) FROM causal_data
UNION ALL SELECT 'coupon_product', count(*), count(*) FILTER (PRODUCT_ID NOT IN (SELECT PRODUCT_ID FROM product)) FROM coupon
UNION ALL SELECT 'target_type', count(*), count(*) FILTER (NOT EXISTS (
  SELECT 1 FROM campaign_desc d WHERE d.CAMPAIGN = t.CAMPAIGN AND d.DESCRIPTION = t.DESCRIPTION)) FROM campaign_table t
UNION ALL SELECT 'redemption_coupon', count(*), count(*) FILTER (NOT EXISTS (
  SELECT 1 FROM coupon c WHERE c.COUPON_UPC = r.COUPON_UPC AND c.CAMPAIGN = r.CAMPAIGN)) FROM coupon_redempt r
UNION ALL SELECT 'redemption_target', count(*), count(*) FILTER (NOT EXISTS (
  SELECT 1 FROM campaign_table t WHERE t.household_key = r.household_key AND t.CAMPAIGN = r.CAMPAIGN)) FROM coupon_redempt r
UNION ALL SELECT 'redemption_purchase', count(*), count(*) FILTER (NOT EXISTS (
  SELECT 1 FROM coupon c JOIN transaction_data l ON l.PRODUCT_ID = c.PRODUCT_ID
  WHERE c.COUPON_UPC = r.COUPON_UPC AND c.CAMPAIGN = r.CAMPAIGN AND l.household_key = r.household_key AND l.DAY = r.DAY))
  FROM coupon_redempt r"""
