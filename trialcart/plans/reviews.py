"""Reviews that set the cut-offs: weekly sales with a trailing mean (to spot
under-captured early weeks) and the mean purchase cycle (to size the warm-up
window in which every purchase still looks new)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialcart.operators.aggregates import equal_width_bins, purchase_spans, trailing_mean
from trialcart.operators.lines import DEFAULT_CATEGORIES, category_rows, trim_weeks
from trialcart.plans import sql_parts as q
from trialcart.sources.tables import RetailTables


def weekly_sales(rows: DataFrame) -> DataFrame:
    """Sum of SALES_VALUE per week that has rows."""
    return rows.groupBy("WEEK_NO").agg(F.sum("SALES_VALUE").alias("sales"))


def weekly_sales_review(t: RetailTables, categories=DEFAULT_CATEGORIES, window: int = 30) -> DataFrame:
    """Weekly sales of the category rows and their trailing mean over `window` weekly rows.

    The trailing window runs over one row per week (bounded by the
    calendar), so its single ordered partition stays tiny at any scale.
    """
    weekly = weekly_sales(category_rows(t.transactions, t.product, categories))
    return weekly.select("WEEK_NO", "sales", trailing_mean(weekly, "WEEK_NO", "sales", window).alias("rolling_mean"))


def cycle_pairs(t: RetailTables, categories=DEFAULT_CATEGORIES, after_week: int = 12) -> DataFrame:
    """Household-product spans over category rows after `after_week`; the cycle divides the span
    in weeks by the number of distinct baskets (not by count - 1)."""
    rows = trim_weeks(category_rows(t.transactions, t.product, categories), after_week)
    return purchase_spans(rows, F.count_distinct("BASKET_ID")).withColumnRenamed("lines", "purchases")


def purchase_cycle_review(t: RetailTables, categories=DEFAULT_CATEGORIES, after_week: int = 12) -> DataFrame:
    pairs = cycle_pairs(t, categories, after_week)
    return pairs.agg(F.count(F.lit(1)).alias("pairs"),
                     F.count(F.when(F.col("purchases") > 1, F.lit(1))).alias("repeat_pairs"),
                     F.avg("freq_weeks").alias("mean_cycle_weeks"))


def cycle_histogram(t: RetailTables, categories=DEFAULT_CATEGORIES, after_week: int = 12, bins: int = 10) -> DataFrame:
    pairs = cycle_pairs(t, categories, after_week).filter(F.col("purchases") > 1)
    return equal_width_bins(pairs, "freq_weeks", bins)


_ROWS = q.category_ctes(DEFAULT_CATEGORIES)

WEEKLY_SALES_REVIEW_SQL = _ROWS + """,
w AS (SELECT WEEK_NO, sum(SALES_VALUE) AS sales FROM cat_rows GROUP BY WEEK_NO)
SELECT WEEK_NO, sales,
  CASE WHEN count(sales) OVER (ORDER BY WEEK_NO ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30
       THEN avg(sales) OVER (ORDER BY WEEK_NO ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS rolling_mean
FROM w"""

_CYCLES = _ROWS + """,
pairs AS (SELECT household_key, PRODUCT_ID, min(WEEK_NO) AS first_week, max(WEEK_NO) AS last_week,
                 count(DISTINCT BASKET_ID) AS purchases
          FROM cat_rows WHERE WEEK_NO > 12 GROUP BY household_key, PRODUCT_ID),
cyc AS (SELECT *, CASE WHEN purchases > 1 THEN CAST(last_week - first_week AS DOUBLE) / purchases END AS freq_weeks
        FROM pairs)"""

PURCHASE_CYCLE_REVIEW_SQL = _CYCLES + """
SELECT count(*) AS pairs, count(*) FILTER (WHERE purchases > 1) AS repeat_pairs, avg(freq_weeks) AS mean_cycle_weeks
FROM cyc"""

CYCLE_HISTOGRAM_SQL = _CYCLES + """,
v AS (SELECT freq_weeks AS x FROM cyc WHERE purchases > 1),
st0 AS (SELECT min(x) AS lo0, max(x) AS hi0, count(*) AS n FROM v),
st AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
              CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM st0 WHERE n > 0),
b AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(10)),
c AS (SELECT least(greatest(CAST(floor((x - lo) * 10.0 / (hi - lo)) AS INTEGER) + 1, 1), 10) AS bin, count(*) AS n
      FROM v, st GROUP BY 1)
SELECT b.bin, st.lo + (b.bin - 1) * ((st.hi - st.lo) / 10.0) AS lower,
       CASE WHEN b.bin = 10 THEN st.hi ELSE st.lo + b.bin * ((st.hi - st.lo) / 10.0) END AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM b CROSS JOIN st LEFT JOIN c ON b.bin = c.bin
ORDER BY b.bin"""
