"""Plan checks: the category plans stay JVM-side, avoid cartesian products and windows over lines,
and push the category predicate into the product scan."""

from pyspark.sql import functions as F

from trialcart.plans import category, profile
from trialcart.sources.tables import retail_tables


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_category_facts_plan(spark, smoke_dir):
    plan = physical(category.category_facts(retail_tables(spark, smoke_dir)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "Window"):
        assert bad not in plan, bad
    assert "EqualTo(COMMODITY_DESC,YOGURT)" in plan or "In(COMMODITY_DESC" in plan


def test_label_plan_has_no_window(spark, smoke_dir):
    plan = physical(category.labelled_lines(retail_tables(spark, smoke_dir)))
    assert "Window" not in plan and "CartesianProduct" not in plan


def test_alerts_count_values_without_copying_rows_for_each_column(spark):
    n = F.col("id")
    special = {"DAY": F.lit(3), "WEEK_NO": F.when(n <= 2, n), "QUANTITY": F.when(n == 1, 5).otherwise(0)}
    frame = spark.range(1, 21).select(*(special.get(c, n).alias(c) for c in profile.NUMERIC_COLUMNS), F.lit("a").alias("BRAND"))
    alerts = profile.profile_alerts(frame)
    assert "Expand" not in physical(alerts)
    found = {(r["column"], r["alert"], round(r["value"], 6)) for r in alerts.collect()}
    assert {("DAY", "constant", 1.0), ("BRAND", "constant", 1.0), ("WEEK_NO", "missing", 0.9), ("QUANTITY", "zeros", 0.95),
            ("SALES_VALUE", "unique", 20.0), ("SALES_VALUE", "correlated:RETAIL_DISC", 1.0),
            ("RETAIL_DISC", "correlated:SALES_VALUE", 1.0)} <= found
    assert not {a for c, a, _ in found if c == "DAY"} - {"constant"}
