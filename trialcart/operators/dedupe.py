"""Repeated basket lines: audit and collapse.

A line key is (household_key, BASKET_ID, STORE_ID, DAY, TRANS_TIME,
PRODUCT_ID) with NULL equal to NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trialcart.operators.lines import keep_last
from trialcart.sources.schemas import LINE_KEY

LINES_A_TASK = 500_000


def repeated_basket_lines(lines: DataFrame, key=LINE_KEY) -> DataFrame:
    """Every member of a repeated line key, with `copies` and `is_last` (highest ROW_ID).

    Nearly all keys are different, so a table of their counts would be as large
    as the lines.  Instead, the lines of a key meet in one of many partitions,
    whose number follows the table, and are counted there in sorted order.
    """
    same = Window.partitionBy(*key)
    met = (lines.select("ROW_ID", *key, "QUANTITY", "SALES_VALUE").repartition(lines.count() // LINES_A_TASK + 1, *key)
           .withColumns({"copies": F.count(F.lit(1)).over(same), "_last_row": F.max("ROW_ID").over(same)}))
    return met.filter(F.col("copies") > 1).select(
        "ROW_ID", *key, "QUANTITY", "SALES_VALUE", "copies", (F.col("ROW_ID") == F.col("_last_row")).alias("is_last"))


def dedupe_basket_lines(lines: DataFrame, key=LINE_KEY) -> DataFrame:
    """One whole line per line key, the highest ROW_ID; quantities of dropped lines are not added."""
    return keep_last(lines, list(key))


def duplicate_rows(df: DataFrame, keys) -> DataFrame:
    """All members of every key that occurs more than once, with the member count as `copies`."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    a, b = df.alias("a"), counts.alias("b")
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    return a.join(b, cond, "inner").select(*[F.col(f"a.{c}").alias(c) for c in df.columns], F.col("b.copies"))
