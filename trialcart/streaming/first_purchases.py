"""Each household's first line of each product, kept current as lines stream in.

The state holds, per (household_key, PRODUCT_ID), the least (DAY, ROW_ID)
line seen so far and the line count; a late line with an earlier DAY
replaces the pair's earlier choice.  State is partitioned by the pair across
the cluster's state stores, and lateness never drops a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialcart.streaming.changelog import current_state, line_stream, run_to_changelog

PAIR = ["household_key", "PRODUCT_ID"]


def first_purchase_updates(lines: DataFrame) -> DataFrame:
    return (lines.groupBy(*PAIR)
            .agg(F.min(F.struct("DAY", "ROW_ID", "BASKET_ID")).alias("_first"), F.count(F.lit(1)).alias("lines"))
            .select(*PAIR, F.col("_first.ROW_ID").alias("ROW_ID"), F.col("_first.BASKET_ID").alias("BASKET_ID"),
                    F.col("_first.DAY").alias("DAY"), "lines"))


def stream_first_purchases(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    run_to_changelog(first_purchase_updates(line_stream(spark, source_dir, files_per_batch)), table, checkpoint,
                     "first_purchases")
    return current_state(spark, table, PAIR, ["ROW_ID", "BASKET_ID", "DAY", "lines"])
