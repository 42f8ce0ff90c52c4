"""Weekly line counts and sales kept current as basket lines stream in.

No watermark: a late line updates its own week however old, and the state
is one row per week, bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialcart.streaming.changelog import current_state, line_stream, run_to_changelog


def weekly_updates(lines: DataFrame) -> DataFrame:
    return lines.groupBy("WEEK_NO").agg(F.count(F.lit(1)).alias("lines"), F.sum("SALES_VALUE").alias("sales"))


def stream_weekly_sales(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Process every line file available now (resuming from the checkpoint) and return the
    current WEEK_NO, lines, sales."""
    run_to_changelog(weekly_updates(line_stream(spark, source_dir, files_per_batch)), table, checkpoint,
                     "weekly_sales")
    return current_state(spark, table, ["WEEK_NO"], ["lines", "sales"])
