"""An exactly-once change-log sink for streaming aggregations in update mode.

Each micro-batch's updated rows are written to `<table>/batch_id=<n>` with
overwrite, so a batch that is re-run after a failure replaces its own
output instead of adding to it.  The checkpoint (offsets and aggregation
state) lets a restarted query resume after the last committed batch.  The
current result is, per key, the row of the latest batch that updated it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialcart.session import path_exists
from trialcart.sources.schemas import TRANSACTION_DATA

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# Keeps state on disk, so that it may outgrow the executors' memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def line_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Basket lines from a folder of Parquet files, under the declared schema; `files_per_batch`
    caps a micro-batch (default: every file that has arrived)."""
    reader = spark.readStream.schema(TRANSACTION_DATA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_to_changelog(updates: DataFrame, table: str, checkpoint: str, name: str) -> StreamingQuery:
    """Run an update-mode aggregation over everything available now, appending each batch's
    updates under its batch id.  State is kept in RocksDB unless the session names another store."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    conf = updates.sparkSession.conf
    chosen = PROVIDER in conf.getAll
    if not chosen:
        conf.set(PROVIDER, ROCKSDB)
    try:
        query = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                 .queryName(name).foreachBatch(write_batch).trigger(availableNow=True).start())
    finally:
        if not chosen:
            conf.unset(PROVIDER)
    query.awaitTermination()
    return query


def current_state(spark: SparkSession, table: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, the latest batch's row: the aggregation's current result."""
    if not path_exists(spark, table):
        empty = spark.createDataFrame([], TRANSACTION_DATA)
        return empty.select(*keys).limit(0)
    log = spark.read.parquet(table)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.col("batch_id")).alias("_s"))
    return latest.select(*keys, *[F.col(f"_s.{c}").alias(c) for c in columns])
