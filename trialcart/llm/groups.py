"""Connected components of a table of links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialcart.session import run_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """`table` written to the shared folder and read back, so later steps survive lost executors."""
    path = run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """member and component (its smallest member) for every id in `links` (a, b).

    Every node hands its larger neighbours to its smallest one, then its
    smaller neighbours too, until each node points to the smallest of its
    group.  Each step keeps at most as many links as there were, and the
    smallest neighbour is found before rows meet, so a hub is no burden.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").select(F.when(F.col("b") > F.col("m"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("m").alias("b"))
        edges = stored(small.distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("member"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """`rows` with `at`, a row's place from 0 among those of its `group`, and `size`, how many these are.

    `group` holds no nulls.  Rows are dealt by range and sorted, so a group
    that holds most of them spreads over many tasks; the tasks' counts then
    shift the places within each task.
    """
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    dealt = stored(dealt.withColumn("_i", F.monotonically_increasing_id()), "numbered").withColumn("_task", F.shiftright("_i", 33))
    parts = dealt.groupBy(group, "_task").agg(F.min("_i").alias("_first"), F.count("*").alias("_n"))
    earlier, every = Window.partitionBy(group).orderBy("_task"), Window.partitionBy(group)
    parts = parts.select(group, "_task", (F.sum("_n").over(earlier) - F.col("_n") - F.col("_first")).alias("_shift"),
                         F.sum("_n").over(every).alias("size"))
    return dealt.join(parts, [group, "_task"]).withColumn("at", F.col("_i") + F.col("_shift")).select(*rows.columns, "at", "size")
