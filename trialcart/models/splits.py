"""Exact, seeded, stratified splits that do not depend on partitioning.

Each row gets a hash of (seed, [salt,] ROW_ID).  Within each label the rows
are ranked by that hash; the first round(share x class size) ranks (halves
rounded up) go to one side.  Ranking a whole class in one window would put
each class in one task, so the rank is assembled from 4,096 hash buckets:
rows are numbered inside their (label, bucket) group, and each bucket adds
the row count of the buckets before it.  The per-bucket count table is
bounded (labels x buckets) and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trialcart.functions.hashing import hash_bucket, seeded_hash


def hash_ranks(df: DataFrame, seed, groups: Sequence[str] = (), salt: Column | str | None = None,
               label: str = "label") -> DataFrame:
    """Add `_rank` (1-based rank by hash within groups + label) and `_n` (rows in that class)."""
    parts = [salt, "ROW_ID"] if salt is not None else ["ROW_ID"]
    keyed = df.withColumn("_h", seeded_hash(seed, *parts)).withColumn("_b", hash_bucket(F.col("_h")))
    keys = [*groups, label]
    counts = keyed.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    cw = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_b", F.coalesce(F.sum("_c").over(cw), F.lit(0)).alias("_off"),
                            F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"))
    local = Window.partitionBy(*keys, "_b").orderBy("_h", "ROW_ID")
    ranked = keyed.withColumn("_local", F.row_number().over(local))
    return (ranked.join(F.broadcast(offsets), [*keys, "_b"])
            .withColumn("_rank", F.col("_off") + F.col("_local"))
            .drop("_h", "_b", "_local", "_off"))


def quota(n: Column, share: float) -> Column:
    """round(share x n) with halves rounded up, in exact decimal arithmetic."""
    return F.round(n.cast("decimal(20,0)") * F.lit(str(share)).cast("decimal(20,10)"), 0).cast("long")


def stratified_split(rows: DataFrame, train: float = 0.8, seed=0, label: str = "label") -> DataFrame:
    """ROW_ID, label, split ('train'/'test'): exactly round(train x n) train rows per label."""
    ranked = hash_ranks(rows.select("ROW_ID", label), seed, label=label)
    split = F.when(F.col("_rank") <= quota(F.col("_n"), train), "train").otherwise("test")
    return ranked.select("ROW_ID", label, split.alias("split"))


def shuffle_splits(train_rows: DataFrame, n: int = 5, test: float = 0.1, seed=0, label: str = "label") -> DataFrame:
    """split_no, ROW_ID, label, role ('fit'/'validate'): n independent stratified splits,
    each drawn with the split number as salt, so validate parts may overlap."""
    exploded = train_rows.select("ROW_ID", label).withColumn("split_no", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    ranked = hash_ranks(exploded, seed, groups=["split_no"], salt="split_no", label=label)
    role = F.when(F.col("_rank") <= quota(F.col("_n"), test), "validate").otherwise("fit")
    return ranked.select(F.col("split_no").cast("int"), "ROW_ID", label, role.alias("role"))


def stratified_folds(train_rows: DataFrame, k: int = 5, seed=0, label: str = "label") -> DataFrame:
    """ROW_ID, label, fold: ranks dealt round-robin, so fold sizes differ by at most one per label."""
    ranked = hash_ranks(train_rows.select("ROW_ID", label), seed, label=label)
    return ranked.select("ROW_ID", label, ((F.col("_rank") - 1) % k).cast("int").alias("fold"))
