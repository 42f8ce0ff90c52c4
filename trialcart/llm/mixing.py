"""Mix sources to target weights by Sainte-Lague apportionment.

All words are cut into blocks of equal size.  Blocks are given to sources one
by one, each to the source with the highest quotient weight / (2 x blocks + 1),
and each source's blocks to its shards in the same way.  So every shard knows a
whole number of blocks to take and picks its documents alone: in a seeded
order, going round again where a source is taken more than once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialcart.session import run_dir

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 32
SHARD_ROWS = 5_000
WEIGHTS = (1.0, 2.0, 3.0)
MOST_REPEATS = 3


def targets(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Share the sum of sizes by weight, none above `most` times its size; the excess is shared again."""
    found, open_ = [0.0] * len(sizes), [i for i, n in enumerate(sizes) if n]
    left = float(sum(sizes))
    while open_:
        scale = left / sum(weights[i] for i in open_)
        over = [i for i in open_ if weights[i] * scale > most * sizes[i]]
        for i in over or open_:
            found[i] = float(most * sizes[i]) if over else weights[i] * scale
            left -= found[i]
        open_ = [i for i in open_ if i not in over] if over else []
    return found


def apportion(shares: Iterable[float], seats: int) -> list[int]:
    """Give `seats` by the highest quotients share / (2 x given + 1); ties go to the first.

    Each share's sure seats are given at once, and only the last few one by one.
    """
    shares = [float(x) for x in shares]
    total = sum(shares)
    if not total:
        return [0] * len(shares)
    # With this divisor nobody gets more than the highest quotients give, as the sum of seats stays below `seats`.
    step = total / max(seats - len(shares) / 2, 0.5)
    given = [0] * len(shares)
    for _ in range(64):
        given = [int(x / step + 0.5) for x in shares]
        if sum(given) <= seats:
            break
        step *= 1 + 1 / (seats + 1)
    if sum(given) > seats:
        given = [0] * len(shares)
    quotients = [(-x / (2 * n + 1), i) for i, (x, n) in enumerate(zip(shares, given)) if x]
    heapq.heapify(quotients)
    for _ in range(seats - sum(given)):
        i = quotients[0][1]
        given[i] += 1
        heapq.heapreplace(quotients, (-shares[i] / (2 * given[i] + 1), i))
    return given


def shard_quotas(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("shard")
    return rows.assign(quota=apportion(rows["shard_size"], int(rows["blocks"].iloc[0])))[["source_no", "shard", "shard_size", "quota"]]


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, block: int = BLOCK_WORDS, seed: int = 7) -> DataFrame:
    """doc_id, size, source_size, the source's target and the words taken of each document, repeats counted.

    Sources, sorted by code point with null last, get `weights` in turn.  A
    null text has size 0 and is never taken.  No document is taken more than
    three times; the last document of a shard's turn is taken in part.  Reruns
    with the same seed agree.  The number of sources must fit the driver.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "document-sizes")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).write.parquet(path)
    sizes = spark.read.parquet(path)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    wanted = targets([r["source_size"] for r in sources], [weights[i % len(weights)] for i in range(len(sources))])
    blocks = apportion(wanted, round(sum(wanted) / block))
    table = spark.createDataFrame(
        [(r["source"], i, r["source_size"], t, b, r["n"] // SHARD_ROWS + 1) for i, (r, t, b) in enumerate(zip(sources, wanted, blocks))],
        "source string, source_no long, source_size long, target double, blocks long, shards long")
    known = sizes.join(table.withColumnRenamed("source", "name"), sizes["source"].eqNullSafe(F.col("name"))).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "shards"))
    quotas = known.groupBy("source_no", "shard", "blocks").agg(F.sum("size").alias("shard_size")).groupBy("source_no").applyInPandas(
        shard_quotas, "source_no long, shard long, shard_size long, quota long")
    turn = Window.partitionBy("source_no", "shard").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size")
    placed = known.withColumn("before", F.sum("size").over(turn.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    words = F.least(F.col("quota") * block, F.col("shard_size") * MOST_REPEATS)
    rounds = F.when(F.col("shard_size") > 0, F.floor(words / F.col("shard_size"))).otherwise(0)
    rest = words - rounds * F.col("shard_size")
    return placed.join(quotas, ["source_no", "shard"]).select(
        "doc_id", "size", "source_size", "target",
        (rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The documents of the mix as rows of `docs`, whole: as often as the words taken make its size, rounded."""
    taken = mix(docs, weights).select(F.col("doc_id").alias("mixed_id"), F.round(F.try_divide("taken", "size")).cast("int").alias("copies"))
    rows = docs.join(taken.where("copies > 0"), docs["doc_id"] == F.col("mixed_id"))
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*(docs[c] for c in docs.columns))


def mixed_document_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix of all sources takes from each document."""
    return mix(spark.read.parquet(f"{sf_dir}/documents.parquet"))
