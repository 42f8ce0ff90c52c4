"""Nearest neighbours through learned partitions.

A neighbour graph of a bounded sample is cut into balanced parts, and a small
classifier learns which part a vector belongs to.  Every row of the table is
filed under its likeliest part.  A query visits several of its most probable
parts, where all rows are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialcart.llm.groups import stored
from trialcart.llm.vectors import cosines, directions, matrix, usable

SAMPLE_ROWS = 8_000  # that the index is learnt from, chosen by hash
PARTS = 16
GRAPH_NEIGHBOURS = 10
WANTED_RECALL = 0.95  # on the sample; sets how many parts a query visits
BLOCK_ROWS = 8_000


def graph(x: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other rows of each row."""
    found = []
    for start in range(0, len(x), 1000):
        near = x[start: start + 1000] @ x.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(x: np.ndarray, near: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Parts of nearly equal size that cut few edges: median splits, then moves to the neighbours' part while it has room."""
    label = np.zeros(len(x), int)
    for _ in range(int(np.log2(parts))):
        side = np.zeros(len(x), int)
        for part in np.unique(label):
            rows = np.flatnonzero(label == part)
            a, b = x[rng.choice(rows, 2)]
            side[rows[np.argsort(x[rows] @ (a - b), kind="stable")[len(rows) // 2:]]] = 1
        label = 2 * label + side
    most = int(1.15 * len(x) / parts) + 1
    for _ in range(12):
        votes = np.zeros((len(x), parts))
        np.add.at(votes, (np.repeat(np.arange(len(x)), near.shape[1]), label[near].ravel()), 1)
        np.add.at(votes, (near.ravel(), np.repeat(label, near.shape[1])), 1)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(len(x)), best] - votes[np.arange(len(x)), label]
        size = np.bincount(label, minlength=parts)
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if size[best[i]] < most:
                size[label[i]] -= 1
                size[best[i]] += 1
                label[i] = best[i]
    return label


def classifier(x: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Weights of a softmax regression (with an intercept) that predicts the parts of a vector's neighbours."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights, speed = np.zeros((x.shape[1], wanted.shape[1])), 0
    for _ in range(200):
        p = np.exp(np.clip(x @ weights, -50, 50))
        speed = 0.9 * speed + x.T @ (wanted - p / p.sum(axis=1, keepdims=True)) / len(x)
        weights = weights + 4.0 * speed
    return weights


def route(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """All parts of each vector, likeliest first."""
    return np.argsort(-(directions(x) @ weights[:-1] + weights[-1]), axis=1, kind="stable")


def learn_index(sample: np.ndarray) -> tuple[np.ndarray, int]:
    """The classifier's weights and how many parts a query must visit."""
    parts = PARTS if len(sample) >= 50 * PARTS else 1
    if parts == 1:
        return np.zeros((sample.shape[1] + 1, 1)), 1
    x = directions(sample)
    near = graph(x, GRAPH_NEIGHBOURS)
    label = balanced_parts(x, near, parts, np.random.default_rng(5))
    wanted = np.eye(parts)[label] + np.eye(parts)[label[near]].mean(axis=1)
    weights = classifier(x, wanted / 2)
    ways = route(sample, weights)
    # How far down its list each vector finds the part of each neighbour.
    depth = np.argsort(ways, axis=1)[np.repeat(np.arange(len(x)), near.shape[1]), ways[near.ravel(), 0]]
    return weights, int(np.quantile(depth, WANTED_RECALL, method="higher")) + 1


def compare(k: int):
    def nearest(queries: pa.Table, rows: pa.Table) -> pa.Table:
        q, x = matrix(queries["embedding"]), matrix(rows["embedding"])
        q_id, x_id = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for start in range(0, len(q) if len(x) else 0, 500):
            near = directions(q[start: start + 500]) @ directions(x).T
            near[q_id[start: start + 500, None] == x_id] = -3
            least = np.partition(near, -min(k, len(x)), axis=1)[:, -min(k, len(x))]
            a, b = np.nonzero((near >= least[:, None] - 1e-9) & (near > -2))
            score = cosines(q[start + a], x[b])
            order = np.lexsort((x_id[b], -score, a))
            a, b, score = a[order], b[order], score[order]
            top = np.arange(len(a)) - np.searchsorted(a, a) < k
            found.append((q_id[start + a[top]], x_id[b[top]], score[top]))
        return pa.table({n: np.concatenate(c) for n, c in zip(("query_id", "vec_id", "score"), zip(*found))})

    return nearest


def nearest_neighbours(table: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and cosine of the k nearest rows found for each vec_id divisible by `every`.

    All rows with a usable vector are candidates but the query itself; ties go
    to the smaller vec_id.  Groups of one part are split into blocks of bounded
    size on both sides.
    """
    rows = stored(usable(table).select("vec_id", "embedding"), "vectors")
    n = rows.count()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    weights, visits = learn_index(matrix(sample["embedding"])) if n else (np.zeros((2, 1)), 1)

    def file_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = route(matrix(batch["embedding"]), weights)[:, :visits].astype(np.int32) if batch.num_rows else np.zeros((0, visits), np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(ways), pa.list_(pa.int32()))], names=["vec_id", "embedding", "ways"])

    filed = rows.mapInArrow(file_rows, "vec_id long, embedding array<double>, ways array<int>")
    blocks, turns = n // (weights.shape[1] * BLOCK_ROWS) + 1, n * visits // (every * weights.shape[1] * BLOCK_ROWS) + 1
    spread = {"block": blocks, "turn": turns}

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(spread[own]))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(spread[other] - 1)))).select(
                "part", F.col("block").cast("long"), F.col("turn").cast("long"), "vec_id", "embedding")

    queries = dealt(filed.where(F.col("vec_id") % every == 0).withColumn("part", F.explode("ways")), "turn", "block")
    candidates = dealt(filed.withColumn("part", F.col("ways")[0]), "block", "turn")
    key = ["part", "block", "turn"]
    found = queries.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInArrow(compare(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
