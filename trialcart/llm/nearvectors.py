"""Near-duplicate vectors by NN-descent.

Lists of near neighbours start from random cells of the sphere, as many as a
label's own vectors need, and are refined through neighbours of neighbours and
fresh cells.  Where a list is full of near duplicates it may hide others, so
lists are enlarged until the groups stop changing, and a sample of every label
is audited against all its vectors.  Links at the threshold
form groups; as every link lies within a group, exact link counts come from
comparing each group's own vectors in blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialcart.llm.groups import components, stored
from trialcart.llm.vectors import cosines, directions, matrix, usable

NEIGHBOURS = 8
TREES = 6
CELL_ROWS = 256
BLOCK_ROWS = 1_000
AUDITED_ROWS = 16  # of a label, for each doubling of its vectors
EDGES = "a long, b long, score double"
ROUNDING = 1e-9  # cosines this close to the threshold are computed again from the vectors themselves


def best_pairs(k: int):
    """For each vector of a group, its k nearest of the same label there."""

    def compare(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
        x, label = directions(matrix(table["embedding"])[first]), table["label"].to_numpy()[first]
        near = np.where(label[:, None] == label, x @ x.T, -3)
        np.fill_diagonal(near, -3)
        n = min(k, len(ids))
        b = np.argpartition(-near, n - 1, axis=1)[:, :n]
        score = np.take_along_axis(near, b, 1)
        a = np.repeat(np.arange(len(ids)), n).reshape(b.shape)
        real = score > -2
        return pa.table({"a": ids[a[real]], "b": ids[b[real]], "score": score[real]})

    return compare


def shortlists(edges: DataFrame, k: int) -> DataFrame:
    """The k best neighbours of each vector."""
    unique = edges.groupBy("a", "b").agg(F.max("score").alias("score"))
    return unique.withColumn("rank", F.row_number().over(Window.partitionBy("a").orderBy(F.desc("score"), "b"))).where(F.col("rank") <= k).drop("rank")


def large_labels(vectors: DataFrame) -> DataFrame:
    """label, n and planes of labels that don't fit a block, so there are few of them."""
    sizes = vectors.groupBy("label").agg(F.count("*").alias("n")).where(F.col("n") >= BLOCK_ROWS)
    return sizes.select(F.col("label").alias("large"), "n", F.greatest(F.lit(1), F.ceil(F.log2(F.col("n") / CELL_ROWS))).cast("int").alias("planes"))


def cell_lists(vectors: DataFrame, k: int, large: DataFrame, seed: int) -> DataFrame:
    """Neighbours within random cells: vectors on the same side of some random planes, in blocks of bounded size.

    A label that fits a block is one cell.
    """
    most = large.agg(F.max("planes")).first()[0] or 0

    def cells(batches):
        for batch in batches:
            x = matrix(batch["embedding"])
            normals = np.random.default_rng([11, seed]).normal(size=(TREES, x.shape[1], most))
            found = np.stack([(x @ tree > 0) @ (1 << np.arange(most)) if most else np.zeros(len(x), int) for tree in normals], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.tolist(), pa.list_(pa.int64()))],
                                             names=["vec_id", "label", "embedding", "cells"])

    filed = vectors.select("vec_id", "label", "embedding").mapInArrow(cells, "vec_id long, label long, embedding array<double>, cells array<long>")
    sized = filed.join(F.broadcast(large), F.col("label") == F.col("large"), "left")
    own = F.when(F.col("planes").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform("cells", lambda x: F.pmod(x, F.pow(F.lit(2), F.col("planes")).cast("long"))))
    spread = sized.select("vec_id", "label", "embedding", F.posexplode(own).alias("tree", "cell"))
    sizes = spread.groupBy("label", "tree", "cell").agg((F.floor(F.count("*") / BLOCK_ROWS) + 1).alias("blocks"))
    dealt = spread.join(sizes, ["label", "tree", "cell"]).withColumn("block", F.pmod(F.xxhash64("vec_id", "tree", F.lit(seed)), "blocks"))
    return shortlists(dealt.groupBy("label", "tree", "cell", "block").applyInArrow(best_pairs(k), EDGES), k)


def audited_links(vectors: DataFrame, large: DataFrame, threshold: float) -> DataFrame:
    """All clear links of a sample of vectors: one of each label at least, and more the larger it is."""
    n = F.coalesce("n", F.lit(BLOCK_ROWS))
    sized = vectors.join(F.broadcast(large), F.col("label") == F.col("large"), "left").select(
        "vec_id", "label", "embedding", n.alias("n"), F.floor(n / BLOCK_ROWS).alias("last"))
    least = vectors.groupBy("label").agg(F.min("vec_id").alias("vec_id")).select("vec_id", F.lit(True).alias("least"))
    chosen = sized.join(least, "vec_id", "left").where(
        F.col("least") | (F.pmod(F.xxhash64("vec_id"), "n") < AUDITED_ROWS * F.log2("n")))
    columns = ["vec_id", "label", "embedding"]
    met = sized.select(*columns, F.pmod(F.xxhash64("vec_id", F.lit(1)), F.col("last") + 1).alias("block"), F.lit(False).alias("audited")).union(
        chosen.select(*columns, F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("block"), F.lit(True).alias("audited")))

    def compare(table: pa.Table) -> pa.Table:
        ids, x = table["vec_id"].to_numpy(), directions(matrix(table["embedding"]))
        audited = table["audited"].to_numpy().astype(bool)
        near = x[audited] @ x[~audited].T
        a, b = np.nonzero((near >= threshold + ROUNDING) & (ids[audited][:, None] != ids[~audited]))
        return pa.table({"a": ids[audited][a], "b": ids[~audited][b], "score": near[a, b]})

    return met.groupBy("label", "block").applyInArrow(compare, EDGES)


def refine(vectors: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    """One step: all that meet at a vector, its neighbours and those that list it, are compared with each other."""
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "score")
    around = shortlists(edges.union(back), 2 * k).select("a", F.col("b").alias("vec_id"))
    met = around.union(around.select("a", F.col("a").alias("vec_id")).distinct()).join(vectors.select("vec_id", "label", "embedding"), "vec_id")
    return shortlists(edges.union(met.groupBy("a").applyInArrow(best_pairs(k), EDGES)), k)


def links_among(edges: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Edges that are links; those near the threshold are decided by the vectors themselves."""
    near = edges.where(F.col("score") >= threshold - ROUNDING)
    clear = F.col("score") >= threshold + ROUNDING
    x, y = (vectors.select(F.col("vec_id").alias(v), F.col("embedding").alias(name)) for v, name in (("a", "x"), ("b", "y")))

    def decide(batches):
        for batch in batches:
            yield batch.filter(pa.array(cosines(matrix(batch["x"]), matrix(batch["y"])) >= threshold)).select(["a", "b"])

    close = near.where(~clear).select("a", "b").join(x, "a").join(y, "b").select("a", "b", "x", "y")
    return near.where(clear).select("a", "b").union(close.mapInArrow(decide, "a long, b long"))


def count_links(threshold: float):
    """Copies linked to each vector of the lower block, and to those of the higher one."""

    def count(table: pa.Table) -> pa.Table:
        x, ids, own = matrix(table["embedding"]), table["vec_id"].to_numpy(), table["own"].to_numpy()
        label, copies = table["label"].to_numpy(), table["copies"].to_numpy()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        near = directions(x) @ directions(x).T
        close = np.argwhere(np.abs(near - threshold) <= ROUNDING)
        linked = near >= threshold
        linked[close[:, 0], close[:, 1]] = cosines(x[close[:, 0]], x[close[:, 1]]) >= threshold
        linked &= (label[:, None] == label) & ((own[:, None] != own) | (low == high))
        np.fill_diagonal(linked, False)
        return pa.table({"vec_id": ids, "links": (linked @ copies).astype(np.int64)})

    return count


def near_duplicate_vectors(table: DataFrame, threshold: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id (smallest vec_id reachable by links) and kept, for every row.

    Vectors link when their labels are equal and not null and their cosine is
    at least `threshold`.  Vectors without a direction, or without a label,
    link with nothing.  Equal vectors are compared once and counted as often as
    they stand.
    """
    rows = stored(usable(table).where("label is not null"), "vectors")
    kinds = stored(rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    large = stored(large_labels(kinds), "large-labels")
    k, groups, before, step = NEIGHBOURS, None, None, 0
    edges = stored(cell_lists(kinds, k, large, step), "neighbours")
    true_links = stored(audited_links(kinds, large, threshold), "audited-links")
    while True:
        step += 1
        edges = stored(refine(kinds, shortlists(edges.union(cell_lists(kinds, k, large, step)), k), k), "neighbours")
        near = links_among(edges, kinds, threshold)
        groups = stored(components(near), "vector-groups")
        state = groups.agg(F.count("*"), F.countDistinct("component")).first()
        placed = true_links.join(groups.select(F.col("member").alias("a"), F.col("component").alias("x")), "a", "left").join(
            groups.select(F.col("member").alias("b"), F.col("component").alias("y")), "b", "left")
        missed = placed.where("x is null or y is null or x <> y").count()
        if state == before and not missed:
            break
        if edges.where(F.col("score") >= threshold - ROUNDING).groupBy("a").count().where(F.col("count") >= k).limit(1).count() or state == before:
            k *= 2
        before = state
    inside = kinds.join(groups.withColumnRenamed("member", "vec_id"), "vec_id")
    blocks = inside.groupBy("component").agg(F.floor(F.count("*") / BLOCK_ROWS).alias("last"))
    dealt = inside.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("last") + 1)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), "last"))).select(
        "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "vec_id", "label", "copies", "embedding")
    links = dealt.groupBy("component", "low", "high").applyInArrow(count_links(threshold), "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("links"))
    known = kinds.join(links, "vec_id", "left").join(groups.withColumnRenamed("member", "vec_id"), "vec_id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    found = rows.join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    every = table.select(F.col("vec_id").cast("long").alias("vec_id"))
    full = every.join(found, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return full.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                       (component == F.col("vec_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of vectors with equal labels and a cosine of 0.98 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
