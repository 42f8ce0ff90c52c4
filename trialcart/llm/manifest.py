"""A Merkle manifest of a dataset: a digest for every row, one root for all, and a proof that ties them.

Rows form one hash tree for each value of a column, and the trees' roots form
a last one.  The leaves are cut into aligned blocks, each hashed up to its own
root where its rows are.  The blocks then climb together in a butterfly: in
each round, groups of `fanout` subtrees swap their roots, and every block of a
group hashes the common parent for itself.  So each block ends with all
siblings on its way to the root, and no pass leads back down.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialcart.llm.groups import numbered, stored

BLOCK_LEVELS = 12
STEPS = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns: `-` for null, else the length in bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof; it is the manifest's root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in a row, level by level and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def climb(nodes: DataFrame, fanout: int) -> DataFrame:
    """Hash the nodes of each tree (tree, at, size, node) up to its root, which replaces `node`.

    `steps` holds the siblings on the way.  Where the last subtree has fewer
    members than its siblings, each of them answers several of theirs.
    """
    nodes = nodes.select("tree", "at", "size", "node", F.array().cast(STEPS).alias("steps"))
    most = nodes.agg(F.max("size")).first()[0] or 0
    width = 1
    while width < most:
        at, size = F.col("at"), F.col("size")
        own = F.floor(at / width)
        first = F.floor(own / fanout) * fanout
        last = F.least(first + fanout, F.ceil(size / width)) - 1
        members = F.least(F.lit(width), size - own * width)

        def receivers(child: Column) -> Column:
            start, end = child * width + at % width, F.least((child + 1) * width, size) - 1
            others = F.when(start <= end, F.sequence(start, end, members)).otherwise(F.array().cast("array<bigint>"))
            return F.when(child == own, F.array(at)).otherwise(others)

        sent = nodes.withColumn("to", F.explode(F.flatten(F.transform(F.sequence(first, last), receivers))))
        met = sent.groupBy("tree", F.col("to").alias("at"), "size").agg(
            F.array_sort(F.collect_list(F.struct(own.alias("child"), "node"))).alias("roots"),
            F.max(F.when(F.col("to") == at, own)).alias("own"), F.max(F.when(F.col("to") == at, F.col("node"))).alias("node"),
            F.first(F.when(F.col("to") == at, F.col("steps")), ignorenulls=True).alias("steps"))

        def joined(keep) -> Column:
            return F.array_join(F.transform(F.filter("roots", keep), lambda r: r["node"]), "")

        step = F.struct(joined(lambda r: r["child"] < F.col("own")).alias("before"), joined(lambda r: r["child"] > F.col("own")).alias("after"))
        nodes = stored(met.select(
            "tree", "at", "size", F.when(size > width, F.sha2(joined(lambda r: F.lit(True)), 256)).otherwise(F.col("node")).alias("node"),
            F.when(size > width, F.concat("steps", F.array(step))).otherwise(F.col("steps")).alias("steps")), "butterfly")
        width *= fanout
    return nodes


def block_levels(leaves: list[str], size: int, fanout: int, most: int) -> list[list[str]]:
    """The nodes of one block level by level, up to its root or that of its tree of `size` leaves."""
    levels = [leaves]
    while len(levels) <= most and size > 1:
        below, size = levels[-1], -(-size // fanout)
        levels.append([sha256("".join(below[i: i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return levels


def block_root(fanout: int, levels: int):
    def root(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        top = block_levels(block["leaf"].to_pylist(), block["size"][0].as_py(), fanout, levels)[-1]
        size = -(-block["size"][0].as_py() // fanout**levels)
        return pa.table({"tree": block["tree"][:1], "at": block["block"][:1], "size": pa.array([size], pa.int64()), "node": top})

    return root


def block_proofs(fanout: int, levels: int):
    """The proofs of a block's rows: siblings inside the block, then those that the block has gathered."""

    def proofs(block: pa.Table, upper: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        place, steps, chosen = np.arange(len(block)), [], []
        for nodes in block_levels(block["leaf"].to_pylist(), block["size"][0].as_py(), fanout, levels)[:-1]:
            chosen.append(place + len(steps))
            starts = [i - i % fanout for i in range(len(nodes))]
            steps += [("".join(nodes[a:i]), "".join(nodes[i + 1: a + fanout])) for i, a in enumerate(starts)]
            place = place // fanout
        for step in upper["steps"][0].as_py():
            chosen.append(np.full(len(block), len(steps)))
            steps.append((step["before"], step["after"]))
        every = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)], names=["before", "after"])
        order = np.stack(chosen, axis=1).reshape(-1) if chosen else np.zeros(0, np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1) * len(chosen), pa.int32()), every.take(pa.array(order)))
        top = {n: pa.array([upper[n][0].as_py()] * len(block), pa.string()) for n in ("subroot", "root")}
        return pa.table({"row": block["row"]} | top | {"proof": lists})

    return proofs


def merkle_manifest(rows: DataFrame, tree: str, order: str, leaf: str, fanout: int = 2, levels: int = BLOCK_LEVELS) -> DataFrame:
    """`rows` with `subroot` (root of the row's tree), `root` (of all trees) and `proof` (siblings up to the root).

    `leaf` names the column of the rows' digests.  The rows of each value of
    `tree` (null is one) are hashed in ascending `order`, nulls first, rows of
    equal order by their digest; every `fanout` consecutive nodes become one,
    a last run may be shorter, until one is left.  The roots of the trees are
    hashed likewise, in the order of their values.  Blocks of `fanout ** levels`
    rows are hashed in one task each.  A single row is its own
    root and has an empty proof.  Other columns stay, except those with the
    names of the three new ones.  An empty table gives an empty result.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    block = F.floor(F.col("at") / fanout**levels)
    leaves = numbered(rows.select(F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
                                  F.col(order).alias("place"), F.col(leaf).alias("leaf"), F.struct(*kept).alias("row")),
                      "tree", "place", "leaf").withColumn("block", block)
    blocks = leaves.select("tree", "block", "at", "size", "leaf").groupBy("tree", "block").applyInArrow(
        block_root(fanout, levels), "tree string, at long, size long, node string")
    blocks = climb(stored(blocks, "block_roots"), fanout)
    roots = blocks.where("at = 0").select(F.lit("").alias("all"), F.col("tree").alias("value"), "node")
    roots = numbered(roots, "all", "value")
    tops = climb(roots.select(F.col("all").alias("tree"), "at", "size", "node"), fanout).select("at", F.col("node").alias("root"), F.col("steps").alias("above"))
    tops = roots.select("at", F.col("value").alias("tree")).join(tops, "at").drop("at")
    upper = blocks.join(tops, "tree").select("tree", F.col("at").alias("block"), F.col("node").alias("subroot"), "root",
                                             F.concat("steps", "above").alias("steps"))
    schema = T.StructType([leaves.schema["row"], *(T.StructField(n, T.StringType()) for n in ("subroot", "root"))]).add(
        "proof", T.ArrayType(T.StructType().add("before", "string").add("after", "string")))
    proven = leaves.groupBy("tree", "block").cogroup(upper.groupBy("tree", "block")).applyInArrow(block_proofs(fanout, levels), schema)
    return proven.select("row.*", "subroot", "root", "proof")
