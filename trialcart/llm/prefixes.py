"""The prefix trie of conversations: which openings they share, and what caching these would save.

Turns are hashed in blocks of a fixed length, and running totals over the
blocks name every conversation's state after each block.  Conversations are
first grouped by these states alone.  Only where the conversations behind one
state go on with different blocks are the blocks opened and compared turn by
turn; elsewhere all turns of a block have the same members.

A node belongs to its smallest conversation, so each node of a conversation's
path either is its own or has an earlier owner.  Sums over a subtree are then
sums over the owners that pass through its top, without a walk down the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialcart.llm.groups import numbered, stored

BLOCK_TURNS = 4
SPAN = 1024
ROOT = "0-0-0"


def running_totals(rows: DataFrame, group: str, place: str, *values: str) -> DataFrame:
    """`rows` with each of `values` replaced by its total over the group's rows up to this one, by `place`.

    Totals of spans of places are added up first, so a large group is no task's burden.
    """
    rows = rows.withColumn("_span", F.floor(F.col(place) / SPAN))
    spans = rows.groupBy(group, "_span").agg(*(F.sum(v).alias(f"_{v}") for v in values))
    earlier = Window.partitionBy(group).orderBy("_span")
    spans = spans.select(group, "_span", *((F.sum(f"_{v}").over(earlier) - F.col(f"_{v}")).alias(f"_{v}") for v in values))
    within = Window.partitionBy(group, "_span").orderBy(place)
    both = rows.withColumns({v: F.sum(v).over(within) for v in values}).join(spans, [group, "_span"])
    return both.withColumns({v: F.col(v) + F.col(f"_{v}") for v in values}).drop("_span", *(f"_{v}" for v in values))


def numbers(digest: Column) -> list[Column]:
    """Two numbers of 60 bits from a hexadecimal digest; their totals can't overflow."""
    return [F.conv(F.substring(digest, i, 15), 16, 10).cast("decimal(20,0)") for i in (1, 17)]


def state(depth: Column, left: Column, right: Column) -> Column:
    return F.concat_ws("-", depth, left, right)


def turn_blocks(turns: DataFrame, length: int) -> DataFrame:
    """Blocks of `length` turns: conv_id, its own `parent` and `end` state, and for each turn the states before and after it."""
    content = F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    placed = numbered(turns.select("conv_id", "turn", content.alias("content"), F.char_length("text").cast("long").alias("length")),
                      "conv_id", "turn", "content")
    left, right = numbers(F.md5(F.concat(F.col("at").cast("string"), F.lit(":"), "content").cast("binary")))
    turn = F.struct((F.col("at") + 1).alias("depth"), "length", left.alias("left"), right.alias("right"))
    blocks = placed.groupBy("conv_id", F.floor(F.col("at") / length).alias("block")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.sum(left).alias("left"), F.sum(right).alias("right"),
        F.sum(left).alias("own_left"), F.sum(right).alias("own_right"))
    blocks = running_totals(blocks, "conv_id", "block", "left", "right")

    def upto(n: Column, side: str) -> Column:
        start = (F.col(side) - F.col(f"own_{side}")).cast("decimal(38,0)")
        return F.aggregate(F.slice("turns", 1, n), start, lambda total, t: (total + t[side]).cast("decimal(38,0)"))

    def with_states(t: Column, i: Column) -> Column:
        return F.struct(t["depth"].alias("depth"), t["length"].alias("length"),
                        state(t["depth"] - 1, upto(i, "left"), upto(i, "right")).alias("up"),
                        state(t["depth"], upto(i + 1, "left"), upto(i + 1, "right")).alias("node"))

    blocks = blocks.select("conv_id", "block", F.transform("turns", with_states).alias("turns"))
    return stored(blocks.select("*", F.col("turns")[0]["up"].alias("parent"), F.element_at("turns", -1)["node"].alias("end")), "turn_blocks")


def shared_nodes(blocks: DataFrame) -> DataFrame:
    """Every turn at which some conversation stands: node, up, depth, length of its text, members and the smallest of these."""
    kinds = stored(blocks.groupBy("parent", "end").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns")), "block_kinds")
    only = kinds.groupBy("parent").agg(F.count("*").alias("n"), F.first(F.struct("n_convs", "conv_id", "turns")).alias("one")).where("n = 1")
    straight = only.select("one.n_convs", "one.conv_id", F.explode("one.turns").alias("t")).select("t.*", "n_convs", "conv_id")
    branched = kinds.join(only.select("parent"), "parent", "left_anti").select("n_convs", "conv_id", F.explode("turns").alias("t"))
    compared = branched.groupBy("t.node").agg(*(F.first(f"t.{c}").alias(c) for c in ("depth", "length", "up")),
                                              F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return straight.unionByName(compared)


def prefix_trie(turns: DataFrame, others: DataFrame | None = None, length: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations' openings, and the node at which each conversation ends.

    Takes conv_id, turn, role and text, and in `others` the conv_id of
    conversations without turns.  Turns go by their number, nulls first, those
    of equal number by a digest of role and text; a null role or text counts
    as empty.  Rows without conv_id are no conversation's and stay out.

    The first table has a row per node: node, conv_id (its smallest member),
    depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves
    (childless nodes from here on) and saved_tokens (characters that all but
    one member needn't send again, from here on).  The second has conv_id and
    node.  Without conversations, both are empty.
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    blocks = turn_blocks(turns, length)
    ends = blocks.groupBy("conv_id").agg(F.max_by("end", "block").alias("node"))
    if others is not None:
        silent = others.where("conv_id is not null").select("conv_id").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.union(silent.select("conv_id", F.lit(ROOT)))
    ends = stored(ends, "conversation_ends")
    root = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("up"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("length"),
        "n_convs", "conv_id")
    nodes = stored(shared_nodes(blocks).unionByName(root), "trie_nodes")
    children = nodes.groupBy(F.col("up").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, "n_children"), "trie_nodes")

    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("length")).alias("saved_tokens"))
    paths = blocks.join(nodes.select("conv_id").distinct(), "conv_id", "left_semi").select("conv_id", F.explode("turns").alias("t"))
    paths = paths.select("conv_id", "t.depth", "t.node").join(own.where("depth > 0"), ["conv_id", "depth"], "left").fillna(0, ["n_leaves", "saved_tokens"])
    below = running_totals(paths.withColumn("from_end", -F.col("depth")), "conv_id", "from_end", "n_leaves", "saved_tokens")
    sums = below.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    everything = own.agg(F.lit(ROOT).alias("node"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    above = nodes.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    trie = nodes.join(sums.union(everything), "node").join(above, "up", "left")
    return trie.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends


def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list]]:
    """Consecutive rows of one node in each batch of (node, value)."""
    for batch in batches:
        pairs = zip(batch["node"].to_pylist(), batch["value"].to_pylist())
        yield from ((node, [v for _, v in run]) for node, run in groupby(pairs, key=lambda p: p[0]))


def joined_digests(ends: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of its conversations' numbers, ascending and joined by commas.

    Sorted ids are joined where they are; only these long strings then meet, and each is hashed as it arrives.
    """

    def join(batches):
        for node, ids in runs_of(batches):
            yield pa.RecordBatch.from_pydict({"node": [node], "first": [ids[0]], "value": [",".join(map(str, ids))]})

    def digest(batches):
        last, running = None, None
        for node, texts in runs_of(batches):
            if node != last:
                if last is not None:
                    yield pa.RecordBatch.from_pydict({"node": [last], "digest": [running.hexdigest()]})
                last, running = node, sha256()
            else:
                running.update(b",")
            running.update(",".join(texts).encode())
        if last is not None:
            yield pa.RecordBatch.from_pydict({"node": [last], "digest": [running.hexdigest()]})

    ids = ends.select("node", F.col("conv_id").alias("value"))
    joined = ids.repartitionByRange("node", "value").sortWithinPartitions("node", "value").mapInArrow(join, "node string, first long, value string")
    return joined.repartition("node").sortWithinPartitions("node", "first").select("node", "value").mapInArrow(digest, "node string, digest string")
