"""Near-duplicate documents by fast similarity sketching.

A document is the set of its word shingles.  Each round hashes all shingles
into bins; a bin keeps the smallest value of the first round that reached it,
and a last resort round per bin fills what is left, so every coordinate of
every sketch is filled.  Bands of coordinates bring likely pairs together, and
pairs link only after their full sets were compared.

Documents with equal sets are one class from the start.  In each bucket of
similar classes, all are first compared with one hub, not with each other; only
buckets that this leaves in different groups are compared further, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialcart.llm.groups import components, stored
from trialcart.llm.words import mix, slices, word_hashes, word_runs

BANDS, ROWS = 24, 5
HUB_ROUNDS = 1
BLOCK_ROWS = 256
FILTER_SLOTS = 1 << 20  # of 64 bits each: 16 MB are broadcast at most
SKETCHED = "doc_id long, n_shingles long, set_sum long, set_mix long, bands array<long>"


def shingle_sets(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, sorted by text, and the text of each.

    A text with fewer than k words has one shingle of all its words, and one
    without words has none.
    """
    words, at = word_hashes(texts, lower=True)
    hashes, text, _ = word_runs(words, at, k)
    counts = np.diff(at)
    for n in range(1, k):
        few = np.flatnonzero(counts == n)
        if len(few):
            own, short, _ = word_runs(np.concatenate([words[at[i]: at[i] + n] for i in few]), np.arange(len(few) + 1) * n, n)
            hashes, text = np.concatenate([hashes, mix(own + np.uint64(n))]), np.concatenate([text, few[short]])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], text[new]


def sketches(hashes: np.ndarray, text: np.ndarray, texts: int, bins: int) -> np.ndarray:
    """One row of `bins` coordinates for each text that has shingles."""
    none = np.uint64(2**64 - 1)
    found = np.full(texts * bins, none)
    for turn in range(2 * bins):
        if not len(hashes):
            break
        values = mix(hashes + np.uint64((turn + 1) * 0x632BE59BD9B4E019 % 2**64))
        bin_ = (values % np.uint64(bins)).astype(np.int64) if turn < bins else turn - bins
        spot = text * bins + bin_
        free = found[spot] == none
        np.minimum.at(found, spot[free], values[free] >> np.uint64(1))
        full = (found.reshape(texts, bins) != none).all(axis=1)
        hashes, text = hashes[~full[text]], text[~full[text]]
    return found.reshape(texts, bins)


def sketch_rows(k: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, text = shingle_sets(batch["text"], k)
            n = batch.num_rows
            size = np.bincount(text, minlength=n)
            sums = np.zeros((2, n), np.uint64)
            np.add.at(sums[0], text, hashes)
            np.add.at(sums[1], text, mix(hashes))
            parts = sketches(hashes, text, n, BANDS * ROWS).reshape(n, BANDS, ROWS)
            bands = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(ROWS):
                bands = mix(bands * np.uint64(31) + parts[:, :, i])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(size, pa.int64()), *(pa.array(s.view(np.int64)) for s in sums),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(bands.reshape(-1).view(np.int64)))],
                names=["doc_id", "n_shingles", "set_sum", "set_mix", "bands"])

    return sketch


def like_hub(k: int, percent: int):
    """Documents whose full shingle set is similar enough to that of their hub.

    Rows come in runs of one hub, each run led by the hub's own text.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(0, np.uint64)
        for batch in slices(batches):
            hashes, text = shingle_sets(batch["text"], k)
            at = np.searchsorted(text, np.arange(batch.num_rows + 1))
            linked = np.zeros(batch.num_rows, bool)
            for i, leads in enumerate(batch["leads"].to_pylist()):
                one = hashes[at[i]: at[i + 1]]
                if leads:
                    own = one.copy()
                else:
                    both = len(np.intersect1d(own, one, assume_unique=True))
                    linked[i] = 100 * both >= percent * (len(own) + len(one) - both)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return compare


def similar_groups(k: int, percent: int):
    """Links between different groups, among the documents of two blocks of a bucket.

    Shared shingles are counted for all of them at once, as products of 0/1
    matrices; only links leave the task, not the pairs that were compared.
    """

    def compare(table: pa.Table) -> pa.Table:
        n, found = 0, []
        for batch in slices(table.to_batches()):
            hashes, text = shingle_sets(batch["text"], k)
            found.append((hashes, text + n))
            n += batch.num_rows
        hashes, text = (np.concatenate(x) for x in zip(*found))
        size = np.bincount(text, minlength=n)
        _, code, count = np.unique(hashes, return_inverse=True, return_counts=True)
        shared = count[code] > 1
        code, text = np.unique(code[shared], return_inverse=True)[1], text[shared]
        order = np.argsort(code, kind="stable")
        code, text = code[order], text[order]
        both = np.zeros((n, n))
        for start in range(0, int(code[-1]) + 1 if len(code) else 0, 4096):
            a, b = np.searchsorted(code, [start, start + 4096])
            has = np.zeros((n, 4096), np.float32)
            has[text[a:b], code[a:b] - start] = 1
            both += has @ has.T
        rep, group = table["rep"].to_numpy(), table["component"].to_numpy()
        linked = (100 * both >= percent * (size[:, None] + size - both)) & (group[:, None] != group) & (rep[:, None] > rep)
        a, b = np.nonzero(linked)
        return pa.table({"a": rep[a], "b": rep[b]})

    return compare


def marked(ids: DataFrame) -> tuple[DataFrame, Column]:
    """A filter of bounded size, one bit for each hash of an id, and the condition that a doc_id may be in it."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_SLOTS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash("doc_id"), F.lit(64)))
    marks = ids.groupBy(slot.alias("slot of id")).agg(F.bit_or(bit).alias("marks of ids"))
    return F.broadcast(marks), (slot == F.col("slot of id")) & (F.col("marks of ids").bitwiseAND(bit) != 0)


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of `docs` whose doc_id is in `ids`, which holds each once.

    Most texts aren't wanted, so the filter drops them before any text is
    shuffled.  It never drops a wanted one.  With hundreds of millions of ids
    it fills up and lets most texts pass; the join then decides alone.
    """
    marks, likely = marked(ids)
    # Both are inner joins, as Spark would move a semi-join of the ids ahead of the filter.
    return docs.join(marks, likely).select(*docs.columns).join(ids, "doc_id").select(*docs.columns)


def texts_without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of `docs` whose doc_id isn't in `ids`; only those that the filter can't clear are shuffled."""
    ids = stored(ids.distinct(), "left-out")
    marks, likely = marked(ids)
    unsure = docs.join(marks, likely).select(*docs.columns).join(ids.withColumn("is left out", F.lit(True)), "doc_id", "left")
    return docs.join(marks, likely, "left_anti").union(unsure.where(F.col("is left out").isNull()).select(*docs.columns))


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id linked, directly or through others) and kept.

    Documents link when their shingle sets of k words (A-Z lower-cased) overlap
    by at least `percent` of their union.  Null texts and texts without words
    link with nothing.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = stored(docs.mapInArrow(sketch_rows(k), SKETCHED), "sketches")
    key = ["n_shingles", "set_sum", "set_mix"]
    classes = stored(sketched.where("n_shingles > 0").groupBy(*key).agg(
        F.min("doc_id").alias("rep"), F.min_by("bands", "doc_id").alias("bands")), "classes")
    members = classes.select("rep", F.explode("bands").alias("bucket"))
    shared = stored(members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("rep")).alias("x"), F.bit_xor(F.xxhash64("rep", F.lit(1))).alias("y")).where("n > 1"), "shared-buckets")
    # The text that others were copied from meets more of them than they meet each other.
    met = members.join(shared, "bucket").groupBy("rep").agg(F.sum("n").alias("met"))
    # Buckets of different bands often hold the same classes; one of them is enough.
    different = shared.groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket")
    members = stored(members.join(different, "bucket").join(met, "rep"), "buckets")
    texts = stored(texts_of(docs, members.select(F.col("rep").alias("doc_id")).distinct()), "bucket-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        """Compare full sets of a with those of their hubs b, a hub's text standing once in each block of its documents."""
        pairs = stored(pairs.distinct(), "hub-pairs")
        blocks = pairs.groupBy("b").agg((F.floor(F.count("*") / BLOCK_ROWS) + 1).alias("blocks"))
        dealt = pairs.join(blocks, "b").select("a", "b", F.pmod(F.xxhash64("a"), "blocks").alias("block"), F.lit(False).alias("leads"))
        hubs = dealt.select(F.col("b").alias("a"), "b", "block", F.lit(True).alias("leads")).distinct()
        rows = dealt.union(hubs).join(texts.withColumnRenamed("doc_id", "a"), "a").select("a", "b", "block", "leads", "text")
        return rows.repartition("b", "block").sortWithinPartitions("b", "block", F.desc("leads")).mapInArrow(like_hub(k, percent), "a long, b long")

    group = members.select("rep").distinct().withColumn("component", F.col("rep"))
    links = None
    for turn in range(HUB_ROUNDS + 1):
        # Buckets whose classes aren't yet one group.
        placed = members.join(group, "rep")
        open_ = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                             F.max_by(F.struct("rep", "component"), F.struct("met", "rep") if turn == 0 else F.struct(F.xxhash64("rep", F.lit(turn)))).alias("hub"),
                                             F.count("*").alias("n")).where("low < high")
        if turn < HUB_ROUNDS:
            pairs = placed.join(open_, "bucket").where(F.col("component") != F.col("hub.component")).select(
                F.col("rep").alias("a"), F.col("hub.rep").alias("b"))
            found = linked(pairs)
        else:  # the rest, so that no link is lost
            blocks = placed.join(open_.select("bucket", F.floor(F.col("n") / BLOCK_ROWS).alias("last")), "bucket")
            blocks = blocks.withColumn("own", F.pmod(F.xxhash64("rep"), F.col("last") + 1)).withColumn(
                "other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
            found = blocks.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "rep", "component").join(
                texts.withColumnRenamed("doc_id", "rep"), "rep").groupBy("bucket", "low", "high").applyInArrow(similar_groups(k, percent), "a long, b long")
        found = stored(found, "near-links")
        if found.isEmpty():
            continue
        links = found if links is None else links.union(found)
        grouped = components(links)
        group = stored(members.select("rep").distinct().join(grouped.withColumnRenamed("member", "rep"), "rep", "left").select(
            "rep", F.coalesce("component", "rep").alias("component")), "near-groups")
    final = classes.join(group, "rep", "left").select(*key, F.coalesce("component", "rep").alias("component"))
    return sketched.drop("bands").join(final, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), k=3, percent=85)
