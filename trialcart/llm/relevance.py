"""Score documents by cross-entropy difference between a target and a background model.

Both models predict a word from the one before it, over the same vocabulary:
every word of the corpus.  The background model counts all documents; the
target model is an even blend of it with counts of the chosen documents.
Neither counts the document being scored.  Its score is its mean loss under the
background less that under the target: above 0 for text like the target, and
log(1/2) at least.  Both models leave the same share to word pairs that no other
document has, so these tell nothing: they add 0.

Word pairs are spread over tasks by their first word, in packed arrays, so one
task has all counts of a context and adds up what its pairs give each document.
These gains go back packed by the slice of texts that the pairs came from, so
what moves grows with the text and not with texts times tasks.
Frequent first words and frequent pairs are counted beforehand.  With these
totals known, pairs of a frequent first word can be spread by the whole pair, and
frequent pairs by document, so no task's share grows with a word's frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialcart.llm.groups import stored
from trialcart.llm.neardup import marked as marked_ids
from trialcart.llm.repeats import squeeze, unsqueeze
from trialcart.llm.words import mix, slices, word_hashes

BLOCK_BYTES = 20 << 20
FREQUENT = 500_000  # occurrences from which a word or pair is too much for one task
SLICE_BYTES = 2 << 20
BLEND = 0.5  # the background's share in the target model
BROADCAST_IDS = 1_000_000  # chosen documents up to which their ids go to every task, about 50 MB
PACKED = "part int, slice long, pairs binary, docs binary, counts binary, around binary"
GAINS = "slice long, docs binary, gains binary, words binary"


class Totals(NamedTuple):
    """Counts in all documents and in the chosen ones, by ascending key."""

    keys: np.ndarray
    background: np.ndarray
    target: np.ndarray

    def place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are listed, and the places of those."""
        at = np.searchsorted(self.keys, keys)
        listed = at < len(self.keys)
        listed[listed] = self.keys[at[listed]] == keys[listed]
        return listed, at[listed]


def word_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Each word with the one before it, and the index of its text.

    A pair's upper half is the hash of its first word (0 at a text's start).
    """
    words, at = word_hashes(batch["text"])
    before = np.roll(words, 1) >> np.uint64(32)
    before[at[:-1][np.diff(at) > 0]] = 0
    return before << np.uint64(32) | words >> np.uint64(32), np.repeat(np.arange(batch.num_rows), np.diff(at))


def often(docs: DataFrame, least: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and pairs among which are all with `least` occurrences in `size` bytes of text, ascending.

    A slice reports what has half of its share of `least` there.  Whatever
    others leave out makes less than half of `least`, so the rest is reported.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE_BYTES):
            pairs, _ = word_pairs(batch)
            share = least / 2 * (pc.sum(pc.binary_length(batch["text"])).as_py() or 0) / size
            for whole, keys in ((False, pairs >> np.uint64(32)), (True, pairs)):
                keys, counts = np.unique(keys, return_counts=True)
                keys, counts = keys[counts >= share], counts[counts >= share]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), whole)), pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))],
                                                 names=["whole", "key", "n"])

    found = docs.mapInArrow(report, "whole boolean, key long, n long").groupBy("whole", "key").agg(F.sum("n").alias("n")).where(F.col("n") >= least / 2).toArrow()
    whole, keys = found["whole"].to_numpy(), found["key"].to_numpy().view(np.uint64)
    return np.sort(keys[~whole.astype(bool)]), np.sort(keys[whole.astype(bool)])


def frequent(marked: DataFrame, least: int, size: int) -> tuple[Totals, Totals]:
    """Totals of the first words and of the pairs that stand too often for one task."""
    none = np.zeros(0, np.int64)
    listed = [Totals(keys, none, none) for keys in often(marked.select("text"), least, size)] if size else [Totals(none.view(np.uint64), none, none)] * 2
    n = [len(x.keys) for x in listed]
    if not n[0]:
        return listed[0], listed[1]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, sum(n)), np.int64)
        for batch in slices(batches, most=SLICE_BYTES):
            pairs, doc = word_pairs(batch)
            chosen = batch["target"].to_numpy(zero_copy_only=False).astype(bool)[doc]
            for totals, keys, start in ((listed[0], pairs >> np.uint64(32), 0), (listed[1], pairs, n[0])):
                found, at = totals.place(keys)
                sums[0] += np.bincount(at + start, minlength=sum(n))
                sums[1] += np.bincount(at[chosen[found]] + start, minlength=sum(n))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sum(n))), *map(pa.array, sums)], names=["place", "background", "target"])

    found = marked.mapInArrow(tally, "place long, background long, target long").groupBy("place").agg(
        F.sum("background").alias("background"), F.sum("target").alias("target")).toArrow().sort_by("place")
    background, target = found["background"].to_numpy(), found["target"].to_numpy()
    return Totals(listed[0].keys, background[:n[0]], target[:n[0]]), Totals(listed[1].keys, background[n[0]:], target[n[0]:])


def pack_pairs(parts: int, contexts: Totals, known: Totals):
    """Each document's word pairs, their counts, and how often it has their first words; targets have negative counts."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        for number, batch in zip(numbers, slices(batches, most=SLICE_BYTES)):
            pairs, doc = word_pairs(batch)
            if not len(pairs):
                continue
            order = np.lexsort((pairs, doc))
            pairs, doc = pairs[order], doc[order]
            new = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]) | (doc[1:] != doc[:-1])]))
            counts = np.diff(np.append(new, len(pairs)))
            pairs, doc = pairs[new], doc[new]
            context = np.cumsum(np.concatenate([[False], (pairs[1:] ^ pairs[:-1]) >> np.uint64(32) > 0]) | (np.diff(doc, prepend=doc[0]) > 0))
            around = np.bincount(context, counts)[context].astype(np.int64)
            ids = batch["doc_id"].to_numpy()[doc]
            spread = pairs >> np.uint64(32)
            listed, _ = contexts.place(spread)
            spread[listed] = mix(pairs[listed])
            listed, _ = known.place(pairs)
            spread[listed] = mix(ids[listed].astype(np.uint64))
            part = (spread % np.uint64(parts)).astype(np.int64)
            counts = np.where(batch["target"].to_numpy(zero_copy_only=False)[doc], -counts, counts)
            order = np.argsort(part, kind="stable")
            part, pairs, ids, counts, around = part[order], pairs[order], ids[order], counts[order], around[order]
            cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part)).tolist()
            rows = [(part[a], number, pairs[a:b].tobytes(), squeeze(ids[a:b]), squeeze(counts[a:b]), squeeze(around[a:b])) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.int64(), *[pa.binary()] * 4))],
                                             names=["part", "slice", "pairs", "docs", "counts", "around"])

    return pack


def add_up(contexts: Totals, known: Totals):
    """What the pairs of a part give each document; totals that aren't listed are those of the part."""

    def add(table: pa.Table) -> pa.Table:
        pairs = np.frombuffer(b"".join(x.as_py() for x in table["pairs"]), np.uint64)
        docs = [unsqueeze(x.as_py()) for x in table["docs"]]
        ends = np.cumsum([len(x) for x in docs])
        counts, around = (np.concatenate([unsqueeze(x.as_py()) for x in table[c]]) for c in ("counts", "around"))
        chosen, counts = counts < 0, np.abs(counts)
        shares = []
        for keys, own, listed_totals in ((pairs, counts, known), (pairs >> np.uint64(32), around, contexts)):
            _, code = np.unique(keys, return_inverse=True)
            listed, at = listed_totals.place(keys)
            for which, total in ((chosen, listed_totals.target), (True, listed_totals.background)):
                found = np.bincount(code, counts * which)[code]
                found[listed] = total[at]
                shares.append(found - own * which)
        target, background = shares[0] / np.maximum(shares[2], 1), shares[1] / np.maximum(shares[3], 1)
        seen = background > 0
        gain = np.where(seen, counts * np.log((1 - BLEND) * target / np.where(seen, background, 1) + BLEND), 0)
        rows = []
        for ids, a, b in zip(docs, ends - [len(x) for x in docs], ends):
            first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
            rows.append((squeeze(ids[first]), np.add.reduceat(gain[a:b], first).tobytes(), squeeze(np.add.reduceat(counts[a:b], first))))
        return pa.table([table["slice"], *(pa.array(c, pa.binary()) for c in zip(*rows))], names=["slice", "docs", "gains", "words"])

    return add


def per_document(table: pa.Table) -> pa.Table:
    """Gains and words of a slice's documents, summed over parts."""
    docs, words = (np.concatenate([unsqueeze(x.as_py()) for x in table[c]]) for c in ("docs", "words"))
    ids, code = np.unique(docs, return_inverse=True)
    gains = np.frombuffer(b"".join(x.as_py() for x in table["gains"]))
    return pa.table({"doc_id": ids, "gain": np.bincount(code, gains), "words": np.bincount(code, words).astype(np.int64)})


def with_target(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """`docs` and whether each is chosen.

    Up to BROADCAST_IDS chosen ids meet the texts where these are read.  Beyond
    that only texts that a filter of bounded size doesn't clear are shuffled.
    """
    chosen = stored(chosen, "chosen")
    flag = F.coalesce("target", F.lit(False)).alias("target")
    named = chosen.withColumn("target", F.lit(True))
    if chosen.count() <= BROADCAST_IDS:
        return docs.join(F.broadcast(named), "doc_id", "left").select(*docs.columns, flag)
    marks, likely = marked_ids(chosen)
    unsure = docs.join(marks, likely).select(*docs.columns).join(named, "doc_id", "left")
    return stored(docs.join(marks, likely, "left_anti").withColumn("target", F.lit(False)).union(unsure.select(*docs.columns, flag)), "marked-texts")


def cross_entropy_difference(docs: DataFrame, target: DataFrame, least: int = FREQUENT) -> DataFrame:
    """doc_id, n_words and score (mean nats per word by which the target model predicts better).

    `target` holds the doc_id of the documents to resemble.  Null texts and
    texts without words have 0 words and a null score; rows with the same doc_id
    count as one document's.  Without any target each word pair that another
    document has gives log(1/2).  Words and pairs with `least` occurrences are spread
    over several tasks, which doesn't change scores.
    """
    chosen = target.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    marked = with_target(docs, chosen)
    contexts, known = frequent(marked, least, size)
    parts = max(1, round(size / BLOCK_BYTES))
    packed = marked.mapInArrow(pack_pairs(parts, contexts, known), PACKED)
    gains = packed.groupBy("part").applyInArrow(add_up(contexts, known), GAINS)
    found = gains.groupBy("slice").applyInArrow(per_document, "doc_id long, gain double, words long")
    found = found.groupBy("doc_id").agg(F.sum("gain").alias("gain"), F.sum("words").alias("words"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("words", F.lit(0)).cast("long").alias("n_words"), (F.col("gain") / F.col("words")).alias("score"))


def quality_relevance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much more each document reads like those labelled as good than like the whole corpus."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return cross_entropy_difference(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels.where("quality = 1"))
