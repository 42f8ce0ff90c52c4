"""Remove passages that already stand earlier in the corpus, by relative Lempel-Ziv parsing.

The corpus is its own reference.  Every task turns the documents it reads into
reference blocks, indexed by the hash of each phrase of `phrase` words, and
each document is then factored greedily against all blocks: a factor starts at
a phrase that stands earlier (in a smaller doc_id, or further up in the same
document) and runs on for as long as each further word again ends such a
phrase.  So every factor is at least one phrase long and its ends are looked
up exactly; the words of all factors are the repeated ones.

The index is spread over tasks by hash, as numpy arrays packed per task, not
as a row for each phrase.  A block sends a phrase once however often it holds
it, so a passage found in a third of all documents is no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialcart.llm.words import slices, word_hashes, word_runs

PHRASE = 20
BLOCK_BYTES = 16 << 20
PACKED = "part int, hashes binary, docs binary, starts binary"
FACTORED = "doc_id long, n_words long, n_removed long, factors array<struct<start:int,length:int>>, text string"


def parts_for(docs: DataFrame, most: int = BLOCK_BYTES) -> int:
    """How many parts of about `most` bytes of text the documents make."""
    return max(1, round((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / most))


def squeeze(numbers: np.ndarray) -> bytes:
    """Slowly changing numbers as compressed differences."""
    steps = np.diff(numbers.astype(np.int64), prepend=0)
    return len(steps).to_bytes(8, "little") + pa.compress(steps.tobytes(), "zstd", asbytes=True)


def unsqueeze(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    return np.cumsum(np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd"), np.int64))


def packed(part: np.ndarray, hashes: np.ndarray | None, docs: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each part, holding the arrays of its entries in their order."""
    order = np.argsort(part.astype(np.int32), kind="stable")
    numbers, cuts = np.unique(part[order], return_index=True)
    if not len(numbers):
        return
    cuts = [*cuts.tolist(), len(part)]
    columns = [[x[order[a:b]].tobytes() if x is not None else b"" for a, b in zip(cuts, cuts[1:])] if x is hashes else
               [squeeze(x[order[a:b]]) for a, b in zip(cuts, cuts[1:])] for x in (hashes, docs, starts)]
    yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)],
                                     names=["part", "hashes", "docs", "starts"])


def unpacked(table: pa.Table, name: str) -> np.ndarray:
    """The numbers of all rows in a row."""
    return np.concatenate([np.zeros(0, np.int64), *(unsqueeze(x.as_py()) for x in table[name])])


def index_blocks(parts: int, phrase: int):
    """Of each block, the first place of every phrase, and the places known to repeat one in the same block.

    The latter have no hash; they go to a part chosen by document.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slices(batches, most=2 << 20):
            block = block.take(pc.sort_indices(block["doc_id"]))
            hashes, text, starts = word_runs(*word_hashes(block["text"]), phrase)
            docs = block["doc_id"].to_numpy(zero_copy_only=False)[text]
            first = np.sort(np.unique(hashes, return_index=True)[1])
            yield from packed(hashes[first] % np.uint64(parts), hashes[first], docs[first], starts[first])
            again = np.ones(len(hashes), bool)
            again[first] = False
            yield from packed(docs[again] % parts, None, docs[again], starts[again])

    return index


def look_up(parts: int):
    """Of one part of the index, the places whose phrase stands earlier, dealt by document."""

    def find(table: pa.Table) -> pa.Table:
        own = pc.greater(pc.binary_length(table["hashes"]), 0)
        index, known = table.filter(own), table.filter(pc.invert(own))
        hashes = np.frombuffer(b"".join(x.as_py() for x in index["hashes"]), np.uint64)
        docs, starts = unpacked(index, "docs"), unpacked(index, "starts")
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        order = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
        order = order[np.lexsort((starts[order], docs[order], hashes[order]))]
        order = order[1:][hashes[order][1:] == hashes[order][:-1]]
        docs = np.concatenate([docs[order], unpacked(known, "docs")])
        starts = np.concatenate([starts[order], unpacked(known, "starts")])
        return pa.Table.from_batches(packed(docs % parts, None, docs, starts),
                                     schema=pa.schema([("part", pa.int32()), *((n, pa.binary()) for n in ("hashes", "docs", "starts"))]))

    return find


def factors_of(starts: np.ndarray, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedy factors from the sorted places of repeated phrases: first word and length of each."""
    cuts = np.flatnonzero(np.diff(starts) > 1) + 1
    first = starts[np.concatenate([[0], cuts])]
    last = starts[np.concatenate([cuts - 1, [len(starts) - 1]])]
    return first, last - first + phrase


def drop_factors(phrase: int):
    def drop(texts: pa.Table, found: pa.Table) -> pa.Table:
        docs, starts = unpacked(found, "docs"), unpacked(found, "starts")
        order = np.lexsort((starts, docs))
        docs, starts = docs[order], starts[order]
        rows = []
        for doc, text in zip(texts["doc_id"].to_pylist(), texts["text"]):
            words = (text.as_py() or "").encode().split()
            a, b = np.searchsorted(docs, [doc, doc + 1])
            removed, factors = 0, []
            if b > a:
                keep = np.ones(len(words), bool)
                factors = [{"start": s, "length": n} for s, n in zip(*(x.tolist() for x in factors_of(starts[a:b], phrase)))]
                for f in factors:
                    keep[f["start"]: f["start"] + f["length"]] = False
                removed = len(words) - int(keep.sum())
                n_words, words = len(words), [words[i] for i in np.flatnonzero(keep)]
            else:
                n_words = len(words)
            rows.append((doc, n_words, removed, factors, b" ".join(words).decode()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])), pa.string())
        names = ("doc_id", "n_words", "n_removed", "factors", "text")
        return pa.table({n: pa.array([r[i] for r in rows], k) for i, (n, k) in enumerate(zip(names, kinds))})

    return drop


def drop_repeated_passages(docs: DataFrame, phrase: int = PHRASE) -> DataFrame:
    """Each document without the words of any `phrase` consecutive words that stand earlier in the corpus.

    Takes `doc_id` (unique, not null) and `text`; other columns are ignored.
    Returns doc_id, n_words, n_removed, the removed factors (first word and
    length; neighbours may overlap) and the words left, joined by one space.
    Null and empty texts have no words and give an empty text; a text shorter
    than a phrase is kept whole.  Repeats are judged on the input, not on what
    is left of it.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = parts_for(docs)
    index = docs.mapInArrow(index_blocks(parts, phrase), PACKED)
    found = index.groupBy("part").applyInArrow(look_up(parts), PACKED)
    dealt = docs.withColumn("part", F.pmod("doc_id", F.lit(parts)).cast("int"))
    return dealt.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(drop_factors(phrase), FACTORED)


def repeated_passage_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document stand earlier in the corpus, and a digest of those left."""
    kept = drop_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
