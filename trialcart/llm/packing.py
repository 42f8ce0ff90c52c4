"""Pack documents into as few fixed-length training sequences as possible, by bin completion.

Only lengths matter for packing, and there are at most as many lengths as a
sequence has tokens.  So Spark tokenizes and counts lengths, the search runs on
that small histogram, and its plan (patterns of lengths, each with the number
of sequences filled that way) is joined back to the pieces by length and rank.
The search therefore costs the same for a thousand and a trillion documents.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialcart.llm.tokens import token_ids
from trialcart.llm.words import slices
from trialcart.session import run_dir

CAPACITY = 2048
STEPS = 10_000  # fillings that the search places before it takes the best plan so far
RANKED_ROWS = 10_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def fillings(room: int, counts: dict[int, int]) -> Iterator[dict[int, int]]:
    """All ways to fill `room` to which no remaining piece can be added: least waste first, then largest lengths first."""
    lengths = sorted(x for x, n in counts.items() if n and x <= room)
    sums = [1]  # bit s of entry i: the first i lengths can make s
    for x in lengths:
        reached, left, step = sums[-1], min(counts[x], room // x), 1
        while left:
            reached |= reached << min(step, left) * x
            left -= min(step, left)
            step *= 2
        sums.append(reached & (2 << room) - 1)

    def split(total: int, below: int) -> Iterator[dict[int, int]]:
        if not total:
            yield {}
        for i in range(min(below, bisect_right(lengths, total)) - 1, -1, -1):
            x = lengths[i]
            for n in range(min(counts[x], total // x), 0, -1):
                if sums[i] >> total - n * x & 1:
                    for rest in split(total - n * x, i):
                        yield {x: n, **rest}

    for total in range(room, -1, -1):
        if sums[-1] >> total & 1:
            for found in split(total, len(lengths)):
                if all(found.get(x, 0) == counts[x] for x in lengths[:bisect_right(lengths, room - total)]):
                    yield found


def first_fit(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fillings and how often each is used, always taking the largest piece that fits."""
    counts, moves = dict(counts), []
    lengths = sorted(counts, reverse=True)
    while lengths:
        room, pattern = capacity, {}
        for x in lengths:
            if n := min(counts[x], room // x):
                pattern[x] = n
                room -= n * x
        times = min(counts[x] // n for x, n in pattern.items())
        for x, n in pattern.items():
            counts[x] -= n * times
        moves.append((pattern, times))
        lengths = [x for x in lengths if counts[x]]
    return moves


def search(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fillings and how often each is used, for the fewest sequences found.

    Each step completes the largest remaining length, as often as counts allow
    or once.  A branch ends when even full sequences for the rest can't beat
    the best plan, which at first is that of first-fit.  The search ends when
    no plan can be better, or after STEPS.
    """
    counts, rest = dict(counts), sum(x * n for x, n in counts.items())
    best, least = first_fit(counts, capacity), -(-rest // capacity)
    fewest, made = sum(times for _, times in best), 0
    moves: list[tuple[dict[int, int], int]] = []
    tried = [0]  # for each depth, how many choices were taken there

    def put(pattern: dict[int, int], times: int) -> None:
        nonlocal rest, made
        made += times
        for x, n in pattern.items():
            counts[x] -= n * times
            rest -= x * n * times

    for _ in range(STEPS):
        if fewest <= least or not tried:
            break
        top = max(x for x, n in counts.items() if n)
        counts[top] -= 1
        found = next(islice(fillings(capacity - top, counts), tried[-1] // 2, None), None)
        counts[top] += 1
        # Fillings come by rising waste, so none after one that wastes too much can do.
        if found is None or made + 1 + -(-(rest - top - sum(x * n for x, n in found.items())) // capacity) >= fewest:
            tried.pop()
            if moves:
                pattern, times = moves.pop()
                put(pattern, -times)
            continue
        pattern = {top: 1} | found
        pattern[top] = 1 + found.get(top, 0)
        times = min(counts[x] // n for x, n in pattern.items())
        once = tried[-1] % 2
        tried[-1] += 1 if times > 1 else 2
        times = 1 if once else times
        put(pattern, times)
        if made + -(-rest // capacity) >= fewest:
            put(pattern, -times)
            continue
        moves.append((pattern, times))
        if rest:
            tried.append(0)
        else:
            best, fewest = list(moves), made
            moves.pop()
            put(pattern, -times)
    return best


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Slots for all pieces: length, first rank within the length, number of ranks, first sequence, offset."""
    counts = {k: n for k, n in histogram.items() if n}
    used, slots, sequence = dict.fromkeys(counts, 0), [], 0
    for pattern, times in search(counts, capacity):
        offset = 0
        for x, n in pattern.items():
            for _ in range(n):
                slots.append((x, used[x], times, sequence, offset))
                used[x] += times
                offset += x
        sequence += times
    return slots


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = 0) -> DataFrame:
    """Token ids of each document and its `end` id, cut into pieces of at most `capacity`.

    Only documents longer than that are cut; their last piece may be shorter.
    Null and empty texts are one piece with the end id.  `ids_crc32` is the
    checksum of a piece's little-endian 32-bit ids.
    """
    last = end.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = token_ids(tokenizer)
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = ids.of(text.as_py() or "") + last
                for piece, at in enumerate(range(0, len(found), 4 * capacity)):
                    own = found[at: at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` with the sequence and offset of each, in few sequences of at most `capacity` tokens.

    Takes doc_id, piece and length (from 1 to capacity); other columns stay.
    `pieces` is read three times and must give the same rows each time.  An
    empty table gives an empty result.
    """
    spark = pieces.sparkSession
    rows = pieces.count()
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(rows // RANKED_ROWS + 1)))
    groups = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = groups.select("length", "salt", (F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")).alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    slots = spark.createDataFrame(plan(histogram, capacity),
                                  "length long, first long, times long, first_sequence long, offset long")
    ranked = salted.withColumn("own_rank", rank).join(before, ["length", "salt"]).withColumn("rank", F.col("before") + F.col("own_rank"))
    # At most a few slots for each length up to `capacity`, whatever the number of pieces.
    found = ranked.join(F.broadcast(slots), (ranked["length"] == slots["length"]) & (F.col("rank") >= F.col("first"))
                        & (F.col("rank") < F.col("first") + F.col("times")))
    return found.select(*(ranked[c] for c in pieces.columns),
                        (F.col("first_sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and place documents; `tokenizer` is a path on every machine."""
    path = run_dir(docs.sparkSession, "token-pieces")
    token_pieces(docs, tokenizer, capacity).write.parquet(path)
    return place(docs.sparkSession.read.schema(PIECES).parquet(path), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
