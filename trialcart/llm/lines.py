"""Drop lines that stand in many documents, keeping them in one.

Lines are compared by hash.  The hashes are range-partitioned together with
their document, and sorted by hash, then document, then line; each task streams
through its share once and drops what follows the first document of a common
line.  A line found everywhere thus spreads over several tasks; only the few
runs that a partition's border may cut are settled afterwards.  The result is a
compressed bitmap of kept lines for each document that loses some, not text.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialcart.llm.words import SPACES
from trialcart.session import run_dir

STREAMED = "doc_id long, line int, n_lines int, hash long, check int, docs long"


def document_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """A hash for each line of at least `least_chars` characters, without outer white space and A-Z lower-cased."""
    lines = docs.select("doc_id", F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"))
    lines = lines.select("doc_id", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("line", "text"))
    key = F.translate(F.btrim("text", F.lit(SPACES.decode())), string.ascii_uppercase, string.ascii_lowercase)
    return lines.where(F.length(key) >= least_chars).select(
        "doc_id", "line", "n_lines", F.xxhash64(key).alias("hash"), F.hash(key).alias("check"))


def stream_lines(least_docs: int):
    """Rows of dropped lines, from lines sorted by hash and falling document.

    A run of equal lines is settled once it spans `least_docs` documents, as it
    then loses all lines but those of its first document.  The first run of a
    partition may go on from the one before, and the last run may go on in the
    next: their unsettled lines keep their hash, and a row without a line says
    how many documents of the run are here and which is the first.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, first, last, docs, entered, held, out = None, None, None, 0, False, [], []

        def close(cut: bool) -> None:
            if run is not None and (cut or entered):
                out.append((first, None, None, *run, docs))
                out.extend((*x, *run, None) for x in held)

        for batch in batches:
            for doc, line, n_lines, *key in zip(*(c.to_pylist() for c in batch.columns)):
                if key != run:
                    close(cut=False)
                    entered = run is None
                    run, first, last, docs, held = key, doc, None, 0, []
                if doc != last:
                    last, docs = doc, docs + 1
                    if docs == least_docs and not entered:
                        out.extend((*x, None, None, None) for x in held if x[0] != first)
                        held = []
                if entered:
                    out.append((doc, line, n_lines, *key, None))
                elif docs < least_docs:
                    held.append((doc, line, n_lines))
                else:
                    out.append((doc, line, n_lines, None, None, None))
            yield rows_of(out)
            out = []
        close(cut=True)
        yield rows_of(out)

    def rows_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
        columns = list(zip(*rows)) or [()] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=["doc_id", "line", "n_lines", "hash", "check", "docs"])

    return stream


def keep_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for n, dropped in zip(batch["n_lines"].to_pylist(), batch["dropped"].to_pylist()):
            keep = np.ones(n, bool)
            keep[dropped] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_lines"], pa.array(maps, pa.binary())],
                                         names=["doc_id", "n_lines", "kept"])


def common_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """doc_id, n_lines and a zlib-compressed bitmap of kept lines, for documents that lose lines.

    Lines of at least `least_chars` characters that stand in at least
    `least_docs` documents are kept in the largest doc_id only, with all their
    repeats there.  Null and empty texts are one empty line; other columns are
    ignored; rows with the same doc_id count as one document.
    """
    spark = docs.sparkSession
    lines = document_lines(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), least_chars)
    order = ["hash", "check", F.desc("doc_id")]
    least_docs = max(least_docs, 2)  # a line of one document stays there
    path = run_dir(spark, "common-lines")
    lines.repartitionByRange(*order).sortWithinPartitions(*order, "line").mapInArrow(stream_lines(least_docs), STREAMED).write.parquet(path)
    streamed = spark.read.schema(STREAMED).parquet(path)
    # Two runs at most for each partition.
    runs = streamed.where("line is null").groupBy("hash", "check").agg(F.sum("docs").alias("in_docs"), F.max("doc_id").alias("keeper"))
    unsettled = streamed.where("line is not null and hash is not null").drop("docs").join(F.broadcast(runs), ["hash", "check"])
    dropped = streamed.where("line is not null and hash is null").select("doc_id", "line", "n_lines").union(
        unsettled.where((F.col("in_docs") >= least_docs) & (F.col("doc_id") < F.col("keeper"))).select("doc_id", "line", "n_lines"))
    return dropped.groupBy("doc_id").agg(F.max("n_lines").alias("n_lines"), F.collect_list("line").alias("dropped")).mapInArrow(
        keep_bitmaps, "doc_id long, n_lines int, kept binary")


def keep_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """`docs` with only the kept lines in `text`, and the number of dropped ones in `n_dropped`.

    Documents without a bitmap stay as they are.  A column `n_dropped` of
    `docs` is replaced; all others stay.
    """
    docs = docs.drop("n_dropped")
    schema = docs.withColumn("n_dropped", F.lit(0).cast("long")).schema

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, dropped = [], []
            for text, kept in zip(batch["text"], batch[batch.num_columns - 1]):
                text, kept = text.as_py(), kept.as_py()
                dropped.append(0)
                if kept is not None and text is not None:
                    lines = text.split("\n")
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(kept), np.uint8), count=len(lines))
                    text = "\n".join(x for x, k in zip(lines, bits) if k)
                    dropped[-1] = len(lines) - int(bits.sum())
                texts.append(text)
            columns = [pa.array(texts, pa.string()) if n == "text" else batch[i] for i, n in enumerate(schema.names[:-1])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(dropped, pa.int64())], names=schema.names)

    maps = bitmaps.select(F.col("doc_id").alias("id of bitmap"), F.col("kept").alias("kept lines"))
    return docs.join(maps, docs["doc_id"] == maps["id of bitmap"], "left").drop("id of bitmap").mapInArrow(keep, schema)


def common_line_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of each document, how many are dropped as common, and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.withColumn("n_lines", F.size(F.split("text", "\n", -1)).cast("long"))
    return keep_lines(counted, common_lines(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
