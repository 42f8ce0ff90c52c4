"""Find toxic passages: maximum-scoring segments over the log-odds of word stems.

Stems (the first letters of a word, so that inflected forms count together) get
the log-odds of standing in a toxic document, with all labelled text as a
Dirichlet prior.  A linear scan finds every maximal segment of a text.  As
scores are log-odds, chance segments of score S are expected n * exp(-S) times
in n clean words.  How unlikely chance makes the best passage by this
extreme-value estimate, calibrated on labelled documents, gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialcart.llm.groups import stored
from trialcart.llm.words import slices
from trialcart.session import run_dir

STEM = re.compile(r"(?<![^\W\d_])[^\W\d_]{1,4}")
PRIOR_SHARE = 0.1  # weight of the prior, as a share of all labelled text
LEAST_Z = 2.5
LABELLED_ROWS = 50_000  # labelled documents that the classifier learns from at most, chosen by hash
THRESHOLD = 0.7


def stems(text: str | None) -> list[str]:
    return STEM.findall(text.lower()) if text else []


def held_out(doc_id: Column) -> Column:
    """A fixed third of documents whose labels no model sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts = Counter(), Counter()
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            counts[toxic > 0].update(set(stems(text.as_py())))  # a long text is one witness for a stem
        found = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *(pa.array([c[w] for w in found], pa.int64()) for c in counts)],
                                         names=["stem", "clean", "toxic"])


def learn_stems(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """Log-odds of the stems that mark toxic text, and that of any other stem (below 0).

    `labels` has at most LABELLED_ROWS rows and goes to the texts, which stay where they are.
    """
    rows = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "toxic")
    path = run_dir(docs.sparkSession, "stem-counts")
    rows.mapInArrow(stem_counts, "stem string, clean long, toxic long").groupBy("stem").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).write.parquet(path)
    counts = docs.sparkSession.read.schema("stem string, clean long, toxic long").parquet(path)
    total = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).first()
    if not total["clean"] or not total["toxic"]:
        return {}, 0.0
    prior, weight = (F.col("clean") + F.col("toxic")) * PRIOR_SHARE, (total["clean"] + total["toxic"]) * PRIOR_SHARE
    share = {k: (F.col(k) + prior) / (total[k] + weight) for k in ("toxic", "clean")}
    odds = F.log(share["toxic"]) - F.log(share["clean"])
    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    scored = counts.select("stem", odds.alias("odds"), (odds / spread).alias("z"), *(v.alias(f"{k}_share") for k, v in share.items()))
    found = scored.where(F.col("z") >= LEAST_Z).collect()
    rest = [1 - sum(r[f"{k}_share"] for r in found) for k in ("toxic", "clean")]
    return {r["stem"]: r["odds"] for r in found}, min(math.log(max(rest[0], 1e-9) / max(rest[1], 1e-9)), -1e-4)


def segments(words: list[str], odds: dict[str, float], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, end, score), none overlapping, in one pass.

    Each listed stem opens a candidate from the running sum before it to the
    one after it.  A candidate joins the nearest earlier one that starts lower
    if that reaches no higher, and then is tried again.  Each keeps where that
    earlier one is, so those between are never passed twice.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for i, word in enumerate(words):
        if word in odds:
            low = total + other * (i - at)
            total, at = low + odds[word], i + 1
            start, lower = i, len(found) - 1
            while lower >= 0 and found[lower][2] >= low:
                lower = found[lower][4]
            while lower >= 0 and found[lower][3] < total:
                start, _, low, _, earlier = found[lower]
                del found[lower:]
                lower = earlier
            found.append((start, i + 1, low, total, lower))
    return [(a, b, high - low) for a, b, low, high, _ in found]


def evidence_of(score: float, words: int) -> float:
    """Minus the logarithm of the chance that clean text of this length has a passage of this score."""
    if score <= 0:
        return 0.0
    expected = math.log(words) - score  # logarithm of how many such passages chance would give
    return -math.log(-math.expm1(-math.exp(expected))) if expected > -30 else -expected


def toxic_passages(docs: DataFrame, odds: dict[str, float], other: float) -> DataFrame:
    """doc_id, its significant passages (first stem, end, score) and the evidence of the best one.

    Evidence doesn't grow with length alone.  Texts without a toxic stem, empty
    and null ones among them, have no passages and the least evidence, 0.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            passages, evidence = [], []
            for text in batch["text"]:
                words = stems(text.as_py())
                chance = math.log(len(words) + 1)
                found = segments(words, odds, other)
                evidence.append(evidence_of(max((s for _, _, s in found), default=0.0), len(words)))
                passages.append([{"first": a, "end": b, "score": s} for a, b, s in found if s > chance])
            kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(passages, kind), pa.array(evidence, pa.float64())],
                                             names=["doc_id", "passages", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, passages array<struct<first:int,end:int,score:double>>, evidence double")


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Intercept and slope of a logistic regression, by Newton's method with a small penalty."""
    rows, w = np.stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ rows, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))) @ rows.T + ridge * np.eye(2), rows @ (y - p) - ridge * w)
        w = w + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, passages, a score from 0 to 1 and predicted (1 from 0.7) for every document.

    `labels` has doc_id and toxic (0 or 1; null rows are ignored); held-out
    documents' labels are not read.  Only texts are scored; documents without
    words score no higher than any other.  Without labels of both kinds, all scores are 0.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labels.where("toxic is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    known = known.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS), "toxicity-labels")
    odds, other = learn_stems(docs.where(~held_out(F.col("doc_id"))), known)
    path = run_dir(spark, "toxic-passages")
    toxic_passages(docs, odds, other).write.parquet(path)
    scanned = spark.read.schema("doc_id long, passages array<struct<first:int,end:int,score:double>>, evidence double").parquet(path)
    sample = scanned.select("doc_id", "evidence").join(F.broadcast(known), "doc_id").collect()
    score = F.lit(0.0)
    if odds and len({r["toxic"] for r in sample}) == 2:
        a, b = logistic(np.array([r["evidence"] for r in sample]), np.array([float(r["toxic"] > 0) for r in sample]))
        score = 1 / (1 + F.exp(-(F.lit(a) + F.lit(b) * F.col("evidence"))))
    return scanned.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "passages", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from two thirds of the labelled ones."""
    scored = score_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.select("doc_id", "held_out", "score", "predicted")
