"""Feature importance and model-agnostic Shapley attribution.

Kernel SHAP (Lundberg and Lee, 2017) as a Spark job.  For an explained row
x and a coalition z (the features taken from x), v(z) is the mean of the
model's prediction over background rows b with x's values on z and b's
elsewhere.  All rows share one coalition design, so the constrained
weighted least-squares fit reduces to a fixed matrix M and vector c
(computed once, d x m entries): phi = M (v - v0) + c (f(x) - v0), which
holds the efficiency law sum(phi) = f(x) - v0 exactly.  With few features
every coalition is enumerated and the values are the exact Shapley values;
otherwise coalitions are sampled from the Shapley kernel with a seed.

The evaluation grid (explained rows x coalitions x background rows) is merged
where rows look alike, and MLlib scores it in one distributed transform.  Its
size depends on parameters, not on the data.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trialcart.operators.aggregates import one_row_join


def gain_importance(model, features: list[str]) -> DataFrame:
    """feature, importance (normalised total impurity gain), rank (ties by name)."""
    spark = _session()
    imp = model.featureImportances.toArray()
    total = float(imp.sum())
    rows = [(f, float(imp[i]) / total if total > 0 else 0.0) for i, f in enumerate(features)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature")).cast("int"))


def split_importance(spark, model_path: str, features: list[str]) -> DataFrame:
    """feature, splits (internal nodes testing it over all trees), rank; read from the saved
    model's node table, in which leaves carry feature index -1."""
    nodes = spark.read.parquet(f"{model_path}/data")
    data = nodes.select("nodeData.*") if "nodeData" in nodes.columns else nodes
    counts = (data.filter(F.col("split.featureIndex") >= 0)
              .groupBy(F.col("split.featureIndex").alias("index")).agg(F.count(F.lit(1)).alias("splits")))
    names = spark.createDataFrame(list(enumerate(features)), "index int, feature string")
    out = names.join(F.broadcast(counts), "index", "left").select(
        "feature", F.coalesce("splits", F.lit(0)).cast("bigint").alias("splits"))
    return out.withColumn("rank", F.row_number().over(Window.orderBy(F.col("splits").desc(), "feature")).cast("int"))


def _session():
    return SparkSession.getActiveSession()


def coalition_design(d: int, max_coalitions: int = 256, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Coalition masks (m x d) and kernel weights.  All proper non-empty coalitions when they fit
    in `max_coalitions`, weighted by the Shapley kernel; otherwise paired samples drawn from the
    kernel's size distribution, each weighing the same."""
    if d <= 1:
        return np.zeros((0, d), dtype=bool), np.zeros(0)
    total = 2 ** d - 2
    if total <= max_coalitions:
        masks, weights = [], []
        for size in range(1, d):
            w = (d - 1) / (math.comb(d, size) * size * (d - size))
            for subset in itertools.combinations(range(d), size):
                m = np.zeros(d, dtype=bool)
                m[list(subset)] = True
                masks.append(m)
                weights.append(w)
        return np.array(masks), np.array(weights)
    rng = np.random.default_rng(seed)
    sizes = np.arange(1, d)
    p = (d - 1) / (sizes * (d - sizes))
    p = p / p.sum()
    masks = []
    while len(masks) < max_coalitions:
        size = rng.choice(sizes, p=p)
        m = np.zeros(d, dtype=bool)
        m[rng.choice(d, size=size, replace=False)] = True
        masks += [m, ~m]
    return np.array(masks[:max_coalitions]), np.ones(max_coalitions)


def shapley_solution(masks: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """M (d x m) and c (d) with phi = M y + c delta, y = v(z) - v0, delta = f(x) - v0, solving
    the weighted least squares on the coalitions under sum(phi) = delta."""
    m, d = masks.shape
    if d < 2:
        return np.zeros((d, m)), np.ones(d)
    z = masks.astype(float)
    xp = z[:, :-1] - z[:, [-1]]
    w = weights
    if np.linalg.matrix_rank(xp) < d - 1:
        raise ValueError(f"{m} coalitions don't determine the values of {d} features; draw more")
    a = np.linalg.pinv(xp.T @ (xp * w[:, None])) @ (xp.T * w)  # (d-1) x m
    az = a @ z[:, -1]
    big_m = np.vstack([a, -a.sum(axis=0, keepdims=True)])
    c = np.concatenate([-az, [1.0 + az.sum()]])
    return big_m, c


def varying_features(tables: list[DataFrame]) -> list[int]:
    """Indexes of the features with more than one value in all tables together."""
    both = reduce(DataFrame.union, [t.select(vector_to_array("features").alias("f")) for t in tables])
    ranges = both.select(F.posexplode("f").alias("j", "v")).groupBy("j").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    return sorted(r["j"] for r in ranges.where("lo < hi").collect())


def coalition_values(predict_fn, rows: DataFrame, background: DataFrame, masks: np.ndarray) -> DataFrame:
    """ROW_ID, coalition and `v`: the mean prediction with the row's values inside the coalition, the background's outside.

    Rows that agree inside a coalition are one, and so are background rows that
    agree outside it, so the model scores each distinct mixture once; its
    weight says how many background rows it stands for.
    """
    coalitions = F.broadcast(rows.sparkSession.createDataFrame(
        [(i, [bool(v) for v in m]) for i, m in enumerate(masks)], "coalition int, inside array<boolean>"))

    def shown(table: DataFrame, inside: bool) -> DataFrame:
        each = table.select("ROW_ID", vector_to_array("features").alias("f"), F.explode(F.sequence(F.lit(0), F.lit(len(masks) - 1))).alias("coalition"))
        return each.join(coalitions, "coalition").withColumn("f", F.zip_with("f", "inside", lambda v, i: F.when(i == F.lit(inside), v)))

    own = shown(rows, True).groupBy("coalition", "f").agg(F.min("ROW_ID").alias("first"), F.collect_list("ROW_ID").alias("members"))
    rest = shown(background, False).groupBy("coalition", F.col("f").alias("g")).agg(F.count("*").alias("weight"))
    grid = own.join(rest, "coalition").select(F.col("first").alias("ROW_ID"), "coalition", "weight", array_to_vector(
        F.zip_with("f", "g", lambda x, b: F.coalesce(x, b))).alias("features"))
    weighted = F.col("prediction").cast("double") * F.col("weight")
    values = predict_fn(grid).groupBy(F.col("ROW_ID").alias("first"), "coalition").agg((F.sum(weighted) / F.sum("weight")).alias("v"))
    return values.join(own.select("first", "coalition", "members"), ["first", "coalition"]).select(F.explode("members").alias("ROW_ID"), "coalition", "v")


def kernel_shap(predict_fn, rows: DataFrame, background: DataFrame, features: list[str], max_coalitions: int = 256,
                seed: int = 0, values_fn=None) -> DataFrame:
    """ROW_ID, feature, value, phi for each explained row and feature.

    `predict_fn(df)` takes a frame with ROW_ID and a `features` vector and
    returns it with a numeric `prediction`; other columns stay.  `rows` and
    `background` carry ROW_ID and `features`.  A feature with one value in all
    rows can't change a prediction: its phi is 0, and coalitions are drawn of
    the others alone.  `values_fn(rows, background, masks)` may give the same
    as `coalition_values` by a way that suits the model.
    """
    spark = rows.sparkSession
    used = varying_features([rows, background])
    small, weights = coalition_design(len(used), max_coalitions, seed)
    effects, share = shapley_solution(small, weights)
    masks = np.ones((len(small), len(features)), dtype=bool)
    masks[:, used] = small
    v0 = predict_fn(background.select("ROW_ID", "features")).agg(F.avg(F.col("prediction").cast("double")).alias("v0"))
    fx = predict_fn(rows.select("ROW_ID", "features")).select("ROW_ID", F.col("prediction").cast("double").alias("fx"))
    shares = {j: float(c) for j, c in zip(used, share)}
    names = spark.createDataFrame([(j, name, shares.get(j, 0.0)) for j, name in enumerate(features)], "j int, feature string, share double")
    cells = rows.select("ROW_ID", F.posexplode(vector_to_array("features")).alias("j", "value"))
    base = one_row_join(cells.join(fx, "ROW_ID").join(F.broadcast(names), "j"), v0)
    if len(small):
        design = spark.createDataFrame([(i, [float(w) for w in effects[:, i]]) for i in range(len(small))], "coalition int, effects array<double>")
        found = values_fn(rows, background, masks) if values_fn else coalition_values(predict_fn, rows, background, masks)
        values = one_row_join(found, v0).join(F.broadcast(design), "coalition")
        parts = values.select("ROW_ID", (F.col("v") - F.col("v0")).alias("gain"), F.posexplode("effects").alias("k", "effect"))
        places = spark.createDataFrame(list(enumerate(used)), "k int, j int")
        parts = parts.groupBy("ROW_ID", "k").agg(F.sum(F.col("effect") * F.col("gain")).alias("effect")).join(F.broadcast(places), "k")
        base = base.join(parts, ["ROW_ID", "j"], "left")
    else:
        base = base.withColumn("effect", F.lit(0.0))
    return base.select("ROW_ID", "feature", "value",
                       (F.coalesce("effect", F.lit(0.0)) + F.col("share") * (F.col("fx") - F.col("v0"))).alias("phi"))


def shapley_importance(phi: DataFrame) -> DataFrame:
    imp = phi.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    return imp.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mean_abs_phi").desc(), "feature")).cast("int"))


def shapley_direction(phi: DataFrame, buckets: int = 5) -> DataFrame:
    """Per feature and value bucket (near-equal counts, ties kept together): value range, rows and
    the mean and 10/50/90% quantiles of phi.  A feature with no more distinct values than buckets,
    such as a 0/1 indicator, has a bucket for each value.  The windows run per feature over the
    explained rows."""
    w = Window.partitionBy("feature").orderBy("value")
    n = F.count(F.lit(1)).over(Window.partitionBy("feature"))
    order = F.dense_rank().over(w)
    kinds = F.max("_order").over(Window.partitionBy("feature"))
    raw = phi.withColumn("_order", order).withColumn("_raw", F.when(kinds <= buckets, F.col("_order")).otherwise(
        F.floor((F.rank().over(w) - 1) * buckets / n)).cast("int"))
    numbered = raw.withColumn("bucket", F.dense_rank().over(Window.partitionBy("feature").orderBy("_raw")).cast("int"))
    return numbered.groupBy("feature", "bucket").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.count(F.lit(1)).alias("rows"),
        F.avg("phi").alias("mean_phi"),
        F.percentile("phi", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))).alias("_q")).select(
        "feature", "bucket", "low", "high", "rows", "mean_phi", F.col("_q")[0].alias("q10_phi"),
        F.col("_q")[1].alias("q50_phi"), F.col("_q")[2].alias("q90_phi"))
