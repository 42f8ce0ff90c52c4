"""Small numeric cases with known answers."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from trialcart.models.explain import kernel_shap, shapley_direction
from trialcart.session import path_exists
from trialcart.models.learners import class_weight_table
from trialcart.operators.aggregates import equal_width_bins, trailing_mean
from trialcart.operators.encode import one_hot
from trialcart.operators.lines import keep_first, sort_rows
from trialcart.plans.profile import describe_numeric, profile_columns, spearman_pairs


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = describe_numeric(df, ["x"]).first()
    assert (r["count"], r["mean"]) == (4, 4.0)
    assert r["std"] == pytest.approx(4.082483, abs=1e-6)
    assert (r["q25"], r["q50"], r["q75"]) == pytest.approx((1.75, 2.5, 4.75))


def test_bias_corrected_moments(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = profile_columns(df, ["x"]).first()
    assert r["skewness"] == pytest.approx(1.763633, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(3.228, abs=1e-6)
    const = profile_columns(spark.createDataFrame([(2.0,)] * 5, "x double"), ["x"]).first()
    assert const["skewness"] is None and const["kurtosis"] is None


def test_trailing_mean_needs_a_full_window(spark):
    df = spark.createDataFrame([(w, float(w)) for w in (1, 2, 3, 4)], "WEEK_NO int, sales double")
    got = [r["m"] for r in df.select("WEEK_NO", trailing_mean(df, "WEEK_NO", "sales", 3).alias("m"))
                       .orderBy("WEEK_NO").collect()]
    assert got == [None, None, 2.0, 3.0]


def test_histogram_keeps_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,)], "v double")
    counts = [r["count"] for r in equal_width_bins(df, "v", 10).collect()]
    assert counts == [1, 1, 0, 0, 0, 0, 0, 0, 0, 1]
    assert equal_width_bins(df.filter("v > 100"), "v", 10).count() == 0


def test_one_hot_null_gives_zeros(spark):
    df = spark.createDataFrame([(1, 8), (2, None), (3, 13)], "id int, c long")
    out = one_hot(df, "c", "campaign", ["8", "13"]).orderBy("id").collect()
    assert [(r["campaign_8"], r["campaign_13"]) for r in out] == [(1, 0), (0, 0), (0, 1)]


def test_each_level_has_an_indicator_of_its_own(spark):
    levels = ["A", "A ", "A 2", "a", "b+"]
    df = spark.createDataFrame(list(enumerate(levels)), "id int, c string")
    out = one_hot(df, "c", "mailer", levels).orderBy("id")
    assert out.columns == ["id", "c", "mailer_A", "mailer_A_3", "mailer_A_2", "mailer_a_4", "mailer_b_plus"]
    assert [list(r)[2:] for r in out.collect()] == np.eye(5, dtype=int).tolist()


def test_first_row_per_key_and_sorting_put_nulls_last(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, 5, "y"), (1, 3, "z"), (2, None, "only"), (None, 1, "no key")], "k int, at int, v string")
    assert {(r["k"], r["v"]) for r in keep_first(df, ["k"], ["at"]).collect()} == {(1, "z"), (2, "only"), (None, "no key")}
    assert [r["v"] for r in sort_rows(df, ["k", "at"], [False, True]).collect()] == ["only", "z", "y", "x", "no key"]


def test_balanced_weights(spark):
    train = spark.createDataFrame([(i, 1 if i < 2 else 0) for i in range(6)], "ROW_ID long, label int")
    w = {(r["mode"], r["label"]): r["weight"] for r in class_weight_table(train).collect()}
    assert w[("balanced", 1)] == 1.5 and w[("balanced", 0)] == 0.75
    assert w[("ratio", 1)] == 2.0 and w[("fixed", 1)] == 1.965


def test_shapley_of_an_and_gate(spark):
    rows = spark.createDataFrame([(1, Vectors.dense([1.0, 1.0, 1.0]))], ["ROW_ID", "features"])
    background = spark.createDataFrame([(2, Vectors.dense([0.0, 0.0, 0.0]))], ["ROW_ID", "features"])

    def gate(df):
        x = vector_to_array("features")
        return df.withColumn("prediction", ((x[0] > 0.5) & (x[1] > 0.5)).cast("double"))

    phi = {r["feature"]: r["phi"] for r in kernel_shap(gate, rows, background, ["a", "b", "c"]).collect()}
    assert phi == pytest.approx({"a": 0.5, "b": 0.5, "c": 0.0})


def test_sampled_shapley_keeps_efficiency(spark):
    # Made-up rows: the model predicts 1 when the feature sum exceeds 4.
    import random
    rng = random.Random(4)
    pts = [(i, Vectors.dense([float(rng.random() < 0.5) for _ in range(10)])) for i in range(12)]
    rows = spark.createDataFrame(pts, ["ROW_ID", "features"])

    def model(df):
        x = vector_to_array("features")
        total = sum((x[j] for j in range(10)), F.lit(0.0))
        return df.withColumn("prediction", (total > 4).cast("double"))

    phi = kernel_shap(model, rows, rows, [f"f{j}" for j in range(10)], max_coalitions=64, seed=1)
    sums = {r["ROW_ID"]: r["s"] for r in phi.groupBy("ROW_ID").agg(F.sum("phi").alias("s")).collect()}
    preds = {r["ROW_ID"]: r["prediction"] for r in model(rows).collect()}
    mean = sum(preds.values()) / len(preds)
    for rid, s in sums.items():
        assert s == pytest.approx(preds[rid] - mean, abs=1e-6)


def test_moment_key_orders_like_the_pair(spark):
    from trialcart.operators.labels import moment_key
    edge = [-2147483648, -1, 0, 1, 2359, 2147483647]
    pairs = [(d, t) for d in edge for t in edge]
    df = spark.createDataFrame(pairs, "DAY int, TRANS_TIME int").select("DAY", "TRANS_TIME", moment_key().alias("k"))
    by_key = [(r["DAY"], r["TRANS_TIME"]) for r in df.orderBy("k").collect()]
    assert by_key == sorted(pairs)


def test_shapley_of_an_additive_model_with_many_features():
    """With 60 features, only the first matters: its value is 1 and all others are 0."""
    from trialcart.models.explain import coalition_design, shapley_solution

    masks, weights = coalition_design(60, 512)
    effect, share = shapley_solution(masks, weights)
    values = effect @ masks[:, 0].astype(float) + share
    assert np.allclose(values, np.eye(60)[0], atol=1e-9)
    with pytest.raises(ValueError):
        shapley_solution(*coalition_design(60, 64))


def test_direction_keeps_the_values_of_an_indicator_apart(spark):
    phi = spark.createDataFrame([(i, "flag", float(i > 0), 0.1) for i in range(10)], "ROW_ID int, feature string, value double, phi double")
    assert [(r["low"], r["high"], r["rows"]) for r in shapley_direction(phi).orderBy("bucket").collect()] == [(0, 0, 1), (1, 1, 9)]


def test_paths_are_looked_up_by_spark(spark, tmp_path):
    assert path_exists(spark, str(tmp_path)) and path_exists(spark, f"file://{tmp_path}")
    assert not path_exists(spark, str(tmp_path / "none"))


def test_ranks_and_quartiles_with_many_ties_and_nulls(spark):
    import pandas as pd

    rng = np.random.default_rng(3)
    n = 3000
    table = pd.DataFrame({"a": rng.integers(0, 3, n).astype(float), "b": rng.normal(size=n), "c": rng.exponential(size=n).round(1), "same": 1.0})
    table["b"] += table["a"]
    table.loc[rng.random(n) < 0.2, "c"] = None
    table.loc[rng.random(n) < 0.1, "a"] = None
    df = spark.createDataFrame([tuple(None if v != v else float(v) for v in r) for r in table.itertuples(index=False)],
                               "a double, b double, c double, same double")
    want = table.corr("spearman")
    for r in spearman_pairs(df, list(table)).collect():
        assert r["value"] == (None if "same" in (r["col_a"], r["col_b"]) else pytest.approx(want.loc[r["col_a"], r["col_b"]], abs=1e-9))
    for r in describe_numeric(df, list(table)).collect():
        assert [r["q25"], r["q50"], r["q75"]] == pytest.approx(list(table[r["column"]].quantile([0.25, 0.5, 0.75])), abs=1e-12)
