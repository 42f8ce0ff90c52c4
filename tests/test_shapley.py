import itertools
import shutil

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from trialcart import jobs, modelling
from trialcart.models import learners
from trialcart.models.explain import kernel_shap, shapley_importance


def model(df):
    x = vector_to_array("features")
    return df.withColumn("prediction", ((x[0] > 1) & (x[2] < 5) | (x[3] > x[0])).cast("double"))


def expected(points, x):
    """Shapley values by their definition, from all orders of the features."""
    def f(v):
        return float(v[0] > 1 and v[2] < 5 or v[3] > v[0])

    def value(inside):
        return sum(f([x[j] if j in inside else b[j] for j in range(4)]) for b in points) / len(points)

    phi = [0.0] * 4
    orders = list(itertools.permutations(range(4)))
    for order in orders:
        for k, j in enumerate(order):
            phi[j] += (value(order[: k + 1]) - value(order[:k])) / len(orders)
    return phi


def test_merged_rows_give_the_values_of_the_definition(spark):
    points = [[float(a), 7.0, float(b), float(c)] for a, b, c in [(0, 1, 2), (2, 1, 2), (2, 9, 0), (0, 9, 3), (2, 1, 2), (3, 4, 4), (0, 1, 0)]]
    rows = spark.createDataFrame([(i, Vectors.dense(p)) for i, p in enumerate(points)], ["ROW_ID", "features"])
    found = {(r["ROW_ID"], r["feature"]): (r["value"], r["phi"]) for r in kernel_shap(model, rows, rows, list("abcd")).collect()}
    assert len(found) == len(points) * 4
    for i, x in enumerate(points):
        for j, phi in enumerate(expected(points, x)):
            assert found[i, "abcd"[j]] == pytest.approx((x[j], phi), abs=1e-9)


@pytest.mark.parametrize("values", [[1.0, 1.0], [0.0, 4.0]])
def test_one_feature_or_none_that_varies(spark, values):
    rows = spark.createDataFrame([(i, Vectors.dense([2.0, 0.0, 9.0, v])) for i, v in enumerate(values)], ["ROW_ID", "features"])
    phi = {(r["ROW_ID"], r["feature"]): r["phi"] for r in kernel_shap(model, rows, rows, list("abcd")).collect()}
    change = 0.5 if values[0] != values[1] else 0.0
    assert [phi[i, "d"] for i in (0, 1)] == [-change, change]
    assert not any(v for (_, name), v in phi.items() if name != "d")


def test_sources_are_listed_but_not_read_to_see_whether_they_changed(spark, tmp_path):
    for name in modelling.MODEL_SOURCES:
        (tmp_path / f"{name}.parquet").write_text("made up for the test, not a table")
    first = modelling.stack_mark(modelling.ModelContext(spark, str(tmp_path)))
    assert first == modelling.stack_mark(modelling.ModelContext(spark, str(tmp_path)))
    (tmp_path / "coupon.parquet").write_text("changed")
    assert first != modelling.stack_mark(modelling.ModelContext(spark, str(tmp_path)))


def test_attributions_are_kept_until_a_source_changes(spark, smoke_dir, tmp_path, monkeypatch):
    folder = f"{tmp_path}/sources"
    shutil.copytree(smoke_dir, folder, copy_function=shutil.copyfile)  # not the sources' permissions
    fits = []

    def one_tree(ctx):
        fits.append(ctx)
        return learners.fit(learners.QUICK["tree"], ctx.train)

    monkeypatch.setattr(modelling, "fit_stack", one_tree)
    first = jobs.shapley_values(spark, folder)
    sums = first.groupBy("ROW_ID").agg(F.sum("phi").alias("s")).collect()
    predicted = {r["ROW_ID"]: r["prediction"] for r in learners.predict(one_tree(fits[0]), fits[0].test).collect()}
    mean = sum(predicted.values()) / len(predicted)
    assert len(sums) == len(predicted)
    assert all(r["s"] == pytest.approx(predicted[r["ROW_ID"]] - mean, abs=1e-6) for r in sums)

    fits.clear()
    ranked = jobs.shapley_importance(spark, folder).orderBy("rank").collect()
    assert ranked == shapley_importance(first).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert jobs.shapley_direction(spark, folder).agg(F.max("bucket")).first()[0] <= 5 and not fits
    spark.read.parquet(f"{folder}/coupon.parquet").toPandas().to_parquet(f"{folder}/coupon.parquet")
    jobs.shapley_values(spark, folder)
    assert len(fits) == 1
