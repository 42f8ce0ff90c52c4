"""Split laws, scoring laws and model persistence on rows built here."""

import pytest
from pyspark.ml.linalg import Vectors

from trialcart.models import learners
from trialcart.models.splits import shuffle_splits, stratified_folds, stratified_split


@pytest.fixture(scope="module")
def labelled(spark):
    # 1,003 rows, a third positive, with ids that are not contiguous.
    return spark.createDataFrame([(i * 7 + 3, 1 if i % 3 == 0 else 0) for i in range(1003)], "ROW_ID long, label int")


def counts(df, *by):
    return {tuple(r[:-1]): r[-1] for r in df.groupBy(*by).count().collect()}


def test_split_is_exact_per_label(labelled):
    split = stratified_split(labelled, 0.8, seed=5)
    n = counts(labelled, "label")
    got = counts(split.filter("split = 'train'"), "label")
    assert got == {(1,): round(0.8 * n[(1,)] + 1e-9), (0,): int(0.8 * n[(0,)] + 0.5)}
    assert split.count() == labelled.count()


def test_split_ignores_partitioning(labelled):
    a = sorted(stratified_split(labelled, 0.8, seed=5).collect())
    b = sorted(stratified_split(labelled.repartition(11), 0.8, seed=5).collect())
    c = sorted(stratified_split(labelled, 0.8, seed=6).collect())
    assert a == b and a != c


def test_shuffle_splits_validate_quota(labelled):
    splits = shuffle_splits(labelled, 5, 0.1, seed=1)
    n = counts(labelled, "label")
    per = counts(splits.filter("role = 'validate'"), "split_no", "label")
    for s in range(5):
        for lab in (0, 1):
            assert per[(s, lab)] == int(0.1 * n[(lab,)] + 0.5)
    firsts = [set(r["ROW_ID"] for r in splits.filter(f"role = 'validate' AND split_no = {s}").collect()) for s in (0, 1)]
    assert firsts[0] != firsts[1]


def test_folds_are_balanced(labelled):
    folds = stratified_folds(labelled, 5, seed=2)
    assert folds.count() == labelled.count()
    sizes = counts(folds, "label", "fold")
    for lab in (0, 1):
        vals = [sizes[(lab, f)] for f in range(5)]
        assert max(vals) - min(vals) <= 1


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows with a planted signal: the label is the first feature most of the time.
    rows = []
    for i in range(400):
        a = 1.0 if i % 2 == 0 else 0.0
        b = float(i % 5)
        label = a if i % 10 else 1.0 - a
        rows.append((i, Vectors.dense([a, b]), label))
    return spark.createDataFrame(rows, ["ROW_ID", "features", "label"])


def test_scoring_with_the_saved_vocabulary_matches_the_fitted_model(spark, smoke_dir):
    from trialcart import modelling
    ctx = modelling.ModelContext(spark, smoke_dir)
    model = modelling.fit_and_save(ctx, "tree", modelling.PRESETS["tree"])
    before = {r["ROW_ID"]: r["prediction"] for r in learners.predict(model, ctx.frame).collect()}
    after = {r["ROW_ID"]: r["prediction"] for r in modelling.score_rows(spark, smoke_dir, "tree").collect()}
    assert after == before


def test_compared_models_share_one_stored_training_table(spark, smoke_dir, monkeypatch):
    from trialcart import modelling
    stored, part = [], modelling.ModelContext.part
    monkeypatch.setattr(modelling.ModelContext, "part", lambda ctx, name: stored.append(name) or part(ctx, name))
    monkeypatch.setattr(modelling, "COMPARED", ("tree", "tree_balanced"))
    monkeypatch.setattr(modelling, "fit_stack", lambda ctx: learners.fit(modelling.PRESETS["tree"], ctx.train))
    scores = modelling.compare_models(spark, smoke_dir)
    assert {(r["model"], r["partition"]) for r in scores.collect()} == {
        (m, p) for m in ("majority", "stratified", "tree", "tree_balanced", "stack") for p in ("train", "test")}
    assert sorted(stored) == ["test", "train"]
