"""Modelling jobs over the model rows of one category.

Model rows: category rows after the warm-up cut (WEEK_NO > 30) of
households with a known age band, labelled 1 for a first purchase.  The
features are the price shares and the named indicators of the written
indicator model table.  Every job splits the rows with the same seeded
stratified split, so all scores refer to the same test rows.
"""

from __future__ import annotations

import hashlib
import json
import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialcart.functions.hashing import seeded_uniform
from trialcart.models import explain, forests, learners, mixtures, stacking, tuning
from trialcart.models.learners import QUICK, Spec
from trialcart.models.metrics import binary_scores, confusion_counts, scores_from_counts
from trialcart.models.parallel import run_all
from trialcart.operators.aggregates import one_row_join
from trialcart.operators.encode import collect_vocabulary
from trialcart.models.splits import shuffle_splits, stratified_folds, stratified_split
from trialcart.plans import category, tables
from trialcart.session import path_exists, result_dir, run_dir
from trialcart.sources.tables import retail_tables, source_path, write_table

log = logging.getLogger(__name__)

SEED = 0
PRESETS = QUICK
COALITIONS = 256
MODEL_SOURCES = ("transaction_data", "product", "causal_data", "hh_demographic", "campaign_desc", "campaign_table", "coupon")


@dataclass
class ModelContext:
    spark: SparkSession
    data_dir: str
    seed: int = SEED

    @property
    def root(self) -> str:
        """Folder of the named results (saved models, attributions) of this source folder."""
        return result_dir(self.spark, self.data_dir) + "/yogurt"

    @cached_property
    def work(self) -> str:
        """A fresh folder for this run's intermediate tables."""
        return run_dir(self.spark, "modelling")

    @cached_property
    def table(self) -> DataFrame:
        return tables.prepare_model_tables(retail_tables(self.spark, self.data_dir), self.work)

    @cached_property
    def features(self) -> list[str]:
        return [c for c in self.table.columns if c not in ("ROW_ID", "label")]

    @cached_property
    def frame(self) -> DataFrame:
        """The model rows as vectors, stored so that small tables make few tasks and tree levels take no longer than they must."""
        return write_table(tables.feature_vectors(self.table), f"{self.work}/frame")

    @cached_property
    def split(self) -> DataFrame:
        return write_table(stratified_split(self.table.select("ROW_ID", "label"), 0.8, self.seed),
                           f"{self.work}/split")

    def part(self, name: str) -> DataFrame:
        rows = self.split.filter(F.col("split") == name).select("ROW_ID")
        return write_table(self.frame.join(rows, "ROW_ID", "left_semi"), f"{self.work}/{name}")

    @cached_property
    def train(self) -> DataFrame:
        return self.part("train")

    @cached_property
    def test(self) -> DataFrame:
        return self.part("test")

    @cached_property
    def shuffles(self) -> DataFrame:
        train_rows = self.split.filter(F.col("split") == "train").select("ROW_ID", "label")
        return write_table(shuffle_splits(train_rows, 5, 0.1, self.seed), f"{self.work}/shuffle_splits")

    def model_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"


def labelled_model_rows(t, categories=category.DEFAULT_CATEGORIES) -> DataFrame:
    """ROW_ID and int label of the model rows, without building features."""
    return category.known_band_rows(t, categories).select("ROW_ID", F.col("first_purchase").cast("int").alias("label"))


def light_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return stratified_split(labelled_model_rows(retail_tables(spark, data_dir)), 0.8, seed)


def train_rows_of(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "train").select("ROW_ID", "label")


# ---------------------------------------------------------------- baselines
def majority_baseline(split: DataFrame) -> DataFrame:
    """Predict the label more common among train rows (0 on a tie) for every test row."""
    train = split.filter(F.col("split") == "train").agg(
        F.when(F.count(F.when(F.col("label") == 1, 1)) > F.count(F.when(F.col("label") == 0, 1)), 1)
        .otherwise(0).alias("predicted"))
    test = split.filter(F.col("split") == "test")
    scored = one_row_join(test, train).withColumn("prediction", F.col("predicted"))
    counts = confusion_counts(scored)
    return scores_from_counts(one_row_join(counts, train)).select(
        "predicted", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "accuracy")


def stratified_guess(split: DataFrame, seed: int = SEED) -> DataFrame:
    """Each test row predicted 1 with probability p = train positive share (seeded per ROW_ID)."""
    prior = split.filter(F.col("split") == "train").agg(F.avg(F.col("label").cast("double")).alias("p"))
    test = one_row_join(split.filter(F.col("split") == "test"), prior)
    # Salted apart from the split's own hash, which decides which rows are test rows.
    return test.withColumn("prediction", (seeded_uniform(seed, F.lit("guess"), "ROW_ID") < F.col("p")).cast("int"))


def stratified_baseline(split: DataFrame, seed: int = SEED) -> DataFrame:
    guessed = stratified_guess(split, seed)
    stats = guessed.groupBy().agg(F.first("p").alias("p"), F.avg(F.col("prediction").cast("double")).alias("pred_share"))
    scores = binary_scores(guessed)
    return one_row_join(stats, scores).select(
        "p", "pred_share", "precision", "recall", "f1", "accuracy")


# ---------------------------------------------------------------- fitting
def fit_and_save(ctx: ModelContext, name: str, spec: Spec):
    model = learners.fit(spec, ctx.train)
    path = ctx.model_path(name)
    model.write().overwrite().save(path)
    describe_saved(ctx, name, spec, [path])
    return model


def describe_saved(ctx: ModelContext, name: str, spec: Spec, folders: list[str]) -> None:
    """Store what scoring needs beside a model that was saved in `folders`."""
    path, ignored = ctx.model_path(name), learners.unsupported(spec)
    if ignored:
        log.warning("%s: settings without an MLlib counterpart, not applied: %s", name, ", ".join(ignored))
    write_table(ctx.spark.read.parquet(f"{ctx.work}/category_vocabulary"), path + "_vocabulary")
    ctx.spark.createDataFrame([(name, spec.describe(), json.dumps(ctx.features), json.dumps(ignored), json.dumps(folders))],
                              "name string, spec string, features string, unsupported string, folders string") \
        .coalesce(1).write.mode("overwrite").json(path + "_info")


def train_and_predict(spark: SparkSession, data_dir: str, name: str, spec: Spec) -> DataFrame:
    ctx = ModelContext(spark, data_dir)
    if spec.family == "forest":
        folders = forests.fit_forest(spec, ctx.train, ctx.model_path(name))
        describe_saved(ctx, name, spec, folders)
        return forests.predict_forest(folders, ctx.test, f"{ctx.work}/forest")
    model = fit_and_save(ctx, name, spec)
    return learners.predict(model, ctx.test)


def stack_bases() -> dict[str, Spec]:
    return {name: PRESETS[name] for name in stacking.BASES}


def out_of_fold(spark: SparkSession, data_dir: str, method: str = "label") -> DataFrame:
    ctx = ModelContext(spark, data_dir)
    folds = stratified_folds(ctx.split.filter(F.col("split") == "train").select("ROW_ID", "label"), 5, ctx.seed)
    return stacking.out_of_fold(ctx.train, stack_bases(), 5, ctx.seed, method, folds)


def stack_mark(ctx: ModelContext) -> str:
    """Changes whenever a file of the sources or a setting of the stack does; files are listed, not read."""
    files = ctx.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [source_path(ctx.data_dir, name) for name in MODEL_SOURCES])
    files = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    settings = [PRESETS[name].describe() for name in (*stacking.BASES, "stack_final")]
    return hashlib.sha256(repr((files, settings, ctx.seed)).encode()).hexdigest()


def stored_with_mark(spark: SparkSession, path: str, mark: str) -> bool:
    """Whether what is stored at `path` was made from the sources and settings behind `mark`."""
    return path_exists(spark, path + "_mark/_SUCCESS") and spark.read.text(path + "_mark").first()[0] == mark


def write_mark(spark: SparkSession, path: str, mark: str) -> None:
    spark.createDataFrame([(mark,)], "mark string").coalesce(1).write.mode("overwrite").text(path + "_mark")


def fit_stack(ctx: ModelContext) -> stacking.StackedModel:
    model, _ = stacking.fit_stack(ctx.train, stack_bases(), PRESETS["stack_final"], ctx.work + "/stack", 5,
                                  ctx.seed, "label", True)
    model.save(ctx.model_path("stack"))
    write_mark(ctx.spark, ctx.model_path("stack"), stack_mark(ctx))
    return model


def stacked_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = ModelContext(spark, data_dir)
    model = fit_stack(ctx)
    return learners.predict(model, ctx.test)


def score_rows(spark: SparkSession, data_dir: str, name: str = "tree") -> DataFrame:
    """Score all model rows with the saved classifier, encoding the rows with the saved vocabulary.

    A classifier is fitted and saved first only where none is there yet.
    """
    ctx = ModelContext(spark, data_dir)
    path = ctx.model_path(name)
    if not path_exists(spark, path + "_info/_SUCCESS"):
        fit_and_save(ctx, name, PRESETS[name])
    info = spark.read.json(path + "_info").first()
    feats = json.loads(info["features"])
    t = retail_tables(spark, data_dir)
    vocab = collect_vocabulary(spark.read.parquet(path + "_vocabulary"))
    facts = tables.enriched_facts(t).filter((F.col("WEEK_NO") > 30) & F.col("age_ordinal").isNotNull())
    encoded = tables.encode(facts, vocab)
    missing = [f for f in feats if f not in encoded.columns]
    encoded = encoded.withColumns({f: F.lit(0) for f in missing})
    rows = tables.feature_vectors(encoded.select("ROW_ID", F.col("first_purchase").cast("int").alias("label"), *feats))
    folders = json.loads(info["folders"]) if "folders" in info else [path]
    return forests.predict_forest(folders, rows, f"{ctx.work}/scores").select("ROW_ID", "prediction", "probability")


def gain_importance(spark: SparkSession, data_dir: str, name: str = "tree") -> DataFrame:
    ctx = ModelContext(spark, data_dir)
    return explain.gain_importance(fit_and_save(ctx, name, PRESETS[name]), ctx.features)


def split_importance(spark: SparkSession, data_dir: str, name: str = "boosted_binned") -> DataFrame:
    ctx = ModelContext(spark, data_dir)
    fit_and_save(ctx, name, PRESETS[name])
    return explain.split_importance(spark, ctx.model_path(name), ctx.features)


def shapley_values(spark: SparkSession, data_dir: str, n: int = 1000, max_coalitions: int = COALITIONS) -> DataFrame:
    """Attributions of the stack's 0/1 prediction for the first n test rows, which are also the background.

    They are stored and read back.  While sources and settings stay the same,
    later calls read the stored ones.
    """
    ctx = ModelContext(spark, data_dir)
    path = ctx.root + "/shapley_values"
    mark = f"{stack_mark(ctx)} {n} {max_coalitions}"
    if stored_with_mark(spark, path, mark):
        return spark.read.parquet(path)
    stack = ctx.model_path("stack")
    model = stacking.StackedModel.load(spark, stack) if stored_with_mark(spark, stack, stack_mark(ctx)) else fit_stack(ctx)
    rows = write_table(ctx.test.orderBy("ROW_ID").limit(n).select("ROW_ID", "features"), ctx.work + "/shapley_rows")

    def predict_fn(df: DataFrame) -> DataFrame:
        return model.transform(df).select(*df.columns, "prediction")

    values_fn = mixtures.stack_values(model, stack) if isinstance(model, stacking.StackedModel) else None
    found = write_table(explain.kernel_shap(predict_fn, rows, rows, ctx.features, max_coalitions, ctx.seed, values_fn), path)
    write_mark(spark, path, mark)
    return found


# ---------------------------------------------------------------- tuning
TREE = "tree"
GRID = {"maxDepth": [4, 8], "minInstancesPerNode": [2, 6]}
SPACE = {"maxDepth": range(3, 13), "minInstancesPerNode": [2, 4, 6]}


def cross_validate(spark: SparkSession, data_dir: str, name: str = TREE) -> DataFrame:
    ctx = ModelContext(spark, data_dir)
    return tuning.cross_validate(PRESETS[name], ctx.frame, ctx.shuffles)


def grid_search(spark: SparkSession, data_dir: str, name: str = TREE, grid=None) -> DataFrame:
    ctx = ModelContext(spark, data_dir)
    cands = tuning.grid_candidates(grid or GRID)
    return tuning.search(PRESETS[name], cands, ctx.frame, ctx.shuffles, ctx.train, ctx.model_path(f"{name}_grid_best"))


def random_search(spark: SparkSession, data_dir: str, name: str = TREE, space=None, n_iter: int = 30) -> DataFrame:
    ctx = ModelContext(spark, data_dir)
    cands = tuning.random_candidates(space or SPACE, n_iter, ctx.seed)
    return tuning.search(PRESETS[name], cands, ctx.frame, ctx.shuffles, ctx.train,
                         ctx.model_path(f"{name}_random_best"))


def learning_curve(spark: SparkSession, data_dir: str, name: str = TREE) -> DataFrame:
    ctx = ModelContext(spark, data_dir)
    return tuning.learning_curve(PRESETS[name], ctx.frame, ctx.shuffles, seed=ctx.seed)


def validation_curve(spark: SparkSession, data_dir: str, name: str = TREE, param: str = "maxDepth",
                     values=(2, 4, 8, 16)) -> DataFrame:
    ctx = ModelContext(spark, data_dir)
    return tuning.validation_curve(PRESETS[name], ctx.frame, ctx.shuffles, param, list(values))


FINALS = {"boosted": PRESETS["stack_final"], "tree": PRESETS["tree_balanced"].with_params(maxDepth=5)}
STACK_GRID = {"final": ["boosted", "tree"], "method": ["label", "probability"], "passthrough": [True, False], "maxDepth": [2, 4]}


def split_scores(split: DataFrame, bases: dict[str, Spec], candidates: list[dict], seed: int, work: str) -> list[float]:
    """F1 of each stack candidate on the split's `validate` rows; all fits see its `fit` rows alone.

    The base models are fitted, and their outputs stored, once for all candidates.
    """
    fit_rows, val_rows = (write_table(split.where(F.col("role") == role).drop("role"), f"{work}/{role}") for role in ("fit", "validate"))
    folds = write_table(stacking.out_of_fold(fit_rows, bases, 5, seed, "both"), f"{work}/out_of_fold")
    models = dict(zip(bases, run_all([lambda s=spec: learners.fit(s, fit_rows) for spec in bases.values()])))
    outputs = {}
    for method, column in (("label", "prediction"), ("probability", "prediction_probability")):
        scored = stacking.StackedModel(models, None, method, False).base_columns(val_rows)
        outputs[method] = stacking.wide_base_outputs(folds, list(bases), column), write_table(scored, f"{work}/{method}")

    def f1(candidate: dict) -> float:
        own = dict(candidate)
        spec, method, passthrough = FINALS[own.pop("final")], own.pop("method"), own.pop("passthrough")
        train, validate = outputs[method]
        final = stacking.fit_final(train, fit_rows, list(bases), spec.with_params(**own), passthrough)
        return binary_scores(learners.predict(final, stacking.stack_features(validate, list(bases), passthrough))).first()["f1"]

    return run_all([lambda c=c: f1(c) for c in candidates])


def tune_stack(spark: SparkSession, data_dir: str, grid=None) -> DataFrame:
    """Rank stacks by their mean F1 over the shuffle splits, over kinds and settings of the final model."""
    ctx = ModelContext(spark, data_dir)
    candidates = tuning.grid_candidates(grid or STACK_GRID)
    rows = ctx.frame.join(ctx.shuffles.select("split_no", "ROW_ID", "role"), "ROW_ID")
    scores = run_all([lambda s=s: split_scores(rows.where(F.col("split_no") == s).drop("split_no"), stack_bases(), candidates, ctx.seed,
                                               f"{ctx.work}/tune_stack/{s}") for s in tuning.split_numbers(ctx.shuffles)], parallelism=3)
    return tuning.ranked_candidates(spark, [(tuning.candidate_text(c), list(f1s)) for c, f1s in zip(candidates, zip(*scores))])


COMPARED = ("tree", "tree_balanced", "forest_balanced", "forest", "boosted_deep", "boosted_deep_unweighted",
            "boosted_binned", "boosted_binned_weighted", "boosted_binned_bagged")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test scores of the baselines, every learner variant and the stack, side by side."""
    ctx = ModelContext(spark, data_dir)
    parts = []
    split = ctx.split
    maj = majority_baseline(split)
    predicted = maj.select("predicted").first()["predicted"]
    for part in ("train", "test"):
        rows = split.filter(F.col("split") == part).withColumn("prediction", F.lit(predicted))
        parts.append(rows.select(F.lit("majority").alias("model"), F.lit(part).alias("partition"), "label", "prediction"))
    prior = split.filter(F.col("split") == "train").agg(F.avg(F.col("label").cast("double")).alias("p"))
    for part in ("train", "test"):
        rows = one_row_join(split.filter(F.col("split") == part), prior)
        rows = rows.withColumn("prediction", (seeded_uniform(ctx.seed, F.lit("guess"), "ROW_ID") < F.col("p")).cast("int"))
        parts.append(rows.select(F.lit("stratified").alias("model"), F.lit(part).alias("partition"), "label", "prediction"))
    train, test = ctx.train, ctx.test  # stored before the fits share them
    models = dict(zip(COMPARED, run_all([lambda n=name: learners.fit(PRESETS[n], train) for name in COMPARED])))
    models["stack"] = fit_stack(ctx)
    for name, model in models.items():
        for part, rows in (("train", train), ("test", test)):
            parts.append(learners.predict(model, rows).select(F.lit(name).alias("model"), F.lit(part).alias("partition"),
                                                              "label", "prediction"))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return binary_scores(scored, ["model", "partition"]).select("model", "partition", "f1", "precision", "recall",
                                                                "accuracy")


# ---------------------------------------------------------------- SQL restatements
_M = category._KNOWN + ",\nm AS (SELECT ROW_ID, CAST(first_purchase AS INTEGER) AS label FROM kb)"
_SPLIT = _M + """,
r AS (SELECT ROW_ID, label,
        row_number() OVER (PARTITION BY label ORDER BY md5('0:' || CAST(ROW_ID AS VARCHAR)), ROW_ID) AS rk,
        count(*) OVER (PARTITION BY label) AS n FROM m),
sp AS (SELECT ROW_ID, label, CASE WHEN rk <= round(CAST(n AS DECIMAL(20,0)) * 0.8) THEN 'train' ELSE 'test' END AS split
       FROM r),
tr AS (SELECT ROW_ID, label FROM sp WHERE split = 'train')"""

STRATIFIED_SPLIT_SQL = _SPLIT + "\nSELECT ROW_ID, label, split FROM sp"

SHUFFLE_SPLITS_SQL = _SPLIT + """,
x AS (SELECT CAST(s.range AS INTEGER) AS split_no, tr.ROW_ID, tr.label FROM tr CROSS JOIN range(5) s),
xr AS (SELECT *, row_number() OVER (PARTITION BY split_no, label ORDER BY
          md5('0:' || CAST(split_no AS VARCHAR) || ':' || CAST(ROW_ID AS VARCHAR)), ROW_ID) AS rk,
        count(*) OVER (PARTITION BY split_no, label) AS n FROM x)
SELECT split_no, ROW_ID, label,
  CASE WHEN rk <= round(CAST(n AS DECIMAL(20,0)) * 0.1) THEN 'validate' ELSE 'fit' END AS role FROM xr"""

STRATIFIED_FOLDS_SQL = _SPLIT + """
SELECT ROW_ID, label, CAST((row_number() OVER (PARTITION BY label ORDER BY md5('0:' || CAST(ROW_ID AS VARCHAR)),
                                                ROW_ID) - 1) % 5 AS INTEGER) AS fold
FROM tr"""

CLASS_WEIGHTS_SQL = _SPLIT + """,
c AS (SELECT count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1 FROM tr),
modes AS (SELECT * FROM (VALUES ('balanced', 0), ('balanced', 1), ('fixed', 0), ('fixed', 1), ('ratio', 0), ('ratio', 1))
          AS v(mode, label))
SELECT mode, CAST(label AS INTEGER) AS label, CASE WHEN label = 0 THEN n0 ELSE n1 END AS rows,
  CASE WHEN (CASE WHEN label = 0 THEN n0 ELSE n1 END) = 0 THEN NULL
       WHEN mode = 'balanced' THEN (n0 + n1) / (2.0 * CASE WHEN label = 0 THEN n0 ELSE n1 END)
       WHEN mode = 'fixed' THEN CASE WHEN label = 1 THEN 1.965 ELSE 1.0 END
       ELSE CASE WHEN label = 1 THEN n0 / n1 ELSE 1.0 END END AS weight
FROM modes, c"""

MAJORITY_BASELINE_SCORES_SQL = _SPLIT + """,
maj AS (SELECT CASE WHEN count(*) FILTER (WHERE label = 1) > count(*) FILTER (WHERE label = 0) THEN 1 ELSE 0 END
          AS predicted FROM tr),
cnt AS (SELECT predicted,
          count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp, count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
          count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn, count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn
        FROM sp, maj WHERE split = 'test' GROUP BY predicted)
SELECT predicted, tp, fp, fn, tn,
  coalesce(tp / NULLIF(tp + fp, 0), 0.0) AS precision, coalesce(tp / NULLIF(tp + fn, 0), 0.0) AS recall,
  coalesce(2 * tp / NULLIF(2 * tp + fp + fn, 0), 0.0) AS f1,
  coalesce((tp + tn) / NULLIF(tp + fp + fn + tn, 0), 0.0) AS accuracy
FROM cnt"""
