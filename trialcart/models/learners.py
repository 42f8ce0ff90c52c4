"""Tree learners on MLlib, with full-size and quick settings as presets.

Every learner family is an MLlib estimator: a decision tree, a random forest and gradient-boosted
trees in two styles (deep trees with row and column sampling; shallow,
coarsely binned trees).  MLlib's boosting is first-order and grows trees
level by level; both boosting styles are presets of it.  A setting with no MLlib counterpart is
reported by `unsupported()`, never silently dropped.

`FULL` holds the full-size final settings.  `QUICK` keeps each family's
shape (criterion, sampling, weighting, binning, leaf sizes) with fewer
rounds or trees and shallower boosted trees, for runs that must finish in
minutes on one machine: MLlib runs one distributed pass per tree level, so
300 rounds at depth 14 is thousands of passes.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark import SparkContext
from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier,
                                       GBTClassificationModel, GBTClassifier, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialcart.operators.aggregates import one_row_join

POSITIVE_WEIGHT = 1.965  # fixed positive-class weight (negatives per positive)


@dataclass(frozen=True)
class Spec:
    """A learner family, its MLlib parameters and its class weighting ('none', 'balanced', 'fixed', 'ratio')."""

    family: str
    params: dict = field(default_factory=dict)
    weighting: str = "none"
    ignored: tuple = ()

    def with_params(self, **params) -> "Spec":
        return Spec(self.family, {**self.params, **params}, self.weighting, self.ignored)

    def describe(self) -> str:
        return json.dumps({"family": self.family, "params": self.params, "weighting": self.weighting})


# Memory for the histograms of tree nodes: the more nodes fit, the fewer passes a forest takes over its rows.
HISTOGRAM_MB = 1024

FULL = {
    "tree": Spec("tree", {"impurity": "entropy", "maxDepth": 30, "minInstancesPerNode": 2, "minInfoGain": 1e-6,
                          "maxBins": 64}),
    "tree_balanced": Spec("tree", {"impurity": "entropy", "maxDepth": 25, "minInstancesPerNode": 3,
                                   "minInfoGain": 3e-6, "maxBins": 64}, "balanced"),
    "forest_balanced": Spec("forest", {"numTrees": 250, "subsamplingRate": 0.7, "minInstancesPerNode": 3,
                                       "maxDepth": 20, "maxBins": 64}, "balanced"),
    "forest": Spec("forest", {"numTrees": 250, "subsamplingRate": 0.7, "minInstancesPerNode": 3,
                              "maxDepth": 30, "maxBins": 64}),
    "boosted_deep": Spec("boosted", {"maxIter": 300, "stepSize": 0.2, "maxDepth": 14, "subsamplingRate": 0.8,
                                     "featureSubsetStrategy": "0.24", "minWeightFractionPerNode": 0.0},
                         "fixed", ("min_child_weight=3", "reg_alpha=1", "reg_lambda=2")),
    "boosted_deep_unweighted": Spec("boosted", {"maxIter": 400, "stepSize": 0.2, "maxDepth": 14,
                                                "subsamplingRate": 0.8, "featureSubsetStrategy": "0.24"},
                                    "none", ("min_child_weight=3", "reg_lambda=7")),
    "boosted_binned": Spec("boosted", {"maxIter": 400, "stepSize": 0.5, "maxDepth": 9, "featureSubsetStrategy": "0.8",
                                       "minInstancesPerNode": 50, "maxBins": 40}, "none",
                           ("num_leaves=70",)),
    "boosted_binned_weighted": Spec("boosted", {"maxIter": 400, "stepSize": 0.5, "maxDepth": 9,
                                                "featureSubsetStrategy": "0.8", "minInstancesPerNode": 50,
                                                "maxBins": 25}, "ratio", ("num_leaves=70", "reg_alpha=1")),
    "boosted_binned_bagged": Spec("boosted", {"maxIter": 400, "stepSize": 0.5, "maxDepth": 9,
                                              "featureSubsetStrategy": "0.8", "minInstancesPerNode": 50,
                                              "maxBins": 40, "subsamplingRate": 0.7}, "none", ("num_leaves=70",)),
    "stack_final": Spec("boosted", {"maxIter": 100, "stepSize": 0.1, "maxDepth": 5, "maxBins": 45,
                                    "minInstancesPerNode": 10}, "fixed", ("boosting=goss", "reg_alpha=5")),
}

_QUICK_CHANGES = {
    "forest_balanced": {"numTrees": 40, "maxDepth": 12},
    "forest": {"numTrees": 40, "maxDepth": 14},
    "boosted_deep": {"maxIter": 20, "maxDepth": 5},
    "boosted_deep_unweighted": {"maxIter": 25, "maxDepth": 5},
    "boosted_binned": {"maxIter": 20, "maxDepth": 4, "minInstancesPerNode": 20},
    "boosted_binned_weighted": {"maxIter": 20, "maxDepth": 4, "minInstancesPerNode": 20},
    "boosted_binned_bagged": {"maxIter": 20, "maxDepth": 4, "minInstancesPerNode": 20},
    "stack_final": {"maxIter": 15, "maxDepth": 3},
}
QUICK = {name: spec.with_params(**_QUICK_CHANGES.get(name, {})) for name, spec in FULL.items()}


def unsupported(spec: Spec) -> list[str]:
    """Settings of this learner's full-size configuration that MLlib has no counterpart for."""
    return list(spec.ignored)


def estimator(spec: Spec, features: str = "features", label: str = "label", seed: int = 7):
    common = {"featuresCol": features, "labelCol": label, "seed": seed, "maxMemoryInMB": HISTOGRAM_MB, "cacheNodeIds": True}
    if spec.weighting != "none":
        common["weightCol"] = "weight"
    if spec.family == "tree":
        return DecisionTreeClassifier(**common, **spec.params)
    if spec.family == "forest":
        return RandomForestClassifier(**common, **spec.params)
    if spec.family == "boosted":
        return GBTClassifier(**common, **spec.params)
    raise ValueError(f"unknown learner family {spec.family!r}")


def class_weight_table(train: DataFrame, label: str = "label", fixed: float = POSITIVE_WEIGHT) -> DataFrame:
    """mode, label, rows, weight for the three weighting modes; a label with no rows weighs NULL."""
    spark = train.sparkSession
    counts = train.agg(F.count(F.when(F.col(label) == 0, F.lit(1))).alias("n0"),
                       F.count(F.when(F.col(label) == 1, F.lit(1))).alias("n1"))
    modes = spark.createDataFrame(
        [("balanced", 0), ("balanced", 1), ("fixed", 0), ("fixed", 1), ("ratio", 0), ("ratio", 1)],
        "mode string, label int")
    n0, n1, lab, mode = F.col("n0"), F.col("n1"), F.col("label"), F.col("mode")
    rows = F.when(lab == 0, n0).otherwise(n1)
    weight = (F.when(rows == 0, F.lit(None).cast("double"))
              .when(mode == "balanced", (n0 + n1) / (2.0 * rows))
              .when(mode == "fixed", F.when(lab == 1, F.lit(fixed)).otherwise(F.lit(1.0)))
              .otherwise(F.when(lab == 1, F.try_divide(n0.cast("double"), n1)).otherwise(F.lit(1.0))))
    return one_row_join(modes, counts).select(
        "mode", "label", rows.alias("rows"), weight.alias("weight"))


def with_weights(train: DataFrame, weighting: str, label: str = "label") -> DataFrame:
    """Attach the `weight` column of a weighting mode, from the class counts of these rows."""
    if weighting == "none":
        return train
    table = class_weight_table(train, label).filter(F.col("mode") == weighting).select(
        F.col("label").alias("_wl"), F.coalesce("weight", F.lit(1.0)).alias("weight"))
    return train.join(F.broadcast(table), F.col(label).cast("int") == F.col("_wl")).drop("_wl")


def fit(spec: Spec, train: DataFrame, seed: int = 7):
    return estimator(spec, seed=seed).fit(with_weights(train, spec.weighting))


def predict(model, rows: DataFrame) -> DataFrame:
    """ROW_ID, label, prediction (int) and probability of label 1."""
    scored = model.transform(rows)
    out = scored.select("ROW_ID", *(["label"] if "label" in rows.columns else []),
                        F.col("prediction").cast("int").alias("prediction"),
                        vector_to_array("probability")[1].alias("probability"))
    if "label" in rows.columns:
        out = out.withColumn("label", F.col("label").cast("int"))
    return out


def load_model(path: str):
    """Load a saved MLlib tree model of any of the three families, by the class its metadata names."""
    kinds = {cls.__name__: cls for cls in (DecisionTreeClassificationModel, RandomForestClassificationModel,
                                           GBTClassificationModel)}
    meta = DefaultParamsReader.loadMetadata(path, SparkContext.getOrCreate())
    name = meta["class"].rsplit(".", 1)[-1]
    if name not in kinds:
        raise ValueError(f"{path} holds a {name}, not a tree classifier")
    return kinds[name].load(path)
