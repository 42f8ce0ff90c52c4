"""Predictions of a stack of trees for mixtures of two rows, without building the mixtures.

A mixture takes some features from row x and the others from row b.  It reaches
a leaf exactly when x passes the leaf's tests on the first features and b those
on the others.  So a tree's outputs for all pairs of n rows are one matrix
product over its leaves, in which rows that reach the same leaves are one.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from trialcart.models.stacking import StackedModel

LEAVES = 2000  # taken into one matrix product


@dataclass
class Tree:
    """Nodes by depth: each one's parent and which outcome of which test leads to it; the root has none."""

    levels: list[slice]
    parent: np.ndarray
    test: np.ndarray
    left: np.ndarray
    leaves: np.ndarray
    value: np.ndarray  # of each leaf; a positive sum over all trees means label 1

    def reached(self, passed: np.ndarray, asked: np.ndarray, n: int) -> np.ndarray:
        """Leaves x n rows: whether a row, given by its bit in the outcomes `passed`, takes all `asked` tests on the way."""
        found = passed[self.test] ^ np.where(self.left, 0, 255).astype(np.uint8)[:, None]
        found[~asked[self.test]] = 255
        found[0] = 255
        for level in self.levels:
            found[level] &= found[self.parent[level]]
        return np.unpackbits(found[self.leaves], axis=1, count=n).view(bool)


@dataclass
class Trees:
    """Trees and their different tests, each of which asks whether a feature is at most a threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    trees: list[Tree]


def read_trees(spark: SparkSession, path: str, weights: list[float] | None = None) -> Trees:
    """The trees of a saved forest or, with the trees' `weights`, of a saved boosted model."""
    trees = defaultdict(dict)
    for r in spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect():
        trees[r["treeID"]][r["id"]] = r
    return with_tests(trees, weights)


def with_tests(trees: dict[int, dict], weights: list[float] | None) -> Trees:
    tests = {}
    found = [as_arrays(nodes, None if weights is None else weights[i], tests) for i, nodes in sorted(trees.items())]
    feature, threshold = map(np.array, zip(*(tests or {(0, 0.0): 0})))
    return Trees(feature, threshold, found)


def as_arrays(nodes: dict, weight: float | None, tests: dict[tuple[int, float], int]) -> Tree:
    """The tree of these nodes; its tests are numbered in `tests`, which gets those that it lacks."""
    rows, levels, leaves, value = [(0, 0, True)], [], [], []
    level = [(0, nodes[0])]
    while level:
        below = []
        for at, node in level:
            if node["leftChild"] < 0:
                stats = node["impurityStats"]
                leaves.append(at)
                value.append(node["prediction"] * weight if weight is not None else (stats[1] - stats[0]) / (sum(stats) or 1))
                continue
            split = node["split"]
            if split["numCategories"] != -1:
                raise ValueError("only tests of numbers are known here, not of categories")
            test = tests.setdefault((split["featureIndex"], split["leftCategoriesOrThreshold"][0]), len(tests))
            for child, left in ((node["leftChild"], True), (node["rightChild"], False)):
                below.append((len(rows), nodes[child]))
                rows.append((at, test, left))
        if below:
            levels.append(slice(below[0][0], len(rows)))
        level = below
    parent, test, left = map(np.array, zip(*rows))
    return Tree(levels, parent, test, left, np.array(leaves), np.array(value))


def alike(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different columns of a table of booleans, and which of these each column is."""
    if not len(marks):
        return marks[:, :1], np.zeros(marks.shape[1], int)
    bits = np.ascontiguousarray(np.packbits(marks, axis=0).T)
    _, first, place = np.unique(bits.view(f"V{bits.shape[1]}").ravel(), return_index=True, return_inverse=True)
    return marks[:, first], place


def labels(found: Trees, x: np.ndarray, b: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Rows of x by rows of b (both as columns of features): whether their mixture has label 1."""
    sides = []
    for columns, asked in ((x, inside[found.feature]), (b, ~inside[found.feature])):
        own, place = alike(columns[found.feature[asked]] <= found.threshold[asked, None])
        passed = np.zeros((len(asked), -(-own.shape[1] // 8)), np.uint8)
        passed[asked] = np.packbits(own, axis=1)
        sides.append((passed, asked, own.shape[1], place))
    (*own, n, of_x), (*rest, m, of_b) = sides
    total, one = np.zeros((n, m)), np.empty((n, m))
    for tree in found.trees:
        (left, at_x), (right, at_b) = alike(tree.reached(*own, n)), alike(tree.reached(*rest, m))
        said = np.zeros((left.shape[1], right.shape[1]))
        for i in range(0, len(tree.leaves), LEAVES):
            part = slice(i, i + LEAVES)
            said += left[part].T.astype(float) @ (right[part] * tree.value[part, None])
        total += np.take(said[:, at_b], at_x, axis=0, out=one, mode="clip")
    return (total > 1e-12)[:, of_b][of_x]  # sums of equal votes may differ from 0 by rounding


def distinct(columns: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row for all that agree on the `asked` features, and which of these each row is."""
    if not asked.any():
        return columns[:, :1], np.zeros(columns.shape[1], int)
    _, first, place = np.unique(columns[asked], axis=1, return_index=True, return_inverse=True)
    return columns[:, first], place.ravel()


def stack_values(model: StackedModel, path: str):
    """A function like `explain.coalition_values` for the stack saved at `path`, whose bases give labels.

    Rows and background are a bounded slice, which every task holds; the
    coalitions are dealt to tasks.
    """
    def values(rows: DataFrame, background: DataFrame, masks: np.ndarray) -> DataFrame:
        spark = rows.sparkSession
        bases = [read_trees(spark, f"{path}/base_{name}", getattr(m, "treeWeights", None) if type(m).__name__.startswith("GBT") else None)
                 for name, m in model.bases.items()]
        final = read_trees(spark, f"{path}/final", model.final.treeWeights)
        own, rest = (t.select("ROW_ID", vector_to_array("features").alias("f")).collect() for t in (rows, background))
        ids = [r["ROW_ID"] for r in own]
        all_x, all_b = (np.array([r["f"] for r in t]).T for t in (own, rest))
        k, passthrough = len(bases), model.passthrough

        def means(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for coalition, inside in zip(batch["coalition"], batch["inside"]):
                    inside = np.array(inside, bool)
                    (x, of_x), (b, of_b) = distinct(all_x, inside), distinct(all_b, ~inside)
                    said = [labels(trees, x, b, inside) for trees in bases]
                    ones = np.zeros((x.shape[1], b.shape[1]), bool)
                    for case in itertools.product((False, True), repeat=k):
                        here = np.logical_and.reduce([s == c for s, c in zip(said, case)])
                        if here.any():
                            given = np.repeat(np.array(case, float)[:, None], x.shape[1], axis=1)
                            none = np.zeros((k, b.shape[1]))
                            features = [given, x], [none, b]
                            if not passthrough:
                                features = [given], [none]
                            asked = np.concatenate([np.ones(k, bool), inside])
                            ones |= here & labels(final, *map(np.concatenate, features), asked)
                    yield pd.DataFrame({"ROW_ID": ids, "coalition": coalition, "v": (ones @ np.bincount(of_b) / len(of_b))[of_x]})

        table = spark.createDataFrame([(i, [bool(v) for v in m]) for i, m in enumerate(masks)], "coalition int, inside array<boolean>")
        return table.repartition(min(len(masks), 64)).mapInPandas(means, "ROW_ID long, coalition int, v double")

    return values
