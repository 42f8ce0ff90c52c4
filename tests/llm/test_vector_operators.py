from collections import Counter

import numpy as np
import pytest

from trialcart.llm import nearvectors
from trialcart.llm.groups import components
from trialcart.llm.nearvectors import near_duplicate_vectors
from trialcart.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, copies int"


@pytest.fixture(scope="module")
def vectors():
    """Vectors around a few centres, with copies and unusable ones."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    x = [(centres[i % 12] + rng.normal(size=8) * 0.12).astype(np.float32).tolist() for i in range(400)]
    x[10] = x[34] = x[22]
    return x + [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0]]


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(i, v, None if i % 50 == 7 else i % 2, 1) for i, v in enumerate(vectors)], SCHEMA)


def exact(vectors):
    x = np.array(vectors[:400], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x @ x.T


def test_near_duplicate_vectors(spark, table, vectors):
    near, root, links = exact(vectors), {i: i for i in range(len(vectors))}, Counter()
    for a in range(400):
        for b in range(400):
            if a != b and a % 2 == b % 2 and 7 not in (a % 50, b % 50) and near[a, b] >= 0.98:
                links[a] += 1
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect()}
    assert got == {i: (links[i], root[i], root[i] == i) for i in root} and links
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nearest_neighbours(spark, table, vectors):
    near = exact(vectors)
    np.fill_diagonal(near, -2)
    rows = nearest_neighbours(table, every=10).collect()
    assert len(rows) == 40 * 5 and all(abs(r.score - near[r.query_id, r.vec_id]) < 1e-12 for r in rows)
    found = {(r.query_id, r["rank"]): r.vec_id for r in rows}
    right = sum(found[q, k + 1] == v for q in range(0, 400, 10) for k, v in enumerate(np.lexsort((np.arange(400), -near[q].round(12)))[:5]))
    assert right >= 0.9 * len(rows)
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


def test_small_labels_are_searched_whole_beside_a_large_one(spark, monkeypatch):
    monkeypatch.setattr(nearvectors, "CELL_ROWS", 1)
    monkeypatch.setattr(nearvectors, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 8))
    pairs = np.repeat(rng.normal(size=(300, 8)), 2, axis=0)
    pairs[1::2] += rng.normal(size=(300, 8)) * 0.18
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(3000 + i, v.tolist(), 1 + i // 2) for i, v in enumerate(pairs)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label long").checkpoint()
    large = nearvectors.large_labels(table)
    assert [r.large for r in large.collect()] == [0]
    found = {(r.a, r.b) for r in nearvectors.cell_lists(table, 8, large, 0).where("a >= 3000").collect()}
    assert found == {(i, i ^ 1) for i in range(3000, 3600)}
    audited = nearvectors.audited_links(table, large, -1.0).select("a").distinct().collect()
    assert {(r.a - 3000) // 2 for r in audited if r.a >= 3000} == set(range(300)) and min(r.a for r in audited) == 0


def test_a_pair_just_below_the_threshold_shares_no_group(spark):
    def at(cosine):
        return [cosine, float(np.sqrt(1 - cosine * cosine))]

    rows = [(0, [1.0, 0.0], 0), (1, at(0.98 - 5e-10), 0), (2, [1.0, 0.0], 1), (3, at(0.98 + 5e-10), 1)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label long")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {0: (0, 0), 1: (0, 1), 2: (1, 2), 3: (1, 2)}
