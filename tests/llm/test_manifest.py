import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from trialcart.llm.manifest import folded_root, merkle_manifest, row_digest


def digest(text):
    return sha256(text.encode()).hexdigest()


def climbed(nodes, fanout, proofs):
    """Root of [(digest, rows below it)], noting each row's siblings."""
    while len(nodes) > 1:
        runs = [nodes[i: i + fanout] for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i, (_, rows) in enumerate(run):
                for r in rows:
                    proofs[r].append(("".join(n for n, _ in run[:i]), "".join(n for n, _ in run[i + 1:])))
        nodes = [(digest("".join(n for n, _ in run)), [r for _, rows in run for r in rows]) for run in runs]
    return nodes[0]


@pytest.mark.parametrize("fanout, levels", [(2, 2), (3, 1), (2, 12)])
def test_proofs_equal_a_tree_built_at_once(spark, fanout, levels):
    rng = random.Random(1)
    rows = [(i, rng.choice(["x", "x", "x", "é", "", None]), rng.choice([None, "", "word", "long " * 2000]), "mine") for i in range(75)]
    rows += [(900, "alone", "one", "mine"), (None, "x", "no id", "mine")]
    table = spark.createDataFrame(rows, "id long, lang string, text string, root string").withColumn("leaf", row_digest(F.col("id"), F.col("text")))
    got = {r["id"]: r for r in merkle_manifest(table, "lang", "id", "leaf", fanout, levels).withColumn(
        "folded", folded_root(F.col("leaf"), F.col("proof"))).collect()}

    def leaf(i, text):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))

    proofs, trees = {i: [] for i, *_ in rows}, {}
    for i, lang, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        trees.setdefault(lang, []).append((leaf(i, text), [i]))
    tops = {lang: climbed(trees[lang], fanout, proofs) for lang in sorted(trees, key=lambda v: (v is not None, (v or "").encode()))}
    root = climbed(list(tops.values()), fanout, proofs)[0]
    assert len(got) == len(rows)
    for i, lang, text, _ in rows:
        r = got[i]
        assert (r["leaf"], r["subroot"], r["root"], r["folded"]) == (leaf(i, text), tops[lang][0], root, root)
        assert [tuple(s) for s in r["proof"]] == proofs[i]


def test_repeated_rows_one_row_and_none(spark):
    table = spark.createDataFrame([(1, "x", "leaf")] * 5, "id long, lang string, leaf string")
    many = merkle_manifest(table, "lang", "id", "leaf", levels=1).withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert len(many) == 5 and all(r["folded"] == r["root"] for r in many)
    one = merkle_manifest(table.limit(1), "lang", "id", "leaf").first()
    assert (one["root"], one["subroot"], one["proof"]) == ("leaf", "leaf", [])
    assert merkle_manifest(table.limit(0), "lang", "id", "leaf").collect() == []
