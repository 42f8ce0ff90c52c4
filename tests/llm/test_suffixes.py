import random
from collections import Counter
from itertools import pairwise

import pytest

from trialcart.llm import repeats, suffixes
from trialcart.llm.suffixes import common, drop_repeated_strings, merged


def expected(texts, length):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[i: i + length] for d in data.values() for i in range(len(d) - length + 1))
    out = {}
    for doc, d in data.items():
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i: i + length]] > 1:
                gone[i: i + length] = b"x" * length
        spans = "".join("x" if g else " " for g in gone).split(" ")
        out[doc] = (len(d), [len(s) for s in spans if s], bytes(b for b, g in zip(d, gone) if not g))
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share passages of many lengths, with copies, periodic texts and odd ones."""
    rng = random.Random(11)

    def text(n):
        return "".join(rng.choices("abcdé \n", k=n))

    passages = [text(n) for n in (18, 20, 22, 30, 45, 90, 200)]
    rows = {i: text(rng.randint(0, 80)) + rng.choice(passages)[rng.randint(0, 9):] + text(rng.randint(0, 60)) for i in range(150)}
    rows |= {i: rows[i - 150] if i % 2 else rows[i - 150][3:-5] + "!" for i in range(150, 190)}
    return rows | {190: None, 191: "", 192: "a" * 19, 193: "a" * 300, 194: "ab" * 100, 195: "ab" * 11, 196: text(5000)}


@pytest.mark.parametrize("length, crowd", [(20, 1000), (20, 3), (33, 1000)])
def test_repeated_strings(spark, texts, monkeypatch, length, crowd):
    monkeypatch.setattr(suffixes, "CROWD", crowd)
    monkeypatch.setattr(suffixes, "parts_for", lambda docs: repeats.parts_for(docs, 4000))
    table = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, block int")
    got = {r["doc_id"]: (r["n_bytes"], [s["length"] for s in r["spans"]], bytes(r["kept"])) for r in drop_repeated_strings(table, length).collect()}
    assert got == expected(texts, length)


def test_no_documents(spark):
    assert drop_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_merging_front_coded_runs():
    rng = random.Random(2)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(1, 12))) for _ in range(n)) for n in (0, 1, 40, 7, 25)]
    coded = [([0, *(common(a, b) for a, b in pairwise(run))], run) for run in runs]
    coded = [(shared, [s[k:] for s, k in zip(run, shared)]) for shared, run in coded]
    found = list(merged(coded))
    assert [s for _, _, s, _ in found] == sorted(s for run in runs for s in run)
    assert all(runs[run][i] == s for run, i, s, _ in found)
    assert [k for *_, k in found][1:] == [common(a[2], b[2]) for a, b in pairwise(found)]
