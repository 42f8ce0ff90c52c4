import math
import os
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from trialcart.llm import relevance
from trialcart.llm.lines import common_lines, keep_lines
from trialcart.llm.mixing import apportion, mix, targets
from trialcart.llm.neardup import near_duplicates, texts_of, texts_without
from trialcart.llm.packing import pack, plan
from trialcart.llm.relevance import PACKED, cross_entropy_difference, frequent, pack_pairs
from trialcart.llm.repeats import drop_repeated_passages
from trialcart.llm.tokens import TokenIds, count_tokens
from trialcart.llm.toxicity import score_toxicity, segments

SCHEMA = "doc_id long, text string, source string, part int, n_dropped int, kept string"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents with shared passages, copies, near copies and odd texts."""
    rng = random.Random(3)
    words = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "U", "é", "x,")]
    passage = rng.choices(words, k=60)
    rows = {}
    for i in range(60):
        own = rng.choices(words, k=rng.randint(1, 120))
        if i % 3 == 0:
            own[len(own) // 2: len(own) // 2] = passage[i % 20: i % 20 + rng.randint(15, 40)]
        rows[i] = " ".join(own) + ("\n" + " ".join(passage[:20]) + " \n tail" if i % 4 == 0 else "")
    for i in range(60, 70):
        copy = rows[i - 57].split(" ")
        copy[-1] = "changed" if i % 2 else copy[-1]
        rows[i] = " ".join(copy)
    return rows | {70: None, 71: "", 72: " \n\t ", 73: "a", 74: "A", 75: "a b", 76: "long " * 5000, 77: "  two  spaces ▁ "}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 5}", i, None, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().split()


def test_repeated_passages(docs, none, texts):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        words = words_of(text)
        keep = [True] * len(words)
        for j in range(len(words) - 19):
            run = tuple(words[j: j + 20])
            if run in seen:
                keep[j: j + 20] = [False] * 20
            seen.add(run)
        want[i] = (len(words), keep.count(False), b" ".join(w for w, k in zip(words, keep) if k).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in drop_repeated_passages(docs).collect()}
    assert got == want and any(v[1] for v in want.values())
    assert drop_repeated_passages(none).count() == 0


def test_common_lines(docs, none, texts):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    keys = {i: [x.strip(" \t\n\r\x0b\x0c").translate(lower) for x in (t or "").split("\n")] for i, t in texts.items()}
    where = defaultdict(set)
    for i, own in keys.items():
        for key in own:
            where[key].add(i)
    want = {i: None if texts[i] is None else "\n".join(
        x for x, key in zip(texts[i].split("\n"), own) if len(key) < 40 or len(where[key]) < 5 or max(where[key]) == i)
        for i, own in keys.items()}
    kept = keep_lines(docs, common_lines(docs))
    assert {r.doc_id: r.text for r in kept.collect()} == want and want != texts
    assert set(kept.columns) == set(docs.columns)
    assert common_lines(none).count() == 0


def test_near_duplicates(docs, none, texts):
    sets = {}
    for i, text in texts.items():
        words = [w.lower() for w in words_of(text)]
        sets[i] = {tuple(words[j: j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 3, 85).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in texts}
    assert near_duplicates(none).count() == 0


def test_texts_of_finds_exactly_the_wanted_rows(spark):
    docs = spark.range(-500, 3000).selectExpr("id as doc_id", "string(id) as text", "1 as slot", "2 as marks")
    wanted = docs.where("doc_id % 7 = 0 and doc_id < 2500").select("doc_id")
    found = texts_of(docs, wanted.union(spark.range(9000, 9010)))
    assert found.columns == docs.columns
    assert sorted(r["doc_id"] for r in found.collect()) == [i for i in range(-500, 2500) if i % 7 == 0]
    left = texts_without(docs.union(docs.limit(1).selectExpr("null", "text", "slot", "marks")), wanted)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.where("doc_id is not null").collect()) == [i for i in range(-500, 3000) if i % 7 or i >= 2500]
    assert left.where("doc_id is null").count() == 1


def test_token_counts(docs, none, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, path).collect()}
    want = {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in texts.items()}
    assert got == {i: (*v, v[1] > 4096) for i, v in want.items()}
    assert count_tokens(none, path).count() == 0


def test_packing(docs, none, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = TokenIds(path).tokenizer
    rows = pack(docs, path, 512).collect()
    filled, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for own in filled.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 512
    assert len(filled) <= -(-sum(r.length for r in rows) // 512) + 1
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert sorted(pieces[i]) == [(n, a, len(ids[a: a + 512]), zlib.crc32(ids[a: a + 512].tobytes()))
                                     for n, a in enumerate(range(0, len(ids), 512))]
    assert pack(none, path).count() == 0


def test_plan_finds_a_perfect_packing():
    # 6 + 4, 5 + 3 + 2 twice: best-fit alone would waste room on 6 + 3.
    assert max(s[3] + s[2] for s in plan({6: 1, 4: 1, 5: 2, 3: 2, 2: 2}, 10)) == 3


def test_plan_fills_the_room_with_several_smaller_lengths():
    # 1100 + 682 leaves room that nothing fits; 1100 + 500 + 448 leaves none.
    n = 300
    slots = plan({1100: n, 682: n, 500: n, 448: n}, 2048)
    assert max(s[3] + s[2] for s in slots) == n + n // 3


def test_apportion_equals_giving_seats_one_by_one():
    rng = random.Random(1)
    for _ in range(100):
        shares, seats = [rng.choice([0, 1, 7, rng.random() * 50]) for _ in range(rng.randint(1, 8))], rng.randint(0, 200)
        given = [0] * len(shares)
        for _ in range(seats if sum(shares) else 0):
            given[max(range(len(shares)), key=lambda i: (shares[i] / (2 * given[i] + 1), -i))] += 1
        assert apportion(shares, seats) == given


def test_mix(docs, none, texts):
    assert targets([100, 100, 1], [1, 2, 3]) == pytest.approx([66, 132, 3])
    rows = mix(docs).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        source = None if r.doc_id % 7 == 0 else f"s{r.doc_id % 5}"
        assert r["size"] == len(words_of(texts[r.doc_id])) and 0 <= r.taken <= 3 * r["size"]
        taken[source] += r.taken
        target[source] = r.target
    assert all(abs(taken[s] - t) <= 40 for s, t in target.items())
    assert sorted(rows) == sorted(mix(docs).collect())
    assert mix(none).count() == 0


def test_segments():
    odds = {"bad": 2.0, "mean": 1.0}
    assert segments("bad x mean x x x x x bad".split(), odds, -0.5) == [(0, 3, 2.5), (8, 9, 2.0)]
    assert segments([], odds, -0.5) == segments(["x"], odds, -0.5) == []


def test_toxicity_of_unseen_documents(spark, none):
    """Made-up insults mark half of the documents."""
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["sun", "tree", "walks", "over", "river"], k=40) + ["zounder", "grobian"] * 3 * (i % 2)), i % 2)
            for i in range(300)] + [(300, None, None), (301, "", None)]
    both = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r.doc_id: r for r in score_toxicity(both.drop("toxic"), both.drop("text")).collect()}
    assert all(got[i].predicted == (toxic or 0) for i, _, toxic in rows)
    assert {i for i, r in got.items() if r.held_out} == {i for i, *_ in rows if zlib.crc32(str(i).encode()) % 3 == 1}
    assert score_toxicity(none, both.drop("text")).count() == 0
    assert {r.score for r in score_toxicity(both.drop("toxic"), both.drop("text").limit(0)).collect()} == {0.0}


def test_relevance_prefers_held_out_text_like_the_target(spark, docs, none):
    rng = random.Random(4)
    kinds = ["red green blue".split(), "one two three four".split()]
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=50))) for i in range(80)] + [(80, None)]
    score = {r.doc_id: r.score for r in cross_entropy_difference(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.range(0, 40, 2).withColumnRenamed("id", "doc_id")).collect()}
    assert min(score[i] for i in range(0, 80, 2)) > max(score[i] for i in range(1, 80, 2)) and score[80] is None
    assert cross_entropy_difference(none, docs).count() == 0


def test_relevance_spreads_frequent_words_over_tasks(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(f"the {rng.choice(['same', f'w{rng.randrange(300)}'])}" for _ in range(60)), i % 4 == 0) for i in range(100)]
    marked = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    contexts, known = frequent(marked, 500, sum(len(text) for _, text, _ in rows))
    assert sorted(contexts.background)[-1] == 6000 and len(known.keys) == 2
    held = defaultdict(int)
    for r in marked.mapInArrow(pack_pairs(8, contexts, known), PACKED).collect():
        held[r.part] += len(r.pairs) // 8
    assert len(held) == 8 and max(held.values()) < 0.25 * sum(held.values())
    chosen = marked.where("target").select("doc_id")
    spread, whole = ({r.doc_id: (r.n_words, r.score) for r in cross_entropy_difference(marked, chosen, least).collect()} for least in (500, 10**9))
    assert spread.keys() == whole.keys() == set(range(100))
    assert all(spread[i] == pytest.approx(whole[i], abs=1e-12) for i in whole)


def test_relevance_equals_counting_pair_by_pair(spark, monkeypatch):
    """All documents but the scored one, pair by pair; with one broadcast id at most, marks come by a join."""
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randrange(1, 40))) for _ in range(60)] + ["unheard of words", "", None]
    chosen = set(range(0, 60, 3))
    pairs = [Counter(zip(["", *words], words)) for words in ((text or "").split() for text in texts)]

    def share(others, pair):
        context = sum(n for i in others for p, n in pairs[i].items() if p[0] == pair[0])
        return sum(pairs[i][pair] for i in others) / max(context, 1)

    expected = {}
    for i, own in enumerate(pairs):
        rest, gain = set(range(len(texts))) - {i}, 0.0
        for pair, n in own.items():
            background = share(rest, pair)
            gain += n * math.log(0.5 * share(chosen - {i}, pair) / background + 0.5) if background else 0
        expected[i] = gain / own.total() if own else None
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for most in (relevance.BROADCAST_IDS, 1):
        monkeypatch.setattr(relevance, "BROADCAST_IDS", most)
        got = {r.doc_id: r.score for r in cross_entropy_difference(table, table.where("doc_id < 60 and doc_id % 3 = 0")).collect()}
        assert got == pytest.approx(expected, abs=1e-12) and got[60] == 0
