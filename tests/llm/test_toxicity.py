import random
import time

from trialcart.llm.toxicity import evidence_of, score_toxicity, segments


def best_first(scores, start=0):
    """Maximal segments by their definition: the best one, then those left and right of it."""
    sums = [(sum(scores[a:b]), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    score, a, b = max(sums, default=(0, 0, 0))
    if score <= 0:
        return []
    return [*best_first(scores[:a], start), (start + a, start + b), *best_first(scores[b:], start + b)]


def test_segments_equal_their_definition():
    rng = random.Random(8)
    odds = {f"w{i}": rng.uniform(0.2, 3) for i in range(20)}
    for _ in range(150):
        words = [f"w{rng.randrange(50)}" for _ in range(rng.randint(0, 25))]
        found = segments(words, odds, -0.731)
        assert [(a, b) for a, b, _ in found] == best_first([odds.get(w, -0.731) for w in words])


def test_very_long_texts_take_linear_time():
    words = ["bad", "fine", "fine", "fine"] * 100_000
    start = time.process_time()
    assert len(segments(words, {"bad": 1.0}, -0.5)) == 100_000
    assert time.process_time() - start < 5


def test_texts_without_toxic_words_score_lowest(spark):
    # Made-up texts; "grumbly" stands for a toxic word.
    rng = random.Random(4)
    plain = [f"{a}{b}" for a in "bdfgkl" for b in ("arn", "elm", "ost", "ink")]
    rows = {i: " ".join(rng.choices(plain, k=rng.randint(1, 60)) + ["grumbly"] * (3 if i % 5 == 0 else 0)) for i in range(300)}
    rows |= {300: "", 301: None, 302: "barn", 303: "barn " * 5000}
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in rows.items()], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(0, None), (None, 1)], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in score_toxicity(docs, labels).collect()}
    assert len(found) == len(rows)
    assert len({found[i]["score"] for i in (300, 301, 302, 303)}) == 1
    assert all(found[i]["score"] >= found[300]["score"] for i in rows)
    assert all(found[i]["predicted"] == int(i < 300 and i % 5 == 0) for i in rows)


def test_evidence_grows_with_the_score_and_shrinks_with_the_length():
    steps = [evidence_of(s, 1000) for s in (0, 0.5, 2, 5, 10, 36, 38, 800, 1e6)]
    assert steps == sorted(steps) and steps[0] == 0
    lengths = [evidence_of(20, n) for n in (1, 10, 1000, 10**9, 10**15)]
    assert lengths == sorted(lengths, reverse=True) and lengths[-1] >= 0
