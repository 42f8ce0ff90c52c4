import random
from collections import Counter, defaultdict
from hashlib import sha256

from trialcart.llm import prefixes
from trialcart.llm.prefixes import joined_digests, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string"


def expected(talks):
    members, children = defaultdict(list), defaultdict(set)
    for conv, told in sorted(talks.items()):
        for d in range(len(told) + 1):
            members[told[:d]].append(conv)
            if d:
                children[told[: d - 1]].add(told[:d])
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n]) for n, m in members.items())


def test_trie_of_branching_repeated_and_long_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "SPAN", 4)
    # Made-up chat turns.
    rng = random.Random(5)
    told = {i: [(rng.choice(["user", None]), rng.choice(["hi", "é?", None])) for _ in range(rng.randint(1, 9))] for i in range(60)}
    told |= {i: told[i - 60][: rng.randint(1, 9)] for i in range(60, 80)} | {i: told[3] for i in range(80, 120)}
    told[200], told[201] = [("user", "on")] * 60, [("user", "on")] * 50 + [("user", "off")]
    rows = [(c, None if d == 0 else d, role, text, "x") for c, turns in told.items() for d, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    others = spark.createDataFrame([(500,), (3,), (None,)], "conv_id long")
    trie, ends = prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x")], SCHEMA), others)
    talks = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in told.items()} | {500: ()}
    got = sorted(tuple(-1 if v is None else v for v in r[1:]) for r in trie.collect())
    assert [(c, d, p, n, k, leaves, saved) for c, d, p, n, k, leaves, saved in got] == expected(talks)

    stops = defaultdict(list)
    for conv, turns in sorted(talks.items()):
        stops[turns].append(str(conv))
    assert Counter(r["digest"] for r in joined_digests(ends).collect()) == Counter(sha256(",".join(c).encode()).hexdigest() for c in stops.values())


def test_no_conversations(spark):
    trie, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert trie.collect() == ends.collect() == joined_digests(ends).collect() == []
