"""Remove every passage of `length` bytes that also stands elsewhere, by merging sorted runs of suffixes.

Only some suffixes are sorted.  Each window of `length` bytes names its anchor,
the place of the smallest hash in its first half, so equal windows name equal
places, and neighbours mostly share one.  An anchor's suffix, with the few bytes
before it that its windows also reach, decides all of these windows at once.

1. The half window after each anchor, its core, lies in all windows of the
   anchor.  Where no other core is equal, no window can be, and the suffix
   stays at home.
2. The other suffixes are sorted within blocks of documents and travel as
   front-coded runs: each only brings the bytes after those that it shares with
   the one before.
3. Where the runs meet, a loser tree merges them.  It knows how far each suffix
   agrees with the last winner, so agreeing bytes are never compared again.
   Equal neighbours are repeated as a whole; suffixes that agree on their core
   alone are compared window by window.

A block sends equal suffixes once.  A core with very many different suffixes
would burden one task; its windows travel by their own hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialcart.llm.repeats import parts_for
from trialcart.llm.words import BYTE_VALUES, Powers, mix, slices, text_bytes

LENGTH = 400
GRAM = 16
CROWD = 1000
PLACES = "block int, docs array<long>, starts array<long>, windows array<long>"
SENT = f"part int, hashes array<long>, shared array<int>, rest array<binary>, back array<int>, {PLACES}"
CLEARED = "doc_id long, n_bytes long, spans array<struct<start:long,length:long>>, kept binary"


class Hashes:
    """Hashes of any stretch of some bytes, equal where the bytes are."""

    def __init__(self, data: np.ndarray):
        up, self.down = Powers.upto(len(data) + 1)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[data] * up[: len(data)])])

    def of(self, start: np.ndarray, length) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.down[start])

    def of_each(self, length: int) -> np.ndarray:
        """The hash of the stretch from every place."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n])


def anchors(data: np.ndarray, at: np.ndarray, hashes: Hashes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the first window's start, how many there are, and the anchor."""
    half, n = length // 2, len(data)
    last = np.repeat(at[1:], np.diff(at)) - length  # the last window's start in each byte's text
    windows = np.flatnonzero(np.arange(n) <= last)
    if not len(windows):
        return windows, windows, windows
    bits = np.uint64(n.bit_length())
    value = np.full(-(-(n + half) // half) * half, np.uint64(2**64 - 1))
    grams = hashes.of_each(min(GRAM, half))
    value[: len(grams)] = grams >> bits << bits | np.arange(len(grams), dtype=np.uint64)
    rows = value.reshape(-1, half)
    before = np.minimum.accumulate(rows, axis=1).reshape(-1)
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    anchor = (np.minimum(after[windows], before[windows + half - 1]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(windows) != 1)]))
    return windows[new], np.diff(np.append(new, len(windows))), anchor[new]


def scanned(block: pa.Table, length: int) -> Iterator[tuple]:
    """Piece by piece, a block's bytes, their hashes, and per anchor: doc_id, where its text begins, first window, windows, anchor, core."""
    for batch in slices(block.combine_chunks().to_batches()):
        data, at = text_bytes(batch["text"])
        hashes = Hashes(data)
        start, windows, anchor = anchors(data, at, hashes, length)
        text = np.searchsorted(at, start, side="right") - 1
        yield data, hashes, batch["doc_id"].to_numpy(zero_copy_only=False)[text], at[text], start, windows, anchor, hashes.of(anchor, length - length // 2)


def block_cores(length: int):
    """A block's distinct cores, each with its number of anchors and of different suffixes."""

    def cores(block: pa.Table) -> pa.Table:
        found = [np.zeros((0, 2), np.uint64)]
        for _, hashes, _, _, start, windows, _, core in scanned(block, length):
            found.append(np.stack([core, hashes.of(start, windows + length - 1)], axis=1))
        found = np.concatenate(found)
        core, n = np.unique(found[:, 0], return_counts=True)
        kinds = np.unique(np.unique(found, axis=0)[:, 0], return_counts=True)[1]
        number = pa.array(np.full(len(core), block["block"][0].as_py()), pa.int32())
        return pa.table({"block": number, "core": core.view(np.int64), "anchors": n, "kinds": kinds})

    return cores


def common(a: bytes, b: bytes, known: int = 0) -> int:
    """How many bytes two strings share at their start, of which `known` needn't be looked at."""
    n = min(len(a), len(b))
    apart = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (apart.bit_length() + 7) // 8


def merged(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes, int]]:
    """The suffixes of front-coded runs in order: run, place in the run, suffix, bytes shared with the one before.

    In the tree, each loser keeps how far it agrees with the suffix that beat
    it.  Of two that agree differently far with the last winner, the one that
    agrees further is next; only for equal lengths are the bytes after them read.
    """
    size = 1 << (len(runs) - 1).bit_length()
    heads: list[bytes | None] = [rest[0] if rest else None for _, rest in runs] + [None] * (size - len(runs))
    place = [0] * len(runs)
    losers = [(0, 0)] * size

    def play(a: int, known_a: int, b: int, known_b: int) -> tuple[int, int, int, int]:
        """Winner and loser, each with the bytes it shares with what it lost to last."""
        one, two = heads[a], heads[b]
        if two is None or (one is not None and known_a > known_b):
            return a, known_a, b, known_b
        if one is None or known_a < known_b:
            return b, known_b, a, known_a
        both = common(one, two, known_a)
        return (a, known_a, b, both) if one[both: both + 1] <= two[both: both + 1] else (b, known_b, a, both)

    def first(node: int) -> tuple[int, int]:
        if node >= size:
            return node - size, 0
        *winner, loser, known = play(*first(2 * node), *first(2 * node + 1))
        losers[node] = loser, known
        return tuple(winner)

    run, known = first(1)
    while heads[run] is not None:
        yield run, place[run], heads[run], known
        place[run] += 1
        shared, rest = runs[run]
        if place[run] < len(rest):
            known = shared[place[run]]
            heads[run] = heads[run][:known] + rest[place[run]]
        else:
            heads[run] = None
        node = (run + size) >> 1
        while node:
            run, known, *lost = play(run, known, *losers[node])
            losers[node] = tuple(lost)
            node >>= 1


def rows_of(schema: str, rows: list[dict]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.Table.from_pylist(rows, pa.schema([(n, pa.list_(kinds[k[6:-1]]) if k.startswith("array") else kinds[k]) for n, k in fields]))


def places(block: int, docs: np.ndarray, starts: np.ndarray, windows: np.ndarray) -> dict:
    """Places of windows, neighbours joined."""
    order = np.lexsort((starts, docs))
    docs, starts, windows = docs[order], starts[order], windows[order]
    new = np.flatnonzero(np.concatenate([[True], (docs[1:] != docs[:-1]) | (starts[1:] != (starts + windows)[:-1])])) if len(docs) else order
    return {"block": block, "docs": docs[new], "starts": starts[new], "windows": np.add.reduceat(windows, new) if len(new) else windows}


def first_and_repeated(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the first of each hash, and of all that occur more than once."""
    _, first, inverse, n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    return first, np.flatnonzero(n[inverse] > 1)


def suffix_runs(length: int, parts: int):
    """A block's sorted suffixes after shared cores, and the windows of crowded cores, each dealt to its part.

    What is repeated within the block is known here, and sent on with them.
    """

    def runs(block: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(shared) or not len(block):
            return rows_of(SENT, [])
        number, rows = block["block"][0].as_py(), []
        wanted = shared["core"].to_numpy().view(np.uint64)
        order = np.argsort(wanted)
        wanted, crowded = wanted[order], shared["crowded"].to_numpy()[order]
        texts, own, single = [], [], []
        for data, hashes, doc, begin, start, windows, anchor, core in scanned(block, length):
            spot = np.minimum(np.searchsorted(wanted, core), len(wanted) - 1)
            kept = np.flatnonzero(wanted[spot] == core)
            crowd = kept[crowded[spot[kept]]]
            kept = kept[~crowded[spot[kept]]]
            whole = mix(hashes.of(start[kept], windows[kept] + length - 1) + (anchor - start)[kept].astype(np.uint64))
            own.append((whole.view(np.int64), core[kept].view(np.int64), doc[kept], (start - begin)[kept], windows[kept], start[kept], (anchor - start)[kept],
                        np.full(len(kept), len(texts))))
            texts.append(data)
            each = np.repeat(crowd, windows[crowd])
            place = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(windows[crowd]) - windows[crowd], windows[crowd])
            single.append((hashes.of(place, length).view(np.int64), doc[each], place - begin[each]))
        whole, core, doc, start, windows, at, back, piece = map(np.concatenate, zip(*own))
        first, again = first_and_repeated(whole)
        rows.append({"part": number % parts} | places(number, doc[again], start[again], windows[again]))
        suffixes = []
        for i in first.tolist():
            context = texts[piece[i]][at[i]: at[i] + windows[i] + length - 1].tobytes()
            suffixes.append((int(core[i].view(np.uint64) % np.uint64(parts)), context[back[i]:] + context[: back[i]], i))
        suffixes.sort()
        cuts = [0, *(i for i, (a, b) in enumerate(pairwise(suffixes), 1) if a[0] != b[0]), len(suffixes)]
        for a, b in pairwise(cuts):
            if b > a:
                run = [s for _, s, _ in suffixes[a:b]]
                known = [0, *(common(x, y) for x, y in pairwise(run))]
                index = np.array([i for _, _, i in suffixes[a:b]])
                rows.append({"part": suffixes[a][0], "shared": known, "rest": [s[k:] for s, k in zip(run, known)], "back": back[index], "block": number,
                             "docs": doc[index], "starts": start[index], "windows": windows[index]})
        hashes, doc, start = map(np.concatenate, zip(*single))
        first, again = first_and_repeated(hashes)
        rows.append({"part": number % parts} | places(number, doc[again], start[again], np.ones(len(again), np.int64)))
        part = (hashes[first].view(np.uint64) % np.uint64(parts)).astype(np.int64)
        for p in np.unique(part).tolist():
            here = first[part == p]
            rows.append({"part": p, "hashes": hashes[here], "block": number, "docs": doc[here], "starts": start[here], "windows": np.ones(len(here), np.int64)})
        return rows_of(SENT, rows)

    return runs


def compared(suffixes: list[tuple[int, int, bytes]], back: list[np.ndarray], windows: list[np.ndarray], length: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """For suffixes that agree on their cores, which of their windows are repeated among them."""
    contexts = [s[len(s) - back[run][i]:] + s[: len(s) - back[run][i]] for run, i, s in suffixes]
    n = np.array([windows[run][i] for run, i, _ in suffixes])
    begin = np.cumsum([0, *map(len, contexts)])[:-1]
    first = np.cumsum(n) - n
    place = np.repeat(begin - first, n) + np.arange(n.sum())
    hashes = Hashes(np.frombuffer(b"".join(contexts), np.uint8)).of(place, length)
    again = np.zeros(len(hashes), bool)
    again[first_and_repeated(hashes)[1]] = True
    for (run, i, _), a, b in zip(suffixes, first, first + n):
        yield run, i, np.flatnonzero(again[a:b])


def merge_runs(length: int):
    """The places of all windows of a part that stand elsewhere too."""

    def merge(part: pa.Table) -> pa.Table:
        rows = part.to_pylist()
        found = [places(r["block"], *(np.array(r[k], np.int64) for k in ("docs", "starts", "windows"))) for r in rows if not r["hashes"] and not r["rest"]]
        alone = [r for r in rows if r["hashes"]]
        if alone:
            again = np.zeros(sum(len(r["hashes"]) for r in alone), bool)
            again[first_and_repeated(np.concatenate([r["hashes"] for r in alone]))[1]] = True
            for r, own in zip(alone, np.split(again, np.cumsum([len(r["hashes"]) for r in alone])[:-1])):
                found.append(places(r["block"], *(np.array(r[k], np.int64)[own] for k in ("docs", "starts", "windows"))))
        runs = [r for r in rows if r["rest"]]
        back, windows, starts = ([np.array(r[k], np.int64) for r in runs] for k in ("back", "windows", "starts"))
        hits: list[list[tuple]] = [[] for _ in runs]

        def settle(group: list[tuple[int, int, bytes]]) -> None:
            if len(group) < 2:
                return
            if len({(s, back[run][i]) for run, i, s in group}) == 1:
                for run, i, _ in group:
                    hits[run].append((runs[run]["docs"][i], starts[run][i], windows[run][i]))
                return
            for run, i, own in compared(group, back, windows, length):
                hits[run] += [(runs[run]["docs"][i], starts[run][i] + w, 1) for w in own]

        group: list[tuple[int, int, bytes]] = []
        for run, i, suffix, known in merged([(r["shared"], r["rest"]) for r in runs]) if runs else ():
            if known < length - length // 2:
                settle(group)
                group = []
            group.append((run, i, suffix))
        settle(group)
        found += [places(r["block"], *np.array(h, np.int64).T) for r, h in zip(runs, hits) if h]
        return rows_of(PLACES, [f for f in found if len(f["docs"])])

    return merge


def clear(length: int):
    """Each text without the bytes of its repeated windows."""

    def cleared(texts: pa.Table, found: pa.Table) -> pa.Table:
        docs, starts, windows = (np.concatenate([np.zeros(0, np.int64), *(np.array(x.as_py(), np.int64) for x in found[k])]) for k in ("docs", "starts", "windows"))
        order = np.lexsort((starts, docs))
        docs, starts, ends = docs[order], starts[order], (starts + windows)[order] + length - 1
        ids = texts["doc_id"].to_pylist()
        rows = []
        for doc, text, a, b in zip(ids, texts["text"], np.searchsorted(docs, ids), np.searchsorted(docs, ids, side="right")):
            data, spans = (text.as_py() or "").encode(), []
            for start, end in zip(starts[a:b].tolist(), ends[a:b].tolist()):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(end, spans[-1][1])
                else:
                    spans.append([start, end])
            cuts = [0, *(x for span in spans for x in span), len(data)]
            rows.append((doc, len(data), [{"start": x, "length": y - x} for x, y in spans], b"".join(data[x:y] for x, y in zip(cuts[::2], cuts[1::2]))))
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])), pa.binary())
        return pa.table({n: pa.array([r[i] for r in rows], k) for i, (n, k) in enumerate(zip(("doc_id", "n_bytes", "spans", "kept"), kinds))})

    return cleared


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document without the bytes of any string of `length` bytes (at least 4) that also starts elsewhere in the corpus.

    Takes `doc_id` (unique, not null) and `text`; other columns are ignored.
    Returns doc_id, n_bytes, the removed spans (first byte and length, apart
    from each other) and the bytes left, which may no longer be valid UTF-8.
    All copies go, the first one too; overlapping ones in one text count.
    Null and empty texts have no bytes; texts shorter than `length` are kept.
    """
    parts = parts_for(docs)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))
    blocks = docs.groupBy("block")
    core = Window.partitionBy("core")
    shared = blocks.applyInArrow(block_cores(length), "block int, core long, anchors long, kinds long").select(
        "block", "core", F.sum("anchors").over(core).alias("anchors"), (F.sum("kinds").over(core) > CROWD).alias("crowded")).where("anchors > 1")
    sent = blocks.cogroup(shared.groupBy("block")).applyInArrow(suffix_runs(length, parts), SENT)
    found = sent.groupBy("part").applyInArrow(merge_runs(length), PLACES)
    return blocks.cogroup(found.groupBy("block")).applyInArrow(clear(length), CLEARED)


def repeated_string_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many bytes of each document stand elsewhere in long strings, and a digest of those left."""
    cleared = drop_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["length"])
    return cleared.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
