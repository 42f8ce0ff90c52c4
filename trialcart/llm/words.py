"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).  Hashes depend only on the bytes,
so they agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\r\x0b\x0c"
SLICE_BYTES = 1 << 20

_random = np.random.Generator(np.random.PCG64(20240229))
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))
LOWER = np.arange(256)
LOWER[ord("A"): ord("Z") + 1] += 32


class Powers:
    """Powers of BASE and of its inverse modulo 2**64, kept as far as they were needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            steps = np.ones((2, size), np.uint64)
            steps[:, 1:] = np.array([[BASE], [pow(BASE, -1, 2**64)]], np.uint64)
            cls.up, cls.down = np.cumprod(steps, axis=1, dtype=np.uint64)
        return cls.up[:n], cls.down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a piece hold about `most` bytes, or one longer text."""
    for batch in batches:
        sizes = np.frombuffer(pc.binary_length(batch[text].fill_null("")).cast(pa.int64()).buffers()[1], np.int64,
                              count=batch.num_rows)
        piece = np.cumsum(sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()  # a worker lives on after its task, beside the next one's


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (one entry more than texts)."""
    array = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    _, offsets, data = array.buffers()
    at = np.frombuffer(offsets, np.int64)[array.offset: array.offset + len(array) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]], at - at[0]


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the index of each text's first word (one entry more than texts).

    A null text has no words.  With `lower`, A-Z count as a-z.
    """
    data, at = text_bytes(texts)
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    word = ~IS_SPACE[data]
    first = np.zeros(n + 1, bool)  # where a text begins, a word cannot go on
    first[at] = True
    apart = first[1:n] | ~word[:-1]
    starts = np.flatnonzero(word & np.concatenate([[True], apart]))
    ends = np.flatnonzero(word & np.concatenate([first[1:n] | ~word[1:], [True]])) + 1
    up, down = Powers.upto(n + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((BYTE_VALUES[LOWER] if lower else BYTE_VALUES)[data] * up[:n])])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, at)


def word_runs(words: np.ndarray, at: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each k consecutive words of one text: their hash, the text's index and the first word's place in it."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = np.zeros(n, np.uint64)
    for i in range(k):
        hashes = hashes * np.uint64(BASE) + words[i: i + n]
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    whole = np.flatnonzero(text[:n] == text[k - 1:])
    text = text[whole]
    return mix(hashes[whole]), text, whole - at[text]
