"""Seeded, partitioning-independent pseudo-random values derived from row ids.

`md5(seed || ':' || id)` depends only on the seed and the id, so a split or a
random guess is the same whatever the partitioning or the number of
executors, and SQL engines with `md5` reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed, *parts: Column | str) -> Column:
    pieces = [F.lit(str(seed))]
    for part in parts:
        pieces += [F.lit(":"), (F.col(part) if isinstance(part, str) else part).cast("string")]
    return F.md5(F.concat(*pieces))


def seeded_uniform(seed, *parts: Column | str) -> Column:
    """A uniform value in [0, 1) from the first 13 hex digits (52 bits) of the hash."""
    digits = F.substring(seeded_hash(seed, *parts), 1, 13)
    return F.conv(digits, 16, 10).cast("double") / F.lit(float(2 ** 52))


def hash_bucket(hash_col: Column, hex_digits: int = 3) -> Column:
    """Leading hex digits of a hash as an integer bucket (4096 buckets for 3 digits)."""
    return F.conv(F.substring(hash_col, 1, hex_digits), 16, 10).cast("int")
