"""Indicator (one-hot) encoding with a fitted, named vocabulary.

Levels are fitted once as a small distinct table, collected as the
vocabulary (the only thing that reaches the driver), and the encoding is a
plain projection of `level = value` comparisons that stays inside
whole-stage codegen.  The vocabulary is kept with the model so scoring new
rows yields the same columns; an unseen level sets no indicator.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Families whose levels sort as numbers rather than text.
NUMERIC_FAMILIES = frozenset({"campaign"})


def indicator_name(family: str, level: str) -> str:
    """Column name of one indicator: family, '_', the level with '+' spelled out and other
    non-alphanumerics as '_' (dots would break vector assembly)."""
    text = level.replace("+", "_plus")
    text = re.sub(r"[^0-9A-Za-z]+", "_", text).strip("_")
    return f"{family}_{text}"


def indicator_names(family: str, levels: Sequence[str]) -> dict[str, str]:
    """A column name of its own for each level, in the vocabulary's order.

    Where the names of two levels, such as 'A' and 'A ', would be equal but for
    case, later ones get a number.  The stored vocabulary gives the same names again.
    """
    names: dict[str, str] = {}
    taken = {indicator_name(family, level).lower() for level in levels}
    used: set[str] = set()
    for level in levels:
        name = base = indicator_name(family, level)
        number = 1
        while name.lower() in used or (number > 1 and name.lower() in taken):
            number += 1
            name = f"{base}_{number}"
        used.add(name.lower())
        names[level] = name
    return names


def long_levels(df: DataFrame, families: Mapping[str, Column | str], key: str | None = None) -> DataFrame:
    """Stack family columns into (key?, family, level) rows with a non-NULL level."""
    parts = []
    for fam, col in families.items():
        c = F.col(col) if isinstance(col, str) else col
        parts.append(F.struct(F.lit(fam).alias("family"), c.cast("string").alias("level")))
    exploded = df.select(*([F.col(key)] if key else []), F.explode(F.array(*parts)).alias("_fl"))
    return exploded.select(*([key] if key else []), "_fl.family", "_fl.level").filter(F.col("level").isNotNull())


def vocabulary(levels: DataFrame) -> DataFrame:
    """(family, level, position): distinct levels numbered from 0 in ascending order per family,
    numeric order for numeric families, binary text order otherwise.  The window runs over the
    distinct-level table only, whose size is bounded by the number of levels."""
    distinct = levels.select("family", "level").distinct()
    numeric = F.when(F.col("family").isin(*NUMERIC_FAMILIES), F.col("level").cast("bigint"))
    w = Window.partitionBy("family").orderBy(numeric.asc_nulls_last(), F.col("level"))
    return distinct.withColumn("position", (F.row_number().over(w) - 1).cast("int"))


def collect_vocabulary(vocab: DataFrame) -> dict[str, list[str]]:
    """Vocabulary as {family: [levels in position order]} on the driver (small by construction)."""
    out: dict[str, list[str]] = {}
    for row in vocab.orderBy("family", "position").collect():
        out.setdefault(row["family"], []).append(row["level"])
    return out


def one_hot(df: DataFrame, column: str | Column, family: str, levels: Sequence[str],
            exclude: Sequence[str] = ()) -> DataFrame:
    """One int 0/1 column per level; NULL and unseen values give all zeros."""
    value = (F.col(column) if isinstance(column, str) else column).cast("string")
    cols = {}
    for level, name in indicator_names(family, levels).items():
        if name in exclude:
            continue
        cols[name] = F.coalesce((value == F.lit(level)).cast("int"), F.lit(0))
    check_names(list(df.columns) + list(cols))
    return df.withColumns(cols)


def check_names(names: Sequence[str]) -> None:
    """Reject column names that collide when case is ignored (Spark resolves names case-insensitively)."""
    seen: dict[str, str] = {}
    for n in names:
        low = n.lower()
        if low in seen and seen[low] != n:
            raise ValueError(f"indicator columns {seen[low]!r} and {n!r} differ only in case")
        seen[low] = n
