"""Household demographics: ordinal bands and named indicator levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialcart.functions.bands import DEMOGRAPHIC_BASELINES, DEMOGRAPHIC_FAMILIES, ordinal_columns


def household_ordinals(demographics: DataFrame) -> DataFrame:
    """age_ordinal, income_ordinal and hhsize_ordinal per household; unknown labels give NULL."""
    return demographics.select("household_key", *[c.alias(n) for n, c in ordinal_columns().items()])


def demographic_levels(demographics: DataFrame) -> DataFrame:
    """Long form (household_key, family, level): one row per household and family with a value,
    leaving out the unknown baselines."""
    pairs = ", ".join(f"'{fam}', `{col}`" for fam, col in DEMOGRAPHIC_FAMILIES.items())
    long = demographics.selectExpr("household_key", f"stack({len(DEMOGRAPHIC_FAMILIES)}, {pairs}) as (family, level)")
    keep = F.col("level").isNotNull()
    for fam, baseline in DEMOGRAPHIC_BASELINES.items():
        keep = keep & ~((F.col("family") == fam) & (F.col("level") == baseline))
    return long.filter(keep)
