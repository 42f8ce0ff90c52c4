"""Ordinal values of the demographic bands and the indicator baselines."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age band label -> ordinal.
AGE_ORDINALS = {"19-24": 1, "25-34": 2, "35-44": 3, "45-54": 4, "55-64": 5, "65+": 6}
# Income band label -> midpoint in thousands of dollars.
INCOME_ORDINALS = {
    "Under 15K": 10.0, "15-24K": 19.5, "25-34K": 29.5, "35-49K": 39.5, "50-74K": 62.0, "75-99K": 87.0,
    "100-124K": 112.0, "125-149K": 137.0, "150-174K": 162.0, "175-199K": 187.0, "200-249K": 224.5,
    "250K+": 250.0,
}
# Household size label -> ordinal.
HHSIZE_ORDINALS = {"1": 1, "2": 2, "3": 3, "4": 4, "5+": 5}

KNOWN_AGE_BANDS = tuple(AGE_ORDINALS)

# Indicator family -> demographic source column.
DEMOGRAPHIC_FAMILIES = {
    "age": "AGE_DESC",
    "income": "INCOME_DESC",
    "hhsize": "HOUSEHOLD_SIZE_DESC",
    "marital_status": "MARITAL_STATUS_CODE",
    "homeowner": "HOMEOWNER_DESC",
    "hhcomp": "HH_COMP_DESC",
    "kid_category": "KID_CATEGORY_DESC",
}
# Levels that stand for "unknown" and get no indicator column.
DEMOGRAPHIC_BASELINES = {"marital_status": "U", "homeowner": "Unknown", "hhcomp": "Unknown"}


def lookup(mapping: dict, column: str, dtype: str) -> Column:
    """Exact-label lookup in a literal map; unknown labels and NULL give NULL."""
    literal = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.try_element_at(literal, F.col(column)).cast(dtype)


def ordinal_columns() -> dict[str, Column]:
    return {
        "age_ordinal": lookup(AGE_ORDINALS, "AGE_DESC", "int"),
        "income_ordinal": lookup(INCOME_ORDINALS, "INCOME_DESC", "double"),
        "hhsize_ordinal": lookup(HHSIZE_ORDINALS, "HOUSEHOLD_SIZE_DESC", "int"),
    }


def known_age() -> Column:
    return F.col("AGE_DESC").isin(*KNOWN_AGE_BANDS)
