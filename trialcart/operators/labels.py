"""First-purchase labels.

Three definitions are in use and all are kept:

* the model label (`first_purchase_labels`): every complete line at the
  pair's earliest (DAY, TRANS_TIME) moment is a first purchase;
* the screening flag (`first_line_flags`): exactly one line per pair, the
  lowest DAY, then file order;
* the exploration first line (`first_purchase_lines`): the same single line
  after dropping the under-captured early weeks.

Each is a grouped aggregate (partial aggregation absorbs a household or
product that holds a large share of the lines) followed by an equi-join on a
key that is unique or nearly so, never a window over a possibly hot pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialcart.sources.schemas import PRODUCT_ATTRIBUTES, TRANSACTION_COLUMNS

PAIR = ["household_key", "PRODUCT_ID"]
LABEL_COLUMNS = tuple(c for c in TRANSACTION_COLUMNS if c != "ROW_ID") + PRODUCT_ATTRIBUTES


def row_complete(columns) -> F.Column:
    """True when none of the columns is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def first_line_flags(lines: DataFrame) -> DataFrame:
    """first_line = 1 for the pair's line with the lowest DAY, then lowest ROW_ID; 0 otherwise."""
    firsts = (lines.groupBy(*PAIR)
              .agg(F.min(F.struct("DAY", "ROW_ID")).alias("_first"))
              .select(F.col("_first.ROW_ID").alias("_first_row")))
    flagged = lines.join(firsts, lines["ROW_ID"] == firsts["_first_row"], "left")
    return flagged.select("ROW_ID", "household_key", "PRODUCT_ID",
                          F.col("_first_row").isNotNull().cast("int").alias("first_line"))


def moment_key() -> F.Column:
    """(DAY, TRANS_TIME) as one bigint that sorts the same way: DAY in the high 32 bits, TRANS_TIME
    with its sign bit flipped in the low 32 bits.

    Built from shifts and bit operations, so it is exact for any pair of
    32-bit integers and never overflows; a plain `min` over it (a hash
    aggregate) finds the earliest moment.
    """
    high = F.shiftleft(F.col("DAY").cast("bigint"), 32)
    low = F.col("TRANS_TIME").cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF)).bitwiseXOR(F.lit(0x80000000))
    return high.bitwiseOR(low)


def with_first_purchase(category: DataFrame, require_complete: bool = True) -> DataFrame:
    """Add `first_purchase` to category lines (which carry the 12 line and 6 product columns).

    The earliest moment of each pair is aggregated first and joined back on
    (pair, moment), so only the lines at that moment match.
    """
    keyed = category.withColumn("_moment", moment_key())
    earliest = (keyed.groupBy(*PAIR).agg(F.min("_moment").alias("_moment"))
                .withColumn("_at_first", F.lit(True)))
    joined = keyed.join(earliest, [*PAIR, "_moment"], "left")
    label = F.coalesce(F.col("_at_first"), F.lit(False))
    if require_complete:
        label = label & row_complete(LABEL_COLUMNS)
    return joined.withColumn("first_purchase", label).select(*category.columns, "first_purchase")


def first_purchase_lines(category: DataFrame, from_week: int = 13, keep_from_week: int = 30) -> DataFrame:
    """Whole first line (lowest DAY, then ROW_ID) of each pair counted from `from_week`,
    kept when that line falls in `keep_from_week` or later."""
    cols = ["ROW_ID", "BASKET_ID", "WEEK_NO", "TRANS_TIME", "QUANTITY", "SALES_VALUE"]
    firsts = (category.filter(F.col("WEEK_NO") >= from_week)
              .groupBy(*PAIR)
              .agg(F.min(F.struct("DAY", *cols)).alias("_f")))
    out = firsts.select(F.col("_f.ROW_ID").alias("ROW_ID"), *PAIR, F.col("_f.BASKET_ID").alias("BASKET_ID"),
                        F.col("_f.DAY").alias("DAY"), *[F.col(f"_f.{c}").alias(c) for c in cols[2:]])
    return out.filter(F.col("WEEK_NO") >= keep_from_week)


def first_values(df: DataFrame, keys, order, columns) -> DataFrame:
    """Per group, the first non-NULL value of each column in `order`, column by column.

    One output row may therefore mix values from different lines, exactly as
    a group-wise 'first' that skips missing values does.
    """
    rank = F.struct(*[F.col(c) for c in order])
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), rank)).alias(c) for c in columns]
    return df.groupBy(*keys).agg(*aggs)
