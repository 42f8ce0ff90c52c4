"""Grouped summaries: frequencies, distinct counts, purchase spans, histograms, label contrasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PAIR = ["household_key", "PRODUCT_ID"]


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-NULL value as text, commonest first, ties by value (binary order)."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("value").asc()))


def purchase_spans(lines: DataFrame, purchases: Column | None = None) -> DataFrame:
    """First week, last week and line count per household-product pair.

    `purchases` (default: the line count) is the divisor of the cycle:
    time_lag = last_week - first_week and freq_weeks = time_lag / purchases
    when purchases > 1, otherwise both NULL.
    """
    count = F.count(F.lit(1)) if purchases is None else purchases
    spans = lines.groupBy(*PAIR).agg(F.min("WEEK_NO").alias("first_week"), F.max("WEEK_NO").alias("last_week"),
                                     count.alias("lines"))
    repeat = F.col("lines") > 1
    lag = F.col("last_week") - F.col("first_week")
    return spans.withColumns({
        "time_lag": F.when(repeat, lag).cast("int"),
        "freq_weeks": F.when(repeat, lag.cast("double") / F.col("lines")),
    })


def one_row_join(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row summary (a global aggregate) to every row as typed literals.

    The summary is fetched once (a handful of scalars reach the driver) and
    becomes constants of the plan, so no join is needed.  A summary with no
    row (an aggregate filtered away) leaves no rows, as an inner join would.
    """
    row = scalars.first()
    if row is None:
        return df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in scalars.schema.fields}).limit(0)
    return df.withColumns({f.name: F.lit(row[f.name]).cast(f.dataType) for f in scalars.schema.fields})


def equal_width_bins(values: DataFrame, column: str, bins: int) -> DataFrame:
    """Histogram of `column` in `bins` equal-width bins between its least and greatest value.

    Bins are closed on the left and open on the right except the last, which
    also holds the greatest value; equal extremes are widened by 0.5 each
    way.  Empty bins are included; no rows when there are no values.
    """
    v = F.col(column)
    kept = values.select(v.cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    stats = kept.agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0"), F.count(F.lit(1)).alias("_n"))
    stats = stats.filter(F.col("_n") > 0).select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    binned = one_row_join(kept, stats).select(bin_index("_v", "_lo", "_hi", bins).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    edges = stats.select("_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    edges = edges.select("bin", (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
                         F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * width).alias("upper"))
    return (edges.join(F.broadcast(counts), "bin", "left")
            .select(F.col("bin").cast("int"), "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))


def bin_index(value: str, lo: str, hi: str, bins: int) -> Column:
    """1-based equal-width bin of `value` in [lo, hi], the greatest value in the last bin."""
    raw = F.floor((F.col(value) - F.col(lo)) * F.lit(float(bins)) / (F.col(hi) - F.col(lo))).cast("int") + 1
    return F.least(F.greatest(raw, F.lit(1)), F.lit(bins))


def crosstab_share(df: DataFrame, row: str, col: str) -> DataFrame:
    """Counts per (col, row value) and each value's share within its `col` group (groups sum to 1).

    The window runs over the aggregated cells, not over the input rows."""
    cells = df.filter(F.col(row).isNotNull()).groupBy(col, F.col(row).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(col))
    return cells.withColumn("share", F.col("rows") / total)


def means_by_label(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Per feature: mean among label-true rows, among the others, and their difference, in one pass."""
    aggs = []
    for f in features:
        aggs.append(F.avg(F.when(F.col(label), F.col(f))).alias(f"{f}__t"))
        aggs.append(F.avg(F.when(~F.col(label), F.col(f))).alias(f"{f}__f"))
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"{f}__t").alias("mean_true"),
                                        F.col(f"{f}__f").alias("mean_false")) for f in features]))
    long = wide.select(rows.alias("_r")).select("_r.*")
    return long.withColumn("difference", F.col("mean_true") - F.col("mean_false"))


def trailing_mean(df: DataFrame, order: str, value: str, window: int) -> Column:
    """Mean of `value` over this row and the `window - 1` preceding rows, NULL until the window is full.

    Meant for one-row-per-period series (weeks), which are small whatever
    the size of the lines behind them.
    """
    w = Window.orderBy(order).rowsBetween(-(window - 1), 0)
    return F.when(F.count(F.col(value)).over(w) == window, F.avg(F.col(value)).over(w))
