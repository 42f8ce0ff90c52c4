"""Profiling of the labelled, priced category frame, as tables.

The frame F has one row per category row: the 13 line columns, the five
price columns, BRAND, SUB_COMMODITY_DESC, CURR_SIZE_OF_PRODUCT and the
first-purchase label.  Every statistic is a distributed aggregate; only
result tables whose size is bounded by the number of columns (or pairs of
columns) are ever small enough to be collected.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialcart.operators.aggregates import bin_index, one_row_join
from trialcart.plans import category
from trialcart.plans import sql_parts as q
from trialcart.sources.schemas import TRANSACTION_COLUMNS
from trialcart.sources.tables import RetailTables

RANGES = 64
PRICE_COLUMNS = ["shelf_price", "paid_price", "pct_disc", "pct_retail_disc", "pct_coupon_disc"]
TEXT_COLUMNS = ["BRAND", "SUB_COMMODITY_DESC", "CURR_SIZE_OF_PRODUCT", "first_purchase"]
FRAME_COLUMNS = [*TRANSACTION_COLUMNS, *PRICE_COLUMNS, *TEXT_COLUMNS]
NUMERIC_COLUMNS = [c for c in FRAME_COLUMNS if c in (
    "DAY", "WEEK_NO", "TRANS_TIME", "QUANTITY", "SALES_VALUE", "RETAIL_DISC", "COUPON_DISC",
    "COUPON_MATCH_DISC", *PRICE_COLUMNS)]


def profile_frame(t: RetailTables, categories=category.DEFAULT_CATEGORIES) -> DataFrame:
    return category.labelled_rows(t, categories).select(*FRAME_COLUMNS)


def _long(structs: list[Column]) -> Column:
    return F.explode(F.array(*structs))


def column_info(frame: DataFrame) -> DataFrame:
    """Type and non-NULL count of every column, with the frame's row count."""
    types = {f.name: f.dataType.simpleString() for f in frame.schema.fields}
    wide = frame.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in frame.columns])
    rows = _long([F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("type"), F.col(c).alias("non_null"))
                  for c in frame.columns])
    return wide.select(rows.alias("_r"), "_rows").select("_r.column", "_r.type", "_r.non_null",
                                                         F.col("_rows").alias("rows"))


def column_value_counts(frame: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """(column, value, n): how often each value (NULL included) occurs in each numeric column.

    One narrow unpivot followed by a grouped count, which combines map-side;
    every exact statistic below is computed from this table, whose size is
    the number of distinct values rather than rows x columns.
    """
    long = frame.select(_long([F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                               for c in columns]).alias("_v")).select("_v.*")
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def with_rows_below(counts: DataFrame, group: str) -> DataFrame:
    """Value counts (group, value, n) with `below`: how many of the group's rows hold a smaller value.

    Approximate quantiles cut each group's values into ranges, which are summed
    first, so no task holds a whole column.
    """
    cuts = counts.groupBy(group).agg(F.percentile_approx("value", F.array(*(F.lit(i / RANGES) for i in range(1, RANGES)))).alias("_cuts"))
    dealt = counts.join(F.broadcast(cuts), group).withColumn("_range", F.size(F.filter("_cuts", lambda c: c < F.col("value")))).drop("_cuts")
    earlier = Window.partitionBy(group).orderBy("_range")
    ranges = dealt.groupBy(group, "_range").agg(F.sum("n").alias("_n")).select(
        group, "_range", (F.sum("_n").over(earlier) - F.col("_n")).alias("_earlier"))
    within = Window.partitionBy(group, "_range").orderBy("value")
    return dealt.join(F.broadcast(ranges), [group, "_range"]).withColumn(
        "below", F.col("_earlier") + F.sum("n").over(within) - F.col("n")).drop("_range", "_earlier")


def quartiles(counts: DataFrame) -> DataFrame:
    """column, q25, q50 and q75, interpolated between the values at the neighbouring places."""
    placed = with_rows_below(counts, "column").join(F.broadcast(counts.groupBy("column").agg(F.sum("n").alias("_all"))), "column")

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("below") <= place) & (place < F.col("below") + F.col("n")), F.col("value")))

    names = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    place = {q: (F.col("_all") - 1) * share for q, share in names.items()}
    found = placed.groupBy("column", "_all").agg(*(at(f(place[q])).alias(f"_{side}_{q}") for q in names for side, f in (("lo", F.floor), ("hi", F.ceil))))
    return found.select("column", *(F.when(F.col(f"_lo_{q}") == F.col(f"_hi_{q}"), F.col(f"_lo_{q}")).otherwise(
        F.col(f"_lo_{q}") + (place[q] - F.floor(place[q])) * (F.col(f"_hi_{q}") - F.col(f"_lo_{q}"))).alias(q) for q in names))


def column_moments(counts: DataFrame) -> DataFrame:
    """Per column from the value counts: rows, non-NULL count, distinct, zeros, min, max, mean,
    the 2nd-4th central moments (divided by n) and the exact interpolated quartiles."""
    vals = counts.filter(F.col("value").isNotNull())
    first = counts.groupBy("column").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("count"),
        F.count("value").alias("distinct"),
        F.sum(F.when(F.col("value") == 0, F.col("n"))).alias("zeros"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.try_divide(F.sum(F.col("value") * F.col("n")), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))))
        .alias("mean"))
    d = vals.join(F.broadcast(first.select("column", "mean")), "column").withColumn("_d", F.col("value") - F.col("mean"))
    second = d.groupBy("column").agg(
        F.sum(F.col("n") * F.pow("_d", 2)).alias("_s2"), F.sum(F.col("n") * F.pow("_d", 3)).alias("_s3"),
        F.sum(F.col("n") * F.pow("_d", 4)).alias("_s4"))
    return first.join(second, "column", "left").join(quartiles(vals), "column", "left").withColumns({
        "count": F.coalesce("count", F.lit(0)).cast("bigint"), "zeros": F.coalesce("zeros", F.lit(0)).cast("bigint")})


def _in_column_order(df: DataFrame, columns) -> DataFrame:
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, _pos int")
    return order.join(F.broadcast(df), "column", "left").orderBy("_pos").drop("_pos")


def describe_numeric(frame: DataFrame, columns=NUMERIC_COLUMNS, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column.

    Exact quartiles are interpolated between neighbouring order statistics,
    computed from the value-count table; with `exact=False` they are
    `percentile_approx` values from a fixed-size sketch per column.
    """
    if not exact:
        return _describe_approx(frame, columns, accuracy)
    m = column_moments(column_value_counts(frame, columns))
    std = F.when(F.col("count") >= 2, F.sqrt(F.col("_s2") / (F.col("count") - 1)))
    return _in_column_order(m.select("column", "count", "mean", std.alias("std"), "min", "q25", "q50", "q75", "max"),
                            columns)


def _describe_approx(frame: DataFrame, columns, accuracy: int) -> DataFrame:
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
                 F.min(x).alias(f"{c}__min"), F.percentile_approx(x, probs, accuracy).alias(f"{c}__q"),
                 F.max(x).alias(f"{c}__max")]
    wide = frame.agg(*aggs)
    rows = _long([F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("count"), F.col(f"{c}__mean").alias("mean"),
                           F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"),
                           F.col(f"{c}__q")[0].cast("double").alias("q25"), F.col(f"{c}__q")[1].cast("double").alias("q50"),
                           F.col(f"{c}__q")[2].cast("double").alias("q75"), F.col(f"{c}__max").alias("max"))
                  for c in columns])
    return wide.select(rows.alias("_r")).select("_r.*")


def text_values(frame: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """(column, value, count) for every non-NULL value of the text and boolean columns."""
    long = frame.select(_long([F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                               for c in columns]).alias("_v")).select("_v.*")
    return long.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def describe_all(frame: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Count, distinct count, most frequent value (ties to the lowest) and its frequency per text column."""
    counts = text_values(frame, columns)
    summary = counts.groupBy("column").agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).alias("distinct"),
        F.min_by("value", F.struct((-F.col("count")).alias("c"), F.col("value").alias("v"))).alias("top"),
        F.max("count").alias("freq"))
    names = frame.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return (names.join(F.broadcast(summary), "column", "left")
            .select("column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"), "top", "freq"))


def profile_overview(frame: DataFrame, ignore=("ROW_ID",)) -> DataFrame:
    """Rows, columns, missing cells and duplicate rows (ignoring the row id)."""
    cols = frame.columns
    missing = sum((F.count(F.lit(1)) - F.count(F.col(c)) for c in cols), F.lit(0))
    stats = frame.agg(F.count(F.lit(1)).alias("rows"), missing.cast("bigint").alias("missing_cells"))
    distinct = frame.select(*[c for c in cols if c not in ignore]).distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    both = one_row_join(stats, distinct)
    n = F.col("rows")
    return both.select("rows", F.lit(len(cols)).alias("columns"), "missing_cells",
                       F.try_divide(F.col("missing_cells"), n * len(cols)).alias("missing_share"),
                       (n - F.col("_distinct")).alias("duplicate_rows"),
                       F.try_divide(n - F.col("_distinct"), n).alias("duplicate_share"))


def profile_columns(frame: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """Distinct, missing and zero shares, range, IQR and bias-corrected skewness and kurtosis.

    With m_k the k-th central moment (divided by n), g1 = m3 / m2^1.5 and
    g2 = m4 / m2^2 - 3; the sample-corrected values are
    G1 = g1 sqrt(n(n-1)) / (n-2) and G2 = (n-1) / ((n-2)(n-3)) ((n+1) g2 + 6).
    A constant column (min = max) has no skewness or kurtosis.
    """
    m = column_moments(column_value_counts(frame, columns))
    n = F.col("count").cast("double")
    N = F.col("rows")
    m2, m3, m4 = (F.col(f"_s{k}") / n for k in (2, 3, 4))
    varies = F.col("min") < F.col("max")
    skew = F.when((n >= 3) & varies, m3 / F.pow(m2, 1.5) * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when((n >= 4) & varies, (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * (m4 / (m2 * m2) - 3) + 6))
    out = m.select(
        "column", F.col("distinct").cast("bigint").alias("distinct"),
        F.try_divide(F.col("distinct"), F.col("count")).alias("distinct_share"),
        (N - F.col("count")).alias("missing"), F.try_divide(N - F.col("count"), N).alias("missing_share"),
        "zeros", F.try_divide(F.col("zeros"), N).alias("zeros_share"),
        (F.col("max") - F.col("min")).alias("range"), (F.col("q75") - F.col("q25")).alias("iqr"),
        skew.alias("skewness"), kurt.alias("kurtosis"))
    return _in_column_order(out, columns)


def correlated_pairs(rows: DataFrame, method: str, pairs: list[tuple[str, str, str, str]]) -> DataFrame:
    """method, col_a, col_b and the correlation of two columns of `rows` for each of `pairs`, over the rows where both have a value.

    A pair is its two names and the columns that hold its values.  Each row is
    unpivoted into one narrow cell per pair, whose moments are combined
    map-side: one aggregate of hundreds of moments side by side is too long for
    Spark to compile and takes several times as long.  A column that doesn't
    vary has variance exactly 0, for which `try_divide` gives NULL.
    """
    held = sorted({c for *_, a, b in pairs for c in (a, b)})
    places = F.array(*(F.struct(F.lit(i).alias("p"), F.lit(held.index(a)).alias("a"), F.lit(held.index(b)).alias("b"))
                       for i, (*_, a, b) in enumerate(pairs)))
    cells = rows.select(F.array(*(F.col(c).cast("double") for c in held)).alias("_v")).select("_v", F.explode(places).alias("_at")).select(
        F.col("_at.p").alias("_p"), F.col("_v")[F.col("_at.a")].alias("_a"), F.col("_v")[F.col("_at.b")].alias("_b"))
    found = cells.filter(F.col("_a").isNotNull() & F.col("_b").isNotNull()).groupBy("_p").agg(
        F.covar_samp("_a", "_b").alias("_ab"), F.var_samp("_a").alias("_aa"), F.var_samp("_b").alias("_bb"))
    names = rows.sparkSession.createDataFrame([(i, a, b) for i, (a, b, *_) in enumerate(pairs)], "_p int, col_a string, col_b string")
    return names.join(F.broadcast(found), "_p", "left").select(
        F.lit(method).alias("method"), "col_a", "col_b", F.try_divide("_ab", F.sqrt(F.col("_aa") * F.col("_bb"))).alias("value"))


def pearson_pairs(frame: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """Pearson correlation of every pair over rows where both are non-NULL, in one pass."""
    return correlated_pairs(frame, "pearson", [(a, b, a, b) for a, b in combinations(columns, 2)])


def spearman_pairs(frame: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """Correlation of the average ranks of every pair of numeric columns, over the rows where both have a value.

    Columns without nulls are ranked once for all their pairs; a pair with a
    column that has nulls is ranked among its own complete rows.  Ranks come
    from value counts, so equal values, however many, are ranked together.  A
    pair in which a column doesn't vary, or with fewer than two rows, has null.
    """
    nulls = frame.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in columns]).first()
    ranked: dict[tuple[str, str], int] = {}  # a column and the one that must have a value beside it

    def cell(column: str, other: str) -> int:
        return ranked.setdefault((column, other if nulls[other] else column), len(ranked))

    pairs = [(a, b, cell(a, b), cell(b, a)) for a, b in combinations(columns, 2)]
    cells = F.array(*(F.struct(F.lit(i).alias("cell"), F.when(F.col(other).isNotNull(), F.col(c).cast("double")).alias("value"))
                      for (c, other), i in ranked.items()))
    rows = frame.withColumn("row", F.monotonically_increasing_id())
    values = rows.select("row", F.explode(cells).alias("c")).select("row", "c.*").where("value is not null")
    counts = values.groupBy("cell", "value").agg(F.count("*").alias("n"))
    ranks = with_rows_below(counts, "cell").select("cell", "value", (F.col("below") + (F.col("n") + 1) / 2).alias("rank"))
    wide = values.join(ranks, ["cell", "value"]).groupBy("row").agg(*(F.max(F.when(F.col("cell") == i, F.col("rank"))).alias(f"r{i}") for i in ranked.values()))
    return correlated_pairs(wide, "spearman", [(a, b, f"r{i}", f"r{j}") for a, b, i, j in pairs])


def cramers_v_pairs(frame: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Cramer's V of every pair of text/boolean columns over rows where both are non-NULL.

    All pairs come from one scan: each row is unpivoted into one cell per
    pair and the cells are counted (combined map-side).  Then
    chi2 = n (sum over observed cells of O^2 / (R C) - 1), which needs only
    the non-empty cells and their margins.
    """
    pairs = list(combinations(columns, 2))
    cells = frame.select(_long([F.struct(F.lit(i).alias("_p"), F.col(a).cast("string").alias("_a"),
                                         F.col(b).cast("string").alias("_b")) for i, (a, b) in enumerate(pairs)])
                         .alias("_c")).select("_c.*")
    counts = (cells.filter(F.col("_a").isNotNull() & F.col("_b").isNotNull())
              .groupBy("_p", "_a", "_b").agg(F.count(F.lit(1)).cast("double").alias("_o")))
    rows_m = counts.groupBy("_p", "_a").agg(F.sum("_o").alias("_r"))
    cols_m = counts.groupBy("_p", "_b").agg(F.sum("_o").alias("_c"))
    stat = (counts.join(rows_m, ["_p", "_a"]).join(cols_m, ["_p", "_b"]).groupBy("_p")
            .agg(F.sum(F.col("_o") * F.col("_o") / (F.col("_r") * F.col("_c"))).alias("_s"), F.sum("_o").alias("_n"),
                 F.count_distinct("_a").alias("_ra"), F.count_distinct("_b").alias("_cb")))
    k = F.least("_ra", "_cb") - 1
    chi2 = F.greatest(F.col("_n") * (F.col("_s") - 1), F.lit(0.0))
    names = frame.sparkSession.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)],
                                               "_p int, col_a string, col_b string")
    return names.join(F.broadcast(stat), "_p", "left").select(
        F.lit("cramers_v").alias("method"), "col_a", "col_b",
        F.when(k > 0, F.sqrt(chi2 / (F.col("_n") * k))).alias("value"))


def profile_correlations(frame: DataFrame) -> DataFrame:
    return pearson_pairs(frame).unionByName(spearman_pairs(frame)).unionByName(cramers_v_pairs(frame))


def profile_interactions(frame: DataFrame, x: str = "shelf_price", y: str = "pct_disc", bins: int = 10) -> DataFrame:
    """Counts of the non-empty cells of a bins x bins equal-width grid over two numeric columns."""
    kept = frame.select(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).dropna()

    def widened(c):
        lo, hi = F.min(c), F.max(c)
        return (F.when(lo == hi, lo - 0.5).otherwise(lo), F.when(lo == hi, hi + 0.5).otherwise(hi))

    (xl, xh), (yl, yh) = widened("_x"), widened("_y")
    stats = kept.agg(xl.alias("_xl"), xh.alias("_xh"), yl.alias("_yl"), yh.alias("_yh"), F.count(F.lit(1)).alias("_n"))
    grid = one_row_join(kept, stats.filter(F.col("_n") > 0)).select(
        bin_index("_x", "_xl", "_xh", bins).alias("x_bin"), bin_index("_y", "_yl", "_yh", bins).alias("y_bin"))
    return grid.groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("count"))


def all_distinct_and_missing(frame: DataFrame) -> DataFrame:
    """(column, distinct, missing_share, rows) for every column of the frame.

    The values of columns of one type are counted together in narrow rows,
    which combine map-side, so no row is copied whole for each column.
    """
    names = frame.sparkSession.createDataFrame([(c,) for c in frame.columns], "column string")
    found = None
    for kind in sorted({kind for _, kind in frame.dtypes}):
        values = frame.select(_long([F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                     for c, k in frame.dtypes if k == kind]).alias("_v")).select("_v.*")
        counts = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("column").agg(
            F.count("value").alias("distinct"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("_missing"), F.sum("n").alias("rows"))
        found = counts if found is None else found.unionByName(counts)
    rows = F.coalesce("rows", F.lit(0))
    return names.join(F.broadcast(found), "column", "left").select(
        "column", F.coalesce("distinct", F.lit(0)).alias("distinct"),
        F.try_divide(F.coalesce("_missing", F.lit(0)), rows).alias("missing_share"), rows.alias("rows"))


def profile_alerts(frame: DataFrame, missing: float = 0.05, zeros: float = 0.5, skew: float = 20.0,
                   corr: float = 0.9) -> DataFrame:
    """Alerts for constant, unique, mostly missing, mostly zero, skewed and highly correlated columns.

    Each table of statistics is made once and gives all alerts that it is the ground for.
    """
    def alerts(df: DataFrame, *found: tuple[Column, Column, Column, Column]) -> DataFrame:
        rows = [F.struct(column.alias("column"), alert.alias("alert"), F.when(raised, value.cast("double")).alias("value"))
                for raised, column, alert, value in found]
        return df.select(_long(rows).alias("_a")).select("_a.*").filter(F.col("value").isNotNull())

    column, value, a, b = F.col("column"), F.col("value"), F.col("col_a"), F.col("col_b")
    distinct, rows, missing_share, zeros_share, skewness = map(F.col, ("distinct", "rows", "missing_share", "zeros_share", "skewness"))
    general = alerts(all_distinct_and_missing(frame),
                     (distinct == 1, column, F.lit("constant"), F.lit(1.0)),
                     (distinct == rows, column, F.lit("unique"), rows),
                     (missing_share > missing, column, F.lit("missing"), missing_share))
    numeric = alerts(profile_columns(frame),
                     (zeros_share > zeros, column, F.lit("zeros"), zeros_share),
                     (F.abs(skewness) > skew, column, F.lit("skewed"), skewness))
    high = F.abs(value) > corr
    pearson = alerts(pearson_pairs(frame),
                     (high, a, F.concat(F.lit("correlated:"), b), value), (high, b, F.concat(F.lit("correlated:"), a), value))
    return general.unionByName(numeric).unionByName(pearson)


def profile_report(frame: DataFrame) -> DataFrame:
    """All profile tables in one long table: section, column, other (second column or bin), statistic, value."""
    def melt(df: DataFrame, section: str, column: Column, other: Column, stats: list[str]) -> DataFrame:
        return df.select(F.lit(section).alias("section"), column.alias("column"), other.alias("other"),
                         _long([F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value"))
                                for s in stats]).alias("_s")).select("section", "column", "other", "_s.*")

    overview = profile_overview(frame)
    cols = profile_columns(frame)
    described = describe_numeric(frame)
    texts = describe_all(frame)
    corr = profile_correlations(frame)
    inter = profile_interactions(frame)
    alerts = profile_alerts(frame)
    parts = [
        melt(overview, "overview", F.lit(None).cast("string"), F.lit(None).cast("string"),
             ["rows", "columns", "missing_cells", "missing_share", "duplicate_rows", "duplicate_share"]),
        melt(described, "describe", F.col("column"), F.lit(None).cast("string"),
             ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        melt(cols, "columns", F.col("column"), F.lit(None).cast("string"),
             ["distinct", "distinct_share", "missing", "missing_share", "zeros", "zeros_share", "range", "iqr",
              "skewness", "kurtosis"]),
        melt(texts, "text", F.col("column"), F.col("top"), ["count", "distinct", "freq"]),
        corr.select(F.lit("correlations").alias("section"), F.col("col_a").alias("column"),
                    F.col("col_b").alias("other"), F.col("method").alias("statistic"), "value"),
        melt(inter, "interactions", F.col("x_bin").cast("string"), F.col("y_bin").cast("string"), ["count"]),
        melt(alerts, "alerts", F.col("column"), F.col("alert"), ["value"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- SQL restatements
_F = q.category_ctes(category.DEFAULT_CATEGORIES) + ",\nF AS (SELECT " + ", ".join(FRAME_COLUMNS) + " FROM cat_rows)"

_TYPES = {"ROW_ID": "bigint", "household_key": "bigint", "BASKET_ID": "bigint", "DAY": "int", "PRODUCT_ID": "bigint",
          "QUANTITY": "int", "SALES_VALUE": "double", "STORE_ID": "bigint", "RETAIL_DISC": "double", "TRANS_TIME": "int",
          "WEEK_NO": "int", "COUPON_DISC": "double", "COUPON_MATCH_DISC": "double", "BRAND": "string",
          "SUB_COMMODITY_DESC": "string", "CURR_SIZE_OF_PRODUCT": "string", "first_purchase": "boolean",
          **{c: "double" for c in PRICE_COLUMNS}}

COLUMN_INFO_SQL = _F + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column, '{_TYPES[c]}' AS type, count({c}) AS non_null, count(*) AS rows FROM F"
    for c in FRAME_COLUMNS)

DESCRIBE_NUMERIC_SQL = _F + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM F" for c in NUMERIC_COLUMNS)

DESCRIBE_ALL_SQL = _F + ",\nv AS (\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column, CAST({c} AS VARCHAR) AS value FROM F WHERE {c} IS NOT NULL" for c in TEXT_COLUMNS) + """),
c AS (SELECT "column", value, count(*) AS n FROM v GROUP BY 1, 2)
SELECT "column", sum(n)::BIGINT AS count, count(*) AS distinct,
       arg_min(value, (-n, value)) AS top, max(n) AS freq
FROM c GROUP BY "column"
"""

PROFILE_OVERVIEW_SQL = _F + f"""
SELECT count(*) AS rows, {len(FRAME_COLUMNS)} AS columns,
  CAST({' + '.join(f'(count(*) - count({c}))' for c in FRAME_COLUMNS)} AS BIGINT) AS missing_cells,
  ({' + '.join(f'(count(*) - count({c}))' for c in FRAME_COLUMNS)}) / (count(*) * {len(FRAME_COLUMNS)}.0) AS missing_share,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(c for c in FRAME_COLUMNS if c != 'ROW_ID')} FROM F)) AS duplicate_rows,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(c for c in FRAME_COLUMNS if c != 'ROW_ID')} FROM F)))
    / count(*) AS duplicate_share
FROM F"""


def _moments_sql(c: str) -> str:
    return f"""SELECT '{c}' AS column, count(DISTINCT {c}) AS distinct,
  count(DISTINCT {c}) / NULLIF(count({c}), 0) AS distinct_share,
  count(*) - count({c}) AS missing, (count(*) - count({c})) / NULLIF(count(*), 0) AS missing_share,
  count(*) FILTER (WHERE {c} = 0) AS zeros, count(*) FILTER (WHERE {c} = 0) / NULLIF(count(*), 0) AS zeros_share,
  CAST(max({c}) - min({c}) AS DOUBLE) AS range,
  quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS iqr,
  CASE WHEN count({c}) >= 3 AND min({c}) < max({c}) THEN
    sqrt(count({c}) * (count({c}) - 1.0)) / (count({c}) - 2.0)
    * avg(power({c} - m, 3)) FILTER (WHERE {c} IS NOT NULL) / power(avg(power({c} - m, 2)) FILTER (WHERE {c} IS NOT NULL), 1.5)
  END AS skewness,
  CASE WHEN count({c}) >= 4 AND min({c}) < max({c}) THEN
    (count({c}) - 1.0) / ((count({c}) - 2.0) * (count({c}) - 3.0))
    * ((count({c}) + 1.0) * (avg(power({c} - m, 4)) FILTER (WHERE {c} IS NOT NULL)
       / power(avg(power({c} - m, 2)) FILTER (WHERE {c} IS NOT NULL), 2) - 3) + 6)
  END AS kurtosis
FROM F, (SELECT avg({c}) AS m FROM F) mm"""


PROFILE_COLUMNS_SQL = _F + "\n" + "\nUNION ALL ".join(_moments_sql(c) for c in NUMERIC_COLUMNS)


def _rank_sql(c: str) -> str:
    return f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS r_{c}"


_PAIRS = list(combinations(NUMERIC_COLUMNS, 2))
_TEXT_PAIRS = list(combinations(TEXT_COLUMNS, 2))


def _cramer_sql(a: str, b: str) -> str:
    return f"""SELECT 'cramers_v' AS method, '{a}' AS col_a, '{b}' AS col_b,
  CASE WHEN least(count(DISTINCT va), count(DISTINCT vb)) > 1 THEN
    sqrt(greatest(sum(o) * (sum(o * o / (r * c)) - 1), 0.0)
         / (sum(o) * (least(count(DISTINCT va), count(DISTINCT vb)) - 1))) END AS value
FROM (SELECT va, vb, o, sum(o) OVER (PARTITION BY va) AS r, sum(o) OVER (PARTITION BY vb) AS c
      FROM (SELECT CAST({a} AS VARCHAR) AS va, CAST({b} AS VARCHAR) AS vb, CAST(count(*) AS DOUBLE) AS o
            FROM F WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY 1, 2))"""


PROFILE_CORRELATIONS_SQL = _F + ",\nR AS (SELECT " + ", ".join(_rank_sql(c) for c in NUMERIC_COLUMNS) + " FROM F)\n" + \
    "\nUNION ALL ".join(
        f"SELECT 'pearson' AS method, '{a}' AS col_a, '{b}' AS col_b, CASE WHEN var_samp({a}) > 0 AND var_samp({b}) > 0 "
        f"THEN covar_samp({a}, {b}) / sqrt(var_samp({a}) * var_samp({b})) END AS value FROM F "
        f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL" for a, b in _PAIRS) + "\nUNION ALL " + \
    "\nUNION ALL ".join(
        f"SELECT 'spearman', '{a}', '{b}', CASE WHEN var_samp(r_{a}) > 0 AND var_samp(r_{b}) > 0 "
        f"THEN covar_samp(r_{a}, r_{b}) / sqrt(var_samp(r_{a}) * var_samp(r_{b})) END FROM R" for a, b in _PAIRS) + \
    "\nUNION ALL " + "\nUNION ALL ".join(_cramer_sql(a, b) for a, b in _TEXT_PAIRS)

PROFILE_INTERACTIONS_SQL = _F + """,
k AS (SELECT CAST(shelf_price AS DOUBLE) AS x, CAST(pct_disc AS DOUBLE) AS y FROM F
      WHERE shelf_price IS NOT NULL AND pct_disc IS NOT NULL),
st AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xl,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xh,
              CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS yl,
              CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS yh FROM k)
SELECT least(greatest(CAST(floor((x - xl) * 10.0 / (xh - xl)) AS INTEGER) + 1, 1), 10) AS x_bin,
       least(greatest(CAST(floor((y - yl) * 10.0 / (yh - yl)) AS INTEGER) + 1, 1), 10) AS y_bin,
       count(*) AS count
FROM k, st GROUP BY 1, 2"""
