"""Loading the raw sources into tables under declared schemas.

Every load reads with a declared schema (no inference), writes with
`overwrite` so a rerun replaces the earlier table instead of appending to
it, and returns what was written, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialcart.operators.aggregates import one_row_join
from trialcart.operators.dedupe import duplicate_rows
from trialcart.sources.schemas import MONEY_COLUMNS, SCHEMAS
from trialcart.sources.tables import import_csv, nan_money_to_null, read_parquet, source_path, write_table

TRANSACTION_KEYS = ("household_key", "BASKET_ID", "PRODUCT_ID", "DAY", "WEEK_NO")
CSV_SOURCES = ("transaction_data", "product", "hh_demographic", "campaign_desc", "campaign_table", "coupon", "coupon_redempt")
REFERENCE_SOURCES = ("product", "hh_demographic", "campaign_desc", "campaign_table", "coupon", "coupon_redempt")


def load_transactions(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load basket lines into `<out_dir>/transaction_data`, lines lacking a key into
    `<out_dir>/transaction_data_quarantine`; return both tables read back.

    The table is partitioned by WEEK_NO, so the week cuts every analysis
    applies prune whole folders at scan time.
    """
    raw = nan_money_to_null(read_parquet(spark, source_path(data_dir, "transaction_data"), SCHEMAS["transaction_data"]),
                            MONEY_COLUMNS)
    keyed = F.lit(True)
    for k in TRANSACTION_KEYS:
        keyed = keyed & F.col(k).isNotNull()
    loaded = write_table(raw.filter(keyed), f"{out_dir}/transaction_data", partition_by=("WEEK_NO",))
    quarantined = write_table(raw.filter(~keyed), f"{out_dir}/transaction_data_quarantine")
    return loaded, quarantined


def load_promotions(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every promotion record to `<out_dir>/causal_data`; return the repeated-key audit
    (all members of a (PRODUCT_ID, STORE_ID, WEEK_NO) key held by two or more records)."""
    raw = read_parquet(spark, source_path(data_dir, "causal_data"), SCHEMAS["causal_data"])
    stored = write_table(raw, f"{out_dir}/causal_data")
    return duplicate_rows(stored, ["PRODUCT_ID", "STORE_ID", "WEEK_NO"])


def load_reference_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the six dimension and campaign sources unchanged; report rows, repeated rows
    (rows minus distinct rows, NULLs equal) and rows with a NULL first column per table."""
    reports = []
    for name in REFERENCE_SOURCES:
        schema = SCHEMAS[name]
        stored = write_table(read_parquet(spark, source_path(data_dir, name), schema), f"{out_dir}/{name}")
        first = schema.fields[0].name
        counts = stored.agg(F.count(F.lit(1)).alias("rows"),
                            F.count(F.when(F.col(first).isNull(), F.lit(1))).alias("null_key_rows"))
        distinct = stored.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
        reports.append(one_row_join(counts, distinct).select(
            F.lit(name).alias("table_name"), "rows", (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
            "null_key_rows"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def column_fill(table: DataFrame, name: str) -> DataFrame:
    """For each column of a table: its type, the table's rows, and its non-null and distinct values."""
    counts = table.agg(F.count("*").alias("rows"), *(f(c).alias(f"{k}{i}") for i, c in enumerate(table.columns)
                                                     for k, f in (("filled", F.count), ("distinct", F.count_distinct))))
    columns = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("type"), "rows",
                        F.col(f"filled{i}").alias("non_null"), F.col(f"distinct{i}").alias("distinct_values"))
               for i, f in enumerate(table.schema.fields)]
    return counts.select(F.explode(F.array(*columns)).alias("c")).select(F.lit(name).alias("table_name"), "c.*")


def import_csv_sources(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load the sources that arrive as headed CSV (`<csv_dir>/<name>.csv`) into tables of the same
    names, setting aside records that don't fit; report type and fill of every column.

    Sources without texts, such as the basket lines, have no line breaks in a
    record, so many tasks share a large file."""
    def loaded(name: str) -> DataFrame:
        texts = any(isinstance(f.dataType, T.StringType) for f in SCHEMAS[name].fields)
        return import_csv(spark, f"{csv_dir}/{name}.csv", SCHEMAS[name], f"{out_dir}/{name}", line_breaks=texts)[0]

    return reduce(DataFrame.unionByName, (column_fill(loaded(name), name) for name in CSV_SOURCES))


LOAD_TRANSACTIONS_SQL = """
SELECT ROW_ID, household_key, BASKET_ID, DAY, PRODUCT_ID, QUANTITY,
  CASE WHEN isnan(SALES_VALUE) THEN NULL ELSE SALES_VALUE END AS SALES_VALUE, STORE_ID,
  CASE WHEN isnan(RETAIL_DISC) THEN NULL ELSE RETAIL_DISC END AS RETAIL_DISC, TRANS_TIME, WEEK_NO,
  CASE WHEN isnan(COUPON_DISC) THEN NULL ELSE COUPON_DISC END AS COUPON_DISC,
  CASE WHEN isnan(COUPON_MATCH_DISC) THEN NULL ELSE COUPON_MATCH_DISC END AS COUPON_MATCH_DISC
FROM transaction_data
WHERE household_key IS NOT NULL AND BASKET_ID IS NOT NULL AND PRODUCT_ID IS NOT NULL AND DAY IS NOT NULL
  AND WEEK_NO IS NOT NULL"""

LOAD_PROMOTIONS_SQL = """
SELECT * FROM (
  SELECT ROW_ID, PRODUCT_ID, STORE_ID, WEEK_NO, display, mailer,
         count(*) OVER (PARTITION BY PRODUCT_ID, STORE_ID, WEEK_NO) AS copies
  FROM causal_data)
WHERE copies > 1"""

LOAD_REFERENCE_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) "
    f"AS repeated_rows, count(*) FILTER (WHERE {SCHEMAS[name].fields[0].name} IS NULL) AS null_key_rows FROM {name}"
    for name in REFERENCE_SOURCES)
