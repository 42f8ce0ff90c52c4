"""Reading and writing the retail tables.

Sources are read under their declared schema, never with type inference, so
a malformed file fails loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialcart.sources.schemas import SCHEMAS


CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Stands for an empty field while parsing, which tells it from quoted empty text.
NO_TEXT = "\u0001null\u0001"


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet, optionally under a declared schema (columns selected by name)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of headed CSV files from which `import_csv` restores every value.

    Null is an empty field and empty text a quoted one; quotes are doubled, and
    spaces and line breaks stay.
    """
    df.write.mode("overwrite").options(**CSV_FORMAT, nullValue="", emptyValue='""').csv(path)


def import_csv(spark: SparkSession, path: str, schema: T.StructType, table_path: str,
               line_breaks: bool = True) -> tuple[DataFrame, DataFrame]:
    """Load headed CSV files into a table under declared types, and set aside records that don't fit.

    Returns the loaded rows and the whole text of each record (`record`) that
    has too few or too many fields or a value of another type.  Both are
    parsed in one pass and stored in one table, apart by partition.  A header
    that names other columns is an error.  NaN loads as null.

    Files whose texts hold line breaks are read whole, each by one task; where
    there are none, `line_breaks=False` lets tasks share large files.
    """
    parsed = spark.read.schema(T.StructType([*schema.fields, T.StructField("record", T.StringType())])).options(
        **CSV_FORMAT, nullValue=NO_TEXT, emptyValue="", multiLine=line_breaks, enforceSchema=False,
        mode="PERMISSIVE", columnNameOfCorruptRecord="record").csv(path)
    numbers = tuple(f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType | T.FloatType))
    parsed = nan_money_to_null(parsed, numbers).withColumn("fits", F.col("record").isNull())
    parsed.write.mode("overwrite").partitionBy("fits").parquet(table_path)
    stored = read_parquet(spark, table_path, parsed.schema)
    return stored.where("fits").select(*schema.names), stored.where("not fits").select("record")


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a Parquet table, replacing an earlier run, and return it read back.

    Reading back cuts the lineage: later steps start from the stored files
    instead of recomputing the whole plan, and a lost executor only costs the
    re-read of its files.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table where there is none yet, and return it read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def nan_money_to_null(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """NaN in money columns means 'not recorded'; store it as NULL."""
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in columns if c in df.columns})


@dataclass
class RetailTables:
    """Lazy handles on the eight retail sources of one data folder."""

    spark: SparkSession
    data_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = read_parquet(self.spark, source_path(self.data_dir, name), SCHEMAS[name])
            if name == "transaction_data":
                df = nan_money_to_null(df, ("SALES_VALUE", "RETAIL_DISC", "COUPON_DISC", "COUPON_MATCH_DISC"))
            self._cache[name] = df
        return self._cache[name]

    def with_transactions(self, lines: DataFrame) -> RetailTables:
        """The same sources with other basket lines."""
        return RetailTables(self.spark, self.data_dir, self._cache | {"transaction_data": lines})

    @property
    def transactions(self) -> DataFrame:
        return self["transaction_data"]

    @property
    def product(self) -> DataFrame:
        return self["product"]

    @property
    def causal(self) -> DataFrame:
        return self["causal_data"]

    @property
    def demographics(self) -> DataFrame:
        return self["hh_demographic"]

    @property
    def campaign_desc(self) -> DataFrame:
        return self["campaign_desc"]

    @property
    def campaign_table(self) -> DataFrame:
        return self["campaign_table"]

    @property
    def coupon(self) -> DataFrame:
        return self["coupon"]

    @property
    def redemptions(self) -> DataFrame:
        return self["coupon_redempt"]


def retail_tables(spark: SparkSession, data_dir: str) -> RetailTables:
    return RetailTables(spark, data_dir)
