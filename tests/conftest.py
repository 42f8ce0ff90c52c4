import os

import duckdb
import pytest

from trialcart.session import local_session

SOURCES = ["transaction_data", "product", "causal_data", "hh_demographic", "campaign_desc", "campaign_table",
           "coupon", "coupon_redempt"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=8)


@pytest.fixture(scope="session")
def smoke_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck(folder: str):
    con = duckdb.connect()
    for t in SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(value):
    if isinstance(value, float):
        return round(value, 6) + 0.0
    return value


def rows_of(df) -> list:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list:
    return sorted((tuple(norm(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write small test tables (name -> DataFrame) as <folder>/<name>.parquet."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
