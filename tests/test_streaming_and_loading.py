"""Restart and idempotence laws of the stream jobs and the loaders."""

from pyspark.sql import functions as F

from conftest import write_tables
from trialcart.sources import loading
from trialcart.sources.schemas import SCHEMAS
from trialcart.streaming.first_purchases import stream_first_purchases
from trialcart.streaming.weekly_sales import stream_weekly_sales


def _lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["transaction_data"])


def line(row_id, hh, product, day, week, sales=1.0, basket=None):
    return (row_id, hh, basket or row_id, day, product, 1, sales, 1, 0.0, 1000, week, 0.0, 0.0)


def test_streams_resume_without_double_counting(spark, tmp_path):
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    first = [line(1, 1, 10, 20, 3), line(2, 1, 10, 30, 5), line(3, 2, 11, 40, 6, sales=None)]
    late = [line(4, 1, 10, 5, 1, sales=2.5), line(5, 2, 11, 40, 6)]
    _lines(spark, first).coalesce(1).write.parquet(f"{source}/part=0")
    weekly1 = {r["WEEK_NO"]: (r["lines"], r["sales"]) for r in
               stream_weekly_sales(spark, source, f"{work}/w", f"{work}/wc").collect()}
    firsts1 = stream_first_purchases(spark, source, f"{work}/f", f"{work}/fc")
    assert weekly1 == {3: (1, 1.0), 5: (1, 1.0), 6: (1, None)}
    assert {r["household_key"]: r["ROW_ID"] for r in firsts1.collect()} == {1: 1, 2: 3}
    _lines(spark, late).coalesce(1).write.parquet(f"{source}/part=1")
    weekly2 = {r["WEEK_NO"]: (r["lines"], r["sales"]) for r in
               stream_weekly_sales(spark, source, f"{work}/w", f"{work}/wc").collect()}
    assert weekly2 == {1: (1, 2.5), 3: (1, 1.0), 5: (1, 1.0), 6: (2, 1.0)}
    firsts2 = {r["household_key"]: (r["ROW_ID"], r["DAY"], r["lines"]) for r in
               stream_first_purchases(spark, source, f"{work}/f", f"{work}/fc").collect()}
    assert firsts2 == {1: (4, 5, 3), 2: (3, 40, 2)}
    again = {r["WEEK_NO"]: (r["lines"], r["sales"]) for r in
             stream_weekly_sales(spark, source, f"{work}/w", f"{work}/wc").collect()}
    assert again == weekly2


def test_transactions_load_quarantines_and_reruns(spark, tmp_path):
    # Made-up lines, one with a missing household and one with a NaN sales value.
    rows = [line(1, 1, 10, 20, 3), line(2, None, 10, 21, 3), line(3, 2, 11, 22, 4, sales=float("nan"))]
    data = write_tables(spark, str(tmp_path / "src"), {"transaction_data": _lines(spark, rows)})
    out = str(tmp_path / "out")
    loaded, quarantined = loading.load_transactions(spark, data, out)
    assert sorted(r["ROW_ID"] for r in loaded.collect()) == [1, 3]
    assert [r["ROW_ID"] for r in quarantined.collect()] == [2]
    assert loaded.filter(F.col("ROW_ID") == 3).first()["SALES_VALUE"] is None
    loaded2, _ = loading.load_transactions(spark, data, out)
    assert loaded2.count() == 2 and spark.read.parquet(f"{out}/transaction_data").count() == 2
