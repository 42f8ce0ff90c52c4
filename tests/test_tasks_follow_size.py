"""Tasks, batches and models keep their size when tables grow.  All rows are made up for the tests."""

from glob import glob
from pyspark.sql import functions as F

from test_streaming_and_loading import line
from trialcart.operators import campaigns, dedupe
from trialcart.sources.schemas import SCHEMAS
from trialcart.streaming.first_purchases import stream_first_purchases


def test_repeated_lines_are_counted_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "LINES_A_TASK", 5, raising=False)
    rows = [line(i, 1, i % 20, 3, 1, basket=9) for i in range(40)] + [line(100 + i, 2, i, 3, 1) for i in range(10)]
    nameless = [(r[0], None, *r[2:]) for r in (line(200, 1, 5, 3, 1, basket=9), line(201, 1, 5, 3, 1, basket=9))]
    found = dedupe.repeated_basket_lines(spark.createDataFrame(rows + nameless, SCHEMAS["transaction_data"]))
    assert {(r["ROW_ID"], r["copies"], r["is_last"]) for r in found.collect()} == {
        *((i, 2, i >= 20) for i in range(40)), (200, 2, False), (201, 2, True)}
    assert found.rdd.getNumPartitions() == 52 // 5 + 1


def test_a_large_campaign_is_made_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(campaigns, "ROWS_A_TASK", 10, raising=False)
    product = spark.createDataFrame([(i, "YOGURT") for i in range(6)], "PRODUCT_ID long, COMMODITY_DESC string")
    coupon = spark.createDataFrame([(1, i, 7) for i in range(6)] * 2, "COUPON_UPC long, PRODUCT_ID long, CAMPAIGN long")
    targeted = spark.createDataFrame([(h, 7) for h in range(20)] * 2, "household_key long, CAMPAIGN long")
    calendar = spark.createDataFrame([(7, "TypeA", 1, 9)], "CAMPAIGN long, DESCRIPTION string, START_DAY int, END_DAY int")
    found = campaigns.campaign_eligibility(product, coupon, calendar, targeted, "YOGURT").withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r["household_key"], r["PRODUCT_ID"]) for r in found) == [(h, p) for h in range(20) for p in range(6)]
    assert {r["DESCRIPTION"] for r in found} == {"TypeA"} and len({r["task"] for r in found}) > 3


def test_stream_state_is_kept_on_disk(spark, tmp_path):
    spark.createDataFrame([line(1, 1, 10, 20, 3)], SCHEMAS["transaction_data"]).write.parquet(str(tmp_path / "in"))
    stream_first_purchases(spark, str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "checkpoint"))
    assert "RocksDB" in open(glob(str(tmp_path / "checkpoint/offsets/0"))[0]).read()
    assert "spark.sql.streaming.stateStore.providerClass" not in spark.conf.getAll
