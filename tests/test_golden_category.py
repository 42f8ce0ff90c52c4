"""A hand-worked case for the category table: labels, prices, promotions and campaigns."""

import pytest
from pyspark.sql import functions as F

from conftest import write_tables
from trialcart.plans import category, reviews
from trialcart.sources.schemas import SCHEMAS
from trialcart.sources.tables import retail_tables

# Made-up basket lines for the hand-worked case.
LINES = [
    # ROW_ID, household, basket, DAY, product, qty, sales, store, retail, time, week, coupon, match
    (1, 1, 100, 10, 10, 2, 3.00, 1, -1.00, 900, 2, 0.0, 0.0),
    (2, 1, 101, 10, 10, 1, 2.00, 2, 0.0, 900, 2, 0.0, 0.0),
    (3, 1, 102, 20, 10, 1, 1.50, 1, -0.25, 1200, 3, -0.50, -0.25),
    (4, 1, 103, 21, 10, 1, 2.00, 2, 0.0, 800, 3, 0.0, 0.0),
    (5, 1, 104, 70, 10, 1, 2.00, 1, 0.0, 800, 10, 0.0, 0.0),
    (6, 2, 200, 5, 10, 0, 0.0, 1, 0.0, 1000, 1, 0.0, 0.0),
    (7, 2, 201, 15, 10, 1, 2.00, 2, 0.0, 1000, 3, 0.0, 0.0),
    (8, 2, 201, 15, 10, 3, 6.00, 2, 0.0, 1000, 3, 0.0, 0.0),
    (9, 1, 105, 30, 11, 1, 1.00, 1, 0.0, 700, 5, 0.0, 0.0),
    (10, 1, 106, 31, 99, 1, 1.00, 1, 0.0, 700, 5, 0.0, 0.0),
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    tables = {
        "transaction_data": spark.createDataFrame(LINES, SCHEMAS["transaction_data"]),
        "product": spark.createDataFrame([(10, 1, "GROCERY", "National", "YOGURT", "CUPS", "6 OZ"),
                                          (11, 2, "GROCERY", "Private", "YOGURT", "TUBS", None)], SCHEMAS["product"]),
        "causal_data": spark.createDataFrame([(1, 10, 1, 2, "1", "A"), (2, 10, 1, 2, "5", "D"), (3, 10, 1, 3, "0", "0")],
                                             SCHEMAS["causal_data"]),
        "hh_demographic": spark.createDataFrame([(1, "25-34", "A", "50-74K", "Homeowner", "Single", "5+", "1")],
                                                SCHEMAS["hh_demographic"]),
        "campaign_desc": spark.createDataFrame([(6, "TypeA", 10, 20), (8, "TypeC", 15, 40)], SCHEMAS["campaign_desc"]),
        "campaign_table": spark.createDataFrame([(1, 6, "TypeA"), (1, 8, "TypeC")], SCHEMAS["campaign_table"]),
        "coupon": spark.createDataFrame([(5001, 10, 6), (5002, 10, 8)], SCHEMAS["coupon"]),
        "coupon_redempt": spark.createDataFrame([(1, 20, 5001, 6)], SCHEMAS["coupon_redempt"]),
    }
    return retail_tables(spark, write_tables(spark, folder, tables))


EXPECTED = {
    # ROW_ID: first_purchase, shelf, paid, pct_disc, retail share, coupon share, display, campaign
    1: (True, 2.0, 1.5, 0.25, 0.25, 0.0, "5", 6),
    2: (True, 2.0, 2.0, 0.0, 0.0, 0.0, None, 6),
    3: (False, 2.0, 1.0, 0.5, 0.125, 0.375, "0", 6),
    4: (False, 2.0, 2.0, 0.0, 0.0, 0.0, None, 8),
    5: (False, 2.0, 2.0, 0.0, 0.0, 0.0, None, None),
    8: (False, 2.0, 2.0, 0.0, 0.0, 0.0, None, None),
    9: (False, 1.0, 1.0, 0.0, 0.0, 0.0, None, None),
}


def test_category_facts(golden):
    facts = category.category_facts(golden).collect()
    got = {r["ROW_ID"]: (r["first_purchase"], r["shelf_price"], r["paid_price"], r["pct_disc"], r["pct_retail_disc"],
                         r["pct_coupon_disc"], r["display"], r["CAMPAIGN"]) for r in facts}
    assert got == EXPECTED
    bands = {r["ROW_ID"]: (r["age_ordinal"], r["income_ordinal"], r["hhsize_ordinal"]) for r in facts}
    assert bands[1] == (2, 62.0, 5) and bands[8] == (None, None, None)


def test_discount_shares_add_up(golden):
    for r in category.category_facts(golden).collect():
        assert r["pct_disc"] == pytest.approx(r["pct_retail_disc"] + r["pct_coupon_disc"])


def test_active_campaign_count(golden):
    rows = category.marketing_rows(golden).select("ROW_ID", "active_count").collect()
    assert {r["ROW_ID"]: r["active_count"] for r in rows} == {1: 1, 2: 1, 3: 2, 4: 1, 5: 0, 8: 0, 9: 0}


def test_weekly_sales_and_cycle(golden):
    weekly = {r["WEEK_NO"]: r["sales"] for r in reviews.weekly_sales_review(golden, window=3).collect()}
    assert weekly == pytest.approx({2: 5.0, 3: 9.5, 5: 1.0, 10: 2.0})
    review = reviews.purchase_cycle_review(golden, after_week=0).first()
    assert (review["pairs"], review["repeat_pairs"]) == (3, 1)
    assert review["mean_cycle_weeks"] == pytest.approx(1.6)


def test_model_rows_need_a_known_band(golden):
    kept = category.known_band_rows(golden, through_week=0).select("ROW_ID").collect()
    assert sorted(r["ROW_ID"] for r in kept) == [1, 2, 3, 4, 5, 9]


def test_grain_is_unique(golden):
    facts = category.category_facts(golden)
    assert facts.count() == facts.select("household_key", "BASKET_ID", "PRODUCT_ID").distinct().count()


def test_results_survive_repartitioning(golden, spark):
    a = sorted(category.category_facts(golden).collect())
    golden.transactions  # loaded
    golden._cache["transaction_data"] = golden.transactions.repartition(7, F.col("DAY"))
    b = sorted(category.category_facts(golden).collect())
    assert a == b
