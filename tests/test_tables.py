"""Laws of the tables whose exact contents are not restated in SQL."""

import pytest
from pyspark.sql import functions as F

from trialcart.operators.labels import first_purchase_lines
from trialcart.operators.lines import category_lines
from trialcart.plans import category, profile, tables
from trialcart.sources.tables import retail_tables


@pytest.fixture(scope="module")
def built(spark, smoke_dir, tmp_path_factory):
    t = retail_tables(spark, smoke_dir)
    out = str(tmp_path_factory.mktemp("tables"))
    model = tables.prepare_model_tables(t, out)
    return t, out, spark.read.parquet(f"{out}/category_table"), model


def test_category_table_grain_and_families(built):
    t, _, wide, _ = built
    assert wide.count() == wide.select("household_key", "BASKET_ID", "PRODUCT_ID").distinct().count()
    facts_ids = {r[0] for r in category.category_facts(t).select("ROW_ID").collect()}
    assert {r[0] for r in wide.select("ROW_ID").collect()} == facts_ids
    for family in ("display_", "mailer_", "campaign_", "description_", "age_", "income_", "hhsize_"):
        cols = [c for c in wide.columns if c.startswith(family) and c not in ("age_ordinal", "income_ordinal",
                                                                                "hhsize_ordinal")]
        if cols:
            top = wide.select(sum((F.col(c) for c in cols), F.lit(0)).alias("s")).agg(F.max("s")).first()[0]
            assert top <= 1, family


def test_model_table_rows_and_exclusions(built):
    t, _, _, model = built
    assert model.count() == category.known_band_rows(t).count()
    assert {r[0] for r in model.select("label").distinct().collect()} <= {0, 1}
    assert not set(tables.EXCLUDED_INDICATORS) & set(model.columns)
    vectors = tables.feature_vectors(model)
    assert vectors.count() == model.count()
    assert vectors.first()["features"].size == len(model.columns) - 2


def test_trial_context_keeps_first_lines(spark, smoke_dir):
    t = retail_tables(spark, smoke_dir)
    ctx = tables.trial_context_table(t)
    firsts = first_purchase_lines(category_lines(t.transactions, t.product, ["SOFT DRINKS"]))
    assert {r[0] for r in ctx.select("ROW_ID").distinct().collect()} == {r[0] for r in firsts.select("ROW_ID").collect()}
    assert ctx.count() >= firsts.count()


def test_profile_report_sections(spark, smoke_dir):
    frame = profile.profile_frame(retail_tables(spark, smoke_dir)).cache()
    sections = {r[0] for r in profile.profile_report(frame).select("section").distinct().collect()}
    assert {"overview", "describe", "columns", "text", "correlations", "interactions"} <= sections


def test_approximate_quartiles_stay_within_rank_bound(spark, smoke_dir):
    frame = profile.profile_frame(retail_tables(spark, smoke_dir)).cache()
    approx = {r["column"]: r for r in profile.describe_numeric(frame, exact=False).collect()}
    for col in ("SALES_VALUE", "shelf_price", "DAY"):
        values = sorted(r[0] for r in frame.select(F.col(col).cast("double")).dropna().collect())
        n = len(values)
        for key, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            q = approx[col][key]
            ranks = [i for i, v in enumerate(values) if v == q]
            assert ranks, (col, key)
            target = p * (n - 1)
            assert min(abs(i - target) for i in ranks) <= 0.01 * n, (col, key)
