"""The wide category table, the model tables and the exploration table.

The wide table adds named 0/1 indicator columns to the category facts.  Its
vocabulary is fitted on all category rows before any week cut, from the
facts written to storage (so the fitting pass and the encoding pass read
the same stored rows instead of recomputing the joins), and is kept next to
the table so new rows can be encoded the same way.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialcart.functions.bands import DEMOGRAPHIC_FAMILIES, ordinal_columns
from trialcart.functions.prices import price_columns
from trialcart.operators.encode import collect_vocabulary, indicator_names, one_hot, vocabulary
from trialcart.operators.labels import first_purchase_lines
from trialcart.operators.lines import DEFAULT_CATEGORIES, category_lines
from trialcart.operators.promotions import category_promotions, with_promotion
from trialcart.operators.redemptions import redeemed_products, with_redemption
from trialcart.plans import category
from trialcart.session import run_dir
from trialcart.sources.tables import RetailTables, write_table

MARKETING_SOURCES = {"display": "display", "mailer": "mailer", "campaign": "CAMPAIGN", "description": "DESCRIPTION"}
NOMINAL_FAMILIES = ("marital_status", "homeowner", "hhcomp", "kid_category")
BAND_FAMILIES = ("age", "income", "hhsize")
# Indicators left out of every model as irrelevant (rare levels).
EXCLUDED_INDICATORS = ("display_1", "display_5", "display_A", "campaign_6", "campaign_30", "description_TypeC")
MODEL_PRICE_COLUMNS = ("shelf_price", "pct_disc", "pct_retail_disc", "pct_coupon_disc")


def enriched_facts(t: RetailTables, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Category rows with line, product, label, price, promotion, campaign and demographic columns."""
    rows = category.enriched_rows(t, categories)
    demo = t.demographics.select("household_key", *DEMOGRAPHIC_FAMILIES.values())
    return rows.join(demo, "household_key", "left")


def fit_vocabulary(facts: DataFrame, demographics: DataFrame) -> dict[str, list[str]]:
    """Indicator levels per family, fitted on the stored facts (before any week cut)."""
    return collect_vocabulary(vocabulary(category.indicator_levels(facts, demographics)))


def encode(facts: DataFrame, vocab: dict[str, list[str]], exclude=()) -> DataFrame:
    """Add indicator columns in vocabulary order: marketing, nominal demographics, then bands."""
    out = facts
    for fam, col in MARKETING_SOURCES.items():
        out = one_hot(out, col, fam, vocab.get(fam, []), exclude)
    for fam in (*NOMINAL_FAMILIES, *BAND_FAMILIES):
        out = one_hot(out, DEMOGRAPHIC_FAMILIES[fam], fam, vocab.get(fam, []), exclude)
    return out


def indicator_columns(vocab: dict[str, list[str]], families, exclude=()) -> list[str]:
    names = [name for f in families for name in indicator_names(f, vocab.get(f, [])).values()]
    return [n for n in names if n not in exclude]


WIDE_BASE = ["ROW_ID", "household_key", "BASKET_ID", "DAY", "PRODUCT_ID", "QUANTITY", "SALES_VALUE", "TRANS_TIME",
             "WEEK_NO", "MANUFACTURER", "DEPARTMENT", "BRAND", "COMMODITY", "SUB_COMMODITY",
             "CURRENT_SIZE_OF_PRODUCT", "first_purchase", "shelf_price", "paid_price", "pct_disc", "pct_retail_disc",
             "pct_coupon_disc"]


def build_category_table(t: RetailTables, out_dir: str, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Write `<out_dir>/category_table` (and its vocabulary) and return the table read back.

    Steps: facts -> stored facts -> vocabulary (one small distinct job) ->
    projection of indicator columns -> stored wide table.  Encoding is the
    last step, so the wide projection (beyond the codegen field limit) never
    sits under a join.
    """
    spark = t.spark
    facts = write_table(enriched_facts(t, categories), run_dir(spark, "category-facts"))
    vocab = fit_vocabulary(facts, t.demographics)
    write_table(spark.createDataFrame([(f, lv, i) for f, lvs in vocab.items() for i, lv in enumerate(lvs)],
                                      "family string, level string, position int"), f"{out_dir}/category_vocabulary")
    renamed = facts.withColumnsRenamed({"COMMODITY_DESC": "COMMODITY", "SUB_COMMODITY_DESC": "SUB_COMMODITY",
                                        "CURR_SIZE_OF_PRODUCT": "CURRENT_SIZE_OF_PRODUCT"})
    wide = encode(renamed, vocab)
    marketing = indicator_columns(vocab, MARKETING_SOURCES)
    nominal = indicator_columns(vocab, NOMINAL_FAMILIES)
    bands = indicator_columns(vocab, BAND_FAMILIES)
    cols = [*WIDE_BASE, *marketing, *nominal, "age_ordinal", "income_ordinal", "hhsize_ordinal", *bands]
    return write_table(wide.select(*cols), f"{out_dir}/category_table")


def read_vocabulary(spark, out_dir: str) -> dict[str, list[str]]:
    return collect_vocabulary(spark.read.parquet(f"{out_dir}/category_vocabulary"))


def model_columns(vocab: dict[str, list[str]], encoding: str = "indicator", exclude=EXCLUDED_INDICATORS) -> list[str]:
    """Feature columns of a model table: price shares, marketing and nominal indicators and one
    band encoding (indicators or ordinals)."""
    feats = [*MODEL_PRICE_COLUMNS, *indicator_columns(vocab, MARKETING_SOURCES, exclude),
             *indicator_columns(vocab, NOMINAL_FAMILIES, exclude)]
    if encoding == "indicator":
        feats += indicator_columns(vocab, BAND_FAMILIES, exclude)
    else:
        feats += ["age_ordinal", "income_ordinal", "hhsize_ordinal"]
    return feats


def prepare_model_tables(t: RetailTables, out_dir: str, categories=DEFAULT_CATEGORIES, through_week: int = 30,
                         exclude=EXCLUDED_INDICATORS) -> DataFrame:
    """Cut WEEK_NO <= through_week, keep rows with a known age band, write the indicator and
    ordinal model tables (ROW_ID, label, features) and return the indicator one read back."""
    table = build_category_table(t, out_dir, categories)
    vocab = read_vocabulary(t.spark, out_dir)
    kept = table.filter((F.col("WEEK_NO") > through_week) & F.col("age_ordinal").isNotNull())
    label = F.col("first_purchase").cast("int").alias("label")
    ordinal = kept.select("ROW_ID", label, *model_columns(vocab, "ordinal", exclude))
    write_table(ordinal, f"{out_dir}/model_table_ordinal")
    indicator = kept.select("ROW_ID", label, *model_columns(vocab, "indicator", exclude))
    return write_table(indicator, f"{out_dir}/model_table_indicator")


def trial_context_table(t: RetailTables, categories=("SOFT DRINKS",), from_week: int = 13,
                        keep_from_week: int = 30) -> DataFrame:
    """Exploration table: each pair's first line counted from `from_week`, kept from
    `keep_from_week`, with promotion codes and their indicators (no level dropped), household
    demographics, shelf price with loyalty and match shares (no price filter) and same-day coupon
    redemptions (one row per matching redemption)."""
    lines = category_lines(t.transactions, t.product, categories)
    firsts = first_purchase_lines(lines, from_week, keep_from_week)
    full = lines.join(firsts.select("ROW_ID"), "ROW_ID", "left_semi")
    prices = price_columns(with_match_share=True)
    full = full.select(*firsts.columns, "STORE_ID", "RETAIL_DISC", "COUPON_DISC", "COUPON_MATCH_DISC",
                       prices["shelf_price"].alias("shelf_price"), prices["pct_retail_disc"].alias("pct_retail_disc"),
                       prices["pct_coupon_match_disc"].alias("pct_coupon_match_disc"))
    promoted = with_promotion(full, category_promotions(t.causal, t.product, categories))
    levels = collect_vocabulary(vocabulary(category.long_levels_of(promoted, {"display": "display", "mailer": "mailer"})))
    for fam in ("display", "mailer"):
        promoted = one_hot(promoted, fam, fam, levels.get(fam, []))
    with_demo = promoted.join(t.demographics, "household_key", "left").withColumns(ordinal_columns())
    return with_redemption(with_demo, redeemed_products(t.redemptions, t.coupon))


def feature_vectors(model_table: DataFrame, label: str = "label") -> DataFrame:
    """ROW_ID, one dense feature vector and a double label per model row."""
    feats = [c for c in model_table.columns if c not in ("ROW_ID", label)]
    assembler = VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="keep")
    return assembler.transform(model_table).select("ROW_ID", "features", F.col(label).cast("double").alias("label"))
