"""Runnable jobs: each takes a Spark session and the folder holding the retail
Parquet sources (`<name>.parquet`) and returns the job's result DataFrame.

Parameters are the analysis defaults; the functions they call take every
parameter explicitly for other categories and cut-offs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialcart import modelling
from trialcart.functions.prices import price_columns
from trialcart.models.learners import FULL, QUICK, class_weight_table
from trialcart.models.splits import shuffle_splits as draw_shuffle_splits
from trialcart.models.splits import stratified_folds as deal_folds
from trialcart.models import explain, recommend
from trialcart.operators import dedupe
from trialcart.operators.campaigns import with_active_campaign
from trialcart.operators.lines import category_lines as lines_of
from trialcart.operators.lines import valid_price_lines
from trialcart.operators.demographics import demographic_levels, household_ordinals
from trialcart.operators.promotions import category_promotions
from trialcart.plans import buyers, category, exploration, profile, reviews, screening, tables
from trialcart.session import result_dir, run_dir
from trialcart.sources import loading
from trialcart.sources.tables import retail_tables, write_table


def screen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.screen_categories(retail_tables(spark, data_dir), min_lines=40000)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.line_value_counts(retail_tables(spark, data_dir), "COMMODITY_DESC")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.distinct_counts(retail_tables(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.approx_distinct_buyers(retail_tables(spark, data_dir))


def category_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return category.category_lines_table(retail_tables(spark, data_dir))


def first_line_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.line_first_flags(retail_tables(spark, data_dir))


def first_purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return category.labelled_lines(retail_tables(spark, data_dir)).select(
        "ROW_ID", "household_key", "PRODUCT_ID", "DAY", "TRANS_TIME", "first_purchase")


def first_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.category_first_lines(retail_tables(spark, data_dir))


def priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = retail_tables(spark, data_dir)
    cols = price_columns(with_match_share=True)
    return valid_price_lines(lines_of(t.transactions, t.product)).select(
        "ROW_ID", *[c.alias(n) for n, c in cols.items()])


def coupon_match_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.coupon_match_lines(retail_tables(spark, data_dir))


def repeated_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.repeated_basket_lines(retail_tables(spark, data_dir).transactions)


def dedupe_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.dedupe_basket_lines(retail_tables(spark, data_dir).transactions)


def first_values_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.pair_first_values(retail_tables(spark, data_dir))


def purchase_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.category_spans(retail_tables(spark, data_dir))


def new_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.new_pairs(retail_tables(spark, data_dir))


def redeemed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.redemptions_by_product(retail_tables(spark, data_dir))


def redemption_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.redemption_matches(retail_tables(spark, data_dir))


def sorted_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.sorted_first_rows(retail_tables(spark, data_dir), n=1000)


def category_promotions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = retail_tables(spark, data_dir)
    return category_promotions(t.causal, t.product, ["YOGURT"])


def promoted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return category.promoted_rows(retail_tables(spark, data_dir)).select(
        "ROW_ID", "household_key", "BASKET_ID", "PRODUCT_ID", "STORE_ID", "WEEK_NO", "display", "mailer")


def household_ordinals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_ordinals(retail_tables(spark, data_dir).demographics)


def demographic_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographic_levels(retail_tables(spark, data_dir).demographics)


def campaign_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return category.eligibility(retail_tables(spark, data_dir))


def active_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = retail_tables(spark, data_dir)
    rows = category.labelled_rows(t).select("ROW_ID", "household_key", "PRODUCT_ID", "BASKET_ID", "DAY")
    return with_active_campaign(rows, t.product, t.coupon, t.campaign_desc, t.campaign_table, ["YOGURT"])


def category_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return category.write_category_facts(retail_tables(spark, data_dir), result_dir(spark, data_dir) + "/category_facts")


def model_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return category.label_balance(retail_tables(spark, data_dir))


def line_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return category.line_indicators(category.marketing_rows(retail_tables(spark, data_dir)))


def indicator_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return category.indicator_vocabulary(retail_tables(spark, data_dir))


def label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return category.label_crosstab(retail_tables(spark, data_dir), "AGE_DESC")


def label_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return category.label_feature_means(retail_tables(spark, data_dir))


def weekly_sales_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.weekly_sales_review(retail_tables(spark, data_dir))


def purchase_cycle_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.purchase_cycle_review(retail_tables(spark, data_dir))


def cycle_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.cycle_histogram(retail_tables(spark, data_dir))


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_frame(retail_tables(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_info(_frame(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(_frame(spark, data_dir))


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(_frame(spark, data_dir), exact=False)


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_all(_frame(spark, data_dir))


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_overview(_frame(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_columns(_frame(spark, data_dir))


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_correlations(_stored_frame(spark, data_dir))


def profile_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_interactions(_frame(spark, data_dir))


def profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_alerts(_stored_frame(spark, data_dir))


def category_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_report(_stored_frame(spark, data_dir))


def _stored_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile frame written once and read back, for jobs that scan it many times."""
    return write_table(_frame(spark, data_dir), run_dir(spark, "profile-frame"))


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.load_transactions(spark, data_dir, result_dir(spark, data_dir) + "/loaded")[0]


def load_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.load_promotions(spark, data_dir, result_dir(spark, data_dir) + "/loaded")


def load_reference_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.load_reference_tables(spark, data_dir, result_dir(spark, data_dir) + "/loaded")


def build_category_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.build_category_table(retail_tables(spark, data_dir), result_dir(spark, data_dir) + "/yogurt")


def prepare_model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.prepare_model_tables(retail_tables(spark, data_dir), result_dir(spark, data_dir) + "/yogurt")


def trial_context_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.trial_context_table(retail_tables(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.feature_vectors(prepare_model_tables(spark, data_dir))


# ---------------------------------------------------------------- modelling
def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.light_split(spark, data_dir)


def shuffle_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return draw_shuffle_splits(modelling.train_rows_of(modelling.light_split(spark, data_dir)), 5, 0.1, modelling.SEED)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return deal_folds(modelling.train_rows_of(modelling.light_split(spark, data_dir)), 5, modelling.SEED)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_weight_table(modelling.train_rows_of(modelling.light_split(spark, data_dir)))


def majority_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.majority_baseline(modelling.light_split(spark, data_dir))


def stratified_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.stratified_baseline(modelling.light_split(spark, data_dir))


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.train_and_predict(spark, data_dir, "tree", FULL["tree"])


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.train_and_predict(spark, data_dir, "forest_balanced", FULL["forest_balanced"])


def train_boosted_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.train_and_predict(spark, data_dir, "boosted_deep", FULL["boosted_deep"])


def train_boosted_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.train_and_predict(spark, data_dir, "boosted_binned", FULL["boosted_binned"])


def quick_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.train_and_predict(spark, data_dir, "quick_forest_balanced", QUICK["forest_balanced"])


def quick_boosted_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 rounds of the deep booster, at its full depth."""
    return modelling.train_and_predict(spark, data_dir, "quick_boosted_deep", FULL["boosted_deep"].with_params(maxIter=20))


def quick_boosted_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.train_and_predict(spark, data_dir, "quick_boosted_binned", QUICK["boosted_binned"])


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.out_of_fold(spark, data_dir, "label")


def train_stacked_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.stacked_predictions(spark, data_dir)


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.score_rows(spark, data_dir, "tree")


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.gain_importance(spark, data_dir, "tree")


def split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.split_importance(spark, data_dir, "boosted_binned")


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.shapley_values(spark, data_dir)


def shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.shapley_importance(modelling.shapley_values(spark, data_dir))


def shapley_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.shapley_direction(modelling.shapley_values(spark, data_dir), 5)


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.cross_validate(spark, data_dir, "tree")


def grid_search_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.grid_search(spark, data_dir, "tree")


def random_search_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.random_search(spark, data_dir, "tree")


def tune_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.tune_stack(spark, data_dir)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.learning_curve(spark, data_dir, "tree")


def validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.validation_curve(spark, data_dir, "tree")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.compare_models(spark, data_dir)


def promotion_trial_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return category.promotion_trial_rates(retail_tables(spark, data_dir))


def campaign_trial_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return category.campaign_trial_rates(retail_tables(spark, data_dir))


def household_trial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return category.household_trial_counts(retail_tables(spark, data_dir))


def campaign_recruitment(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.campaign_recruitment(retail_tables(spark, data_dir))


def brand_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.brand_penetration(retail_tables(spark, data_dir))


def brand_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.brand_switching(retail_tables(spark, data_dir))


def trial_repeat_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.trial_repeat_curve(retail_tables(spark, data_dir))


def redeemed_first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.redeemed_first_lines(retail_tables(spark, data_dir))


def recommend_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = result_dir(spark, data_dir) + "/recommender"
    recommend.fit_recommender(retail_tables(spark, data_dir).transactions, folder, last_week=91, seed=modelling.SEED)
    return recommend.recommend(spark, folder)


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.audit_sources(retail_tables(spark, data_dir))
