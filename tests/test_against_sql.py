"""Every job that SQL can state is compared with its SQL restatement run by DuckDB,
on the smallest scale and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from conftest import duck, rows_of, sql_rows
from trialcart import jobs, modelling
from trialcart.plans import buyers, category, exploration, profile, reviews, screening
from trialcart.sources import loading
from trialcart.sources.tables import retail_tables

PAIRS = {
    "screen_categories": (jobs.screen_categories, screening.SCREEN_CATEGORIES_SQL),
    "category_trial_rates": (lambda spark, d: screening.category_trial_rates(retail_tables(spark, d)),
                             screening.CATEGORY_TRIAL_RATES_SQL),
    "value_counts": (jobs.value_counts, screening.VALUE_COUNTS_SQL),
    "distinct_counts": (jobs.distinct_counts, screening.DISTINCT_COUNTS_SQL),
    "category_lines": (jobs.category_lines, category.CATEGORY_LINES_SQL),
    "first_line_flags": (jobs.first_line_flags, exploration.FIRST_LINE_FLAGS_SQL),
    "first_purchase_labels": (jobs.first_purchase_labels, category.FIRST_PURCHASE_LABELS_SQL),
    "first_purchase_lines": (jobs.first_purchase_lines, exploration.FIRST_PURCHASE_LINES_SQL),
    "priced_lines": (jobs.priced_lines, category.PRICED_LINES_SQL),
    "coupon_match_lines": (jobs.coupon_match_lines, exploration.COUPON_MATCH_LINES_SQL),
    "repeated_basket_lines": (jobs.repeated_basket_lines, exploration.REPEATED_BASKET_LINES_SQL),
    "dedupe_basket_lines": (jobs.dedupe_basket_lines, exploration.DEDUPE_BASKET_LINES_SQL),
    "first_values_per_pair": (jobs.first_values_per_pair, exploration.FIRST_VALUES_PER_PAIR_SQL),
    "purchase_spans": (jobs.purchase_spans, exploration.PURCHASE_SPANS_SQL),
    "new_pairs": (jobs.new_pairs, exploration.NEW_PAIRS_SQL),
    "redeemed_products": (jobs.redeemed_products, exploration.REDEEMED_PRODUCTS_SQL),
    "redemption_matches": (jobs.redemption_matches, exploration.REDEMPTION_MATCHES_SQL),
    "sorted_first_rows": (jobs.sorted_first_rows, exploration.SORTED_FIRST_ROWS_SQL),
    "category_promotions": (jobs.category_promotions_job, category.CATEGORY_PROMOTIONS_SQL),
    "promoted_lines": (jobs.promoted_lines, category.PROMOTED_LINES_SQL),
    "household_ordinals": (jobs.household_ordinals_job, category.HOUSEHOLD_ORDINALS_SQL),
    "demographic_indicators": (jobs.demographic_indicators, category.DEMOGRAPHIC_INDICATORS_SQL),
    "campaign_eligibility": (jobs.campaign_eligibility, category.CAMPAIGN_ELIGIBILITY_SQL),
    "active_campaigns": (jobs.active_campaigns, category.ACTIVE_CAMPAIGNS_SQL),
    "category_facts": (jobs.category_facts, category.CATEGORY_FACTS_SQL),
    "model_label_balance": (jobs.model_label_balance, category.MODEL_LABEL_BALANCE_SQL),
    "line_indicators": (jobs.line_indicators, category.LINE_INDICATORS_SQL),
    "indicator_vocabulary": (jobs.indicator_vocabulary, category.INDICATOR_VOCABULARY_SQL),
    "label_crosstab": (jobs.label_crosstab, category.LABEL_CROSSTAB_SQL),
    "label_feature_means": (jobs.label_feature_means, category.LABEL_FEATURE_MEANS_SQL),
    "weekly_sales_review": (jobs.weekly_sales_review, reviews.WEEKLY_SALES_REVIEW_SQL),
    "purchase_cycle_review": (jobs.purchase_cycle_review, reviews.PURCHASE_CYCLE_REVIEW_SQL),
    "cycle_histogram": (jobs.cycle_histogram, reviews.CYCLE_HISTOGRAM_SQL),
    "column_info": (jobs.column_info, profile.COLUMN_INFO_SQL),
    "describe_numeric": (jobs.describe_numeric, profile.DESCRIBE_NUMERIC_SQL),
    "describe_all": (jobs.describe_all, profile.DESCRIBE_ALL_SQL),
    "profile_overview": (jobs.profile_overview, profile.PROFILE_OVERVIEW_SQL),
    "profile_columns": (jobs.profile_columns, profile.PROFILE_COLUMNS_SQL),
    "profile_correlations": (jobs.profile_correlations, profile.PROFILE_CORRELATIONS_SQL),
    "profile_interactions": (jobs.profile_interactions, profile.PROFILE_INTERACTIONS_SQL),
    "load_transactions": (jobs.load_transactions, loading.LOAD_TRANSACTIONS_SQL),
    "load_promotions": (jobs.load_promotions, loading.LOAD_PROMOTIONS_SQL),
    "load_reference_tables": (jobs.load_reference_tables, loading.LOAD_REFERENCE_TABLES_SQL),
    "promotion_trial_rates": (jobs.promotion_trial_rates, category.PROMOTION_TRIAL_RATES_SQL),
    "campaign_trial_rates": (jobs.campaign_trial_rates, category.CAMPAIGN_TRIAL_RATES_SQL),
    "household_trial_counts": (jobs.household_trial_counts, category.HOUSEHOLD_TRIAL_COUNTS_SQL),
    "stratified_split": (jobs.stratified_split, modelling.STRATIFIED_SPLIT_SQL),
    "shuffle_splits": (jobs.shuffle_splits, modelling.SHUFFLE_SPLITS_SQL),
    "stratified_folds": (jobs.stratified_folds, modelling.STRATIFIED_FOLDS_SQL),
    "class_weights": (jobs.class_weights, modelling.CLASS_WEIGHTS_SQL),
    "majority_baseline_scores": (jobs.majority_baseline_scores, modelling.MAJORITY_BASELINE_SCORES_SQL),
    "campaign_recruitment": (jobs.campaign_recruitment, buyers.CAMPAIGN_RECRUITMENT_SQL),
    "brand_penetration": (jobs.brand_penetration, buyers.BRAND_PENETRATION_SQL),
    "brand_switching": (jobs.brand_switching, buyers.BRAND_SWITCHING_SQL),
    "trial_repeat_curve": (jobs.trial_repeat_curve, buyers.TRIAL_REPEAT_CURVE_SQL),
    "redeemed_first_lines": (jobs.redeemed_first_lines, buyers.REDEEMED_FIRST_LINES_SQL),
    "audit_sources": (jobs.audit_sources, buyers.AUDIT_SOURCES_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("folder", ["smoke_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = PAIRS[name]
    df = job(spark, data_dir)
    con = duck(data_dir)
    expected = con.sql(sql)
    assert df.columns == expected.columns
    assert rows_of(df) == sql_rows(con, sql)
