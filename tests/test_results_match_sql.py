"""Compare each job's output with its reference SQL query."""

import pytest

from lotmill.plans import (
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    forecasting,
    forecasting_sql,
    ingestion,
    ingestion_sql,
    maintenance,
    maintenance_sql,
    modeling,
    modeling_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
)
from lotmill.streaming import (
    listings,
    listings_sql,
    requests,
    requests_sql,
    updates,
    updates_sql,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    ingestion.ingest_listing_files: ingestion_sql.INGESTED_LISTINGS,
    ingestion.ingest_new_files: ingestion_sql.FILE_LEDGER,
    ingestion.audit_file_headers: ingestion_sql.HEADER_AUDIT,
    ingestion.profile_raw_listings: ingestion_sql.RAW_PROFILE,
    ingestion.export_and_reload_listings: ingestion_sql.RELOADED_LISTINGS,
    cleaning.clean_listings: cleaning_sql.CLEANED_LISTINGS,
    cleaning.cleaning_step_counts: cleaning_sql.STEP_COUNTS,
    cleaning.cleaning_statistics: cleaning_sql.CLEANING_STATISTICS,
    cleaning.drop_repeated_listings: cleaning_sql.DISTINCT_LISTINGS,
    cleaning.split_listing_names: cleaning_sql.BRANDS_AND_MODELS,
    cleaning.impute_missing_values: cleaning_sql.IMPUTED_LISTINGS,
    cleaning.quarantine_invalid_listings: cleaning_sql.QUARANTINED_LISTINGS,
    cleaning.cap_price_outliers: cleaning_sql.CAPPED_PRICES,
    cleaning.standardize_categories: cleaning_sql.STANDARD_CATEGORIES,
    cleaning.repair_listing_dates: cleaning_sql.PARSED_DATES,
    quality.validate_listings: quality_sql.QUALITY_CHECKS,
    quality.check_table_constraints: quality_sql.CONSTRAINT_VIOLATIONS,
    quality.flag_rule_violations: quality_sql.FAILED_RULES,
    quality.find_duplicate_listing_ids: quality_sql.DUPLICATE_IDS,
    quality.invalid_category_report: quality_sql.INVALID_CATEGORIES,
    features.engineer_features: features_sql.LISTING_FEATURES,
    features.category_code_dictionary: features_sql.CODE_DICTIONARY,
    features.holdout_price_averages: features_sql.HOLDOUT_AVERAGES,
    features.feature_price_correlations: features_sql.CORRELATIONS,
    forecasting.prepare_forecast_tables: forecasting_sql.MONTHLY_SERIES,
    forecasting.brand_monthly_series: forecasting_sql.BRAND_MONTHLY_SERIES,
    forecasting.monthly_series_from_raw: forecasting_sql.MONTHLY_SERIES_FROM_RAW,
    forecasting.brand_month_demand_panel: forecasting_sql.DEMAND_PANEL,
    forecasting.backtest_price_forecast: forecasting_sql.PRICE_BACKTEST,
    reports.summarize_stored_listings: reports_sql.DATA_SUMMARY,
    reports.top_brands: reports_sql.TOP_BRANDS,
    reports.top_brands_from_raw: reports_sql.TOP_BRANDS_FROM_RAW,
    reports.most_expensive_models: reports_sql.MOST_EXPENSIVE_MODELS,
    reports.price_by_fuel: reports_sql.PRICE_BY_FUEL,
    reports.price_by_production_year: reports_sql.PRICE_BY_PRODUCTION_YEAR,
    reports.price_by_transmission: reports_sql.PRICE_BY_TRANSMISSION,
    reports.price_by_owner: reports_sql.PRICE_BY_OWNER,
    reports.price_by_mileage_bucket: reports_sql.PRICE_BY_MILEAGE_BUCKET,
    reports.price_segment_profile: reports_sql.PRICE_SEGMENT_PROFILE,
    reports.monthly_listing_trend: reports_sql.MONTHLY_TREND,
    reports.brand_trend_over_time: reports_sql.BRAND_TREND,
    reports.price_histograms: reports_sql.PRICE_HISTOGRAMS,
    reports.price_box_stats_by_fuel: reports_sql.BOX_STATISTICS_BY_FUEL,
    reports.find_underpriced_listings: reports_sql.UNDERPRICED_LISTINGS,
    modeling.evaluate_saved_model: modeling_sql.SAVED_MODEL_ERRORS,
    scoring.score_price_requests: scoring_sql.PRICE_PREDICTIONS,
    scoring.score_with_market_averages: scoring_sql.MARKET_PRICES,
    scoring.build_request_features: scoring_sql.REQUEST_FEATURES,
    scoring.request_problem_report: scoring_sql.REQUEST_ERROR_COUNTS,
    maintenance.append_cleaned_batch: maintenance_sql.APPENDED_LISTINGS,
    maintenance.merge_listing_updates: maintenance_sql.MERGED_LISTINGS,
    maintenance.refresh_brand_monthly_series: maintenance_sql.SERIES_CHANGES,
    listings.stream_ingest_listings: listings_sql.INGESTED_MESSAGES,
    listings.stream_drop_reposts: listings_sql.DEDUPLICATED_LISTINGS,
    listings.stream_clean_listings: listings_sql.CLEANED_MESSAGES,
    listings.stream_brand_monthly_series: listings_sql.LIVE_BRAND_SERIES,
    updates.stream_quality_monitor: updates_sql.DAILY_VIOLATIONS,
    updates.stream_listing_features: updates_sql.UPDATE_FEATURES,
    updates.stream_merge_listing_updates: updates_sql.CURRENT_VERSIONS,
    requests.stream_score_requests: requests_sql.LIVE_PREDICTIONS,
    requests.stream_request_demand: requests_sql.HOURLY_DEMAND,
}

# Columns that cannot be expressed in SQL; each job's own tests cover them.
EXCLUDED_COLUMNS = {
    cleaning.clean_listings: ["listing_date"],
    cleaning.repair_listing_dates: ["listing_date"],
    quality.validate_listings: ["details"],
}
ORDERED_JOBS = {
    reports.top_brands,
    reports.most_expensive_models,
    reports.price_by_fuel,
    reports.price_by_production_year,
    reports.price_by_owner,
    reports.monthly_listing_trend,
    reports.brand_trend_over_time,
}


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def assert_job_matches_sql(spark, job, data_dir):
    result_df = job(spark, data_dir).drop(*EXCLUDED_COLUMNS.get(job, []))
    assert_matches_sql(
        result_df, data_dir, SQL_BY_JOB[job], ordered=job in ORDERED_JOBS
    )


@parametrize_jobs(SQL_BY_JOB)
def test_matches_sql_on_edge_case_rows(spark, odd_dir, job):
    assert_job_matches_sql(spark, job, odd_dir)


@parametrize_jobs(SQL_BY_JOB)
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_job_matches_sql(spark, job, empty_dir)


@parametrize_jobs(
    [
        ingestion.ingest_listing_files,
        features.engineer_features,
        maintenance.merge_listing_updates,
        scoring.score_with_market_averages,
        updates.stream_listing_features,
    ]
)
def test_matches_sql_when_broadcast_limit_is_exceeded(
    spark, odd_dir, tight_limits, job
):
    assert_job_matches_sql(spark, job, odd_dir)
