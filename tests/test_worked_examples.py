"""Compare job output on small tables with hand-calculated results."""

import math
from datetime import date

import pytest

from lotmill.plans import (
    features,
    forecasting,
    ingestion,
    modeling,
    quality,
    reports,
    scoring,
)
from lotmill.streaming import listings, updates
from tests.support import (
    add_parquet_file,
    at,
    listing,
    message,
    raw,
    request,
    rows,
    update,
)


def write_stored_listings(data_dir, *row_overrides):
    return add_parquet_file(
        data_dir,
        "stored_listings",
        [
            listing(listing_id, **overrides)
            for listing_id, overrides in enumerate(row_overrides, 1)
        ],
    )


def make_price_overrides(prices, **overrides):
    return [{"selling_price": float(price), **overrides} for price in prices]


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def whole(df):
    return rows(df, *df.columns)


def test_prices_by_category_round_half_up_and_break_ties_by_name(spark, tmp_path):
    category_overrides = {
        "fuel": "CNG",
        "owner": "Third Owner",
        "transmission": "manual",
    }
    data_dir = write_stored_listings(
        tmp_path,
        {"selling_price": 100.0, "km_driven": 24_999.0},
        {"selling_price": 101.0, "km_driven": 25_000.0},
        {"selling_price": 99.5, "km_driven": -1.0, "year": 2025, **category_overrides},
        {
            "selling_price": 102.5,
            "km_driven": 74_999.0,
            "year": 2025,
            **category_overrides,
        },
    )
    assert collect_tuples(reports.price_by_fuel(spark, data_dir)) == [
        ("CNG", 2, 101, 100, 103),
        ("Petrol", 2, 101, 100, 101),
    ]
    assert collect_tuples(reports.price_by_production_year(spark, data_dir)) == [
        (2025, 2, 101, 37_499),
        (2018, 2, 101, 25_000),
    ]
    assert collect_tuples(reports.price_by_owner(spark, data_dir)) == [
        ("First Owner", 2, 101),
        ("Third Owner", 2, 101),
    ]
    assert whole(reports.price_by_transmission(spark, data_dir)) == [
        ("Manual", 2, 101, 25_000),
        ("manual", 2, 101, 37_499),
    ]
    buckets_df = reports.price_by_mileage_bucket(spark, data_dir)
    assert whole(buckets_df) == [
        (None, 1, 100, 0),
        ("Low", 1, 100, 6),
        ("Medium", 2, 102, 3),
    ]


def test_most_expensive_models_require_five_listings_and_tie_after_rounding(
    spark, tmp_path
):
    tied_listings = [
        car
        for n, model in enumerate("ABCDEFGHIJK")
        for car in make_price_overrides([100 + n / 25] * 5, model=model)
    ]
    top_models_df = reports.most_expensive_models(
        spark,
        write_stored_listings(
            tmp_path, *tied_listings, *make_price_overrides([900] * 4, model="Rare")
        ),
    )
    assert collect_tuples(top_models_df) == [
        (rank, f"Velmora {model}", 5, 100) for rank, model in enumerate("ABCDEFGHIJ", 1)
    ]


def test_trends_round_twice_and_skip_empty_months(spark, tmp_path):
    may_listings = make_price_overrides(
        [10, 21], listing_date=date(2023, 5, 31), brand="VELMORA"
    )
    data_dir = write_stored_listings(
        tmp_path,
        *make_price_overrides([100.496]),
        *may_listings,
        *make_price_overrides([7], listing_date=None),
    )
    assert collect_tuples(reports.monthly_listing_trend(spark, data_dir)) == [
        ("2023-03", 1, 100.5, 101),
        ("2023-05", 2, 15.5, 16),
    ]
    assert collect_tuples(reports.brand_trend_over_time(spark, data_dir)) == [
        ("Velmora", "2023-03", 1, 101)
    ]
    assert whole(listings.stream_brand_monthly_series(spark, data_dir)) == [
        ("VELMORA", "2023-05", 2, 15.5, 10, 21, 7.78, 40_000),
        ("Velmora", "2023-03", 1, 100.5, 100.5, 100.5, None, 40_000),
    ]


def test_box_plot_whiskers_use_inclusive_bounds_and_clamp_to_quartiles(spark, tmp_path):
    data_dir = write_stored_listings(
        tmp_path,
        *make_price_overrides([3, 4, 10, 11, 12, 13, 14, 21, 21]),
        *make_price_overrides([10, 10, 10, 110], fuel="CNG"),
    )
    assert whole(reports.price_box_stats_by_fuel(spark, data_dir)) == [
        ("CNG", 4, 10, 10, 35, 10, 35, 0, 1),
        ("Petrol", 9, 10, 12, 14, 4, 14, 1, 2),
    ]


def test_underpriced_listings_require_five_comparable_prices(spark, tmp_path):
    data_dir = write_stored_listings(
        tmp_path,
        *make_price_overrides([50, 50, 100, 120, 130]),
        *make_price_overrides([1, 90, 90, 90, 0], year=2019),
    )
    assert whole(reports.find_underpriced_listings(spark, data_dir)) == [
        ("Velmora", n, n, 50, 100, 0.5, 5) for n in (1, 2)
    ]


def test_reports_from_raw_deduplicate_impute_and_cap_outliers(spark, tmp_path):
    # The null price is imputed as 250, the median of 100, 200, 300 and 9000. After filtering, Q1 = 175 and Q3 = 2437.5.
    raw_records = [
        raw(1, selling_price=100.0),
        raw(2, selling_price=100.0),
        raw(3, selling_price=200.0, name=None),
        raw(4, selling_price=None, name=" korvane x"),
        raw(5, selling_price=9000.0, name="KORVANE", listing_date="soon"),
        raw(6, selling_price=300.0, year=1989),
    ]
    data_dir = add_parquet_file(tmp_path, "raw_listings", raw_records)
    assert whole(reports.top_brands_from_raw(spark, data_dir)) == [
        (1, "Korvane", 3, 2094),
        (2, "Velmora", 1, 100),
    ]
    assert whole(forecasting.monthly_series_from_raw(spark, data_dir)) == [
        ("2023-03", 183.33, 3, 40_000, 6, 200, 100, 250, 76.38)
    ]


def test_demand_panel_and_backtest_use_calendar_months(spark, tmp_path):
    price_by_month = {1: 110, 2: 120, 3: 130, 5: 150, 6: 160, 7: 170, 9: 500}
    data_dir = write_stored_listings(
        tmp_path,
        *(
            make_price_overrides([price], listing_date=date(2023, month, 1))[0]
            for month, price in price_by_month.items()
        ),
    )
    panel = whole(forecasting.brand_month_demand_panel(spark, data_dir))
    assert len(panel) == 9 and panel[2:5] == [
        ("Velmora", "2023-03", 1, 130, 130, 1, None, None),
        ("Velmora", "2023-04", 0, None, 130, 1, None, 1),
        ("Velmora", "2023-05", 1, 150, 150, 0, None, pytest.approx(2 / 3)),
    ]
    assert whole(forecasting.backtest_price_forecast(spark, data_dir)) == [
        ("Velmora", "2023-09", 6, 500, pytest.approx(190), 170)
    ]


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    """Return a data directory with three listings, four requests and a model predicting the brand's average price plus 10."""
    data_dir = tmp_path_factory.mktemp("market")
    cars = [
        {"selling_price": 100.0, "year": 2016, "fuel": "Diesel"},
        {"selling_price": 200.0, "year": 2018},
        {"selling_price": 300.0, "year": 2017, "brand": "Korvane"},
    ]
    price_requests = [
        request(1, brand=" VELMORA"),
        request(2, brand=None, fuel="petrol"),
    ]
    price_requests += [request(3, year=None), request(4, year=2031)]
    terms = [
        {"term": "intercept", "weight": 10.0},
        {"term": "brand_average_price", "weight": 1.0},
    ]
    return add_parquet_file(
        add_parquet_file(
            write_stored_listings(data_dir, *cars), "price_requests", price_requests
        ),
        "saved_model_terms",
        terms,
    )


def test_category_codes_for_training_and_scoring(spark, market):
    assert whole(
        features.category_code_dictionary(spark, market)
        .filter("column_name = 'fuel'")
        .drop("column_name")
    ) == [
        ("Diesel", 0, 1, False, 1, 0),
        ("Petrol", 1, 4, False, 2, 3),
        ("petrol", None, 0, False, 0, 1),
    ]


def test_correlations(spark, market):
    correlations = {
        (a, b): value
        for a, b, value, _ in whole(features.feature_price_correlations(spark, market))
    }
    assert (
        correlations["selling_price", "year"],
        correlations["car_age", "year"],
    ) == pytest.approx((0.5, -1))
    assert len(correlations) == 66 and correlations["km_driven", "year"] is None


def test_saved_model_error_metrics(spark, market):
    # The model predicts 160, 160 and 310, giving errors of 60, -40 and 10.
    assert whole(modeling.evaluate_saved_model(spark, market)) == [
        ("all", None, 3, 10, 36.67, 42.03, 0.735),
        ("brand", "Korvane", 1, 10, 10, 10, None),
        ("brand", "Velmora", 2, 10, 50, 50.99, -0.04),
    ]


def test_market_average_scoring_and_request_problem_report(spark, market):
    assert whole(scoring.score_with_market_averages(spark, market)) == [
        (1, 150, 200, 5010, 160),
        (2, 5000, 200, 5010, 5010),
    ]
    assert whole(
        scoring.request_problem_report(spark, market).filter("requests > 0")
    ) == [
        ("fuel", "unknown_value", 1, 0.25, False),
        ("year", "missing", 1, 0.25, True),
        ("year", "out_of_range", 1, 0.25, True),
    ]


def test_header_audit_reports_duplicate_unknown_and_missing_columns(spark, tmp_path):
    header = (
        '﻿Name,"NAME ",Year,Selling-Price,km driven,fuel,seller_type,transmission,%'
    )
    lines = [
        {"file_id": 1, "line_no": 4, "line": header},
        {"file_id": 2, "line_no": 1, "line": '"name'},
    ]
    audit = whole(
        ingestion.audit_file_headers(
            spark, add_parquet_file(tmp_path, "listing_file_lines", lines)
        )
    )
    assert [entry[4] for entry in audit] == [
        "used",
        "repeated",
        *["used"] * 6,
        "unknown",
    ]
    assert audit[1] == (1, 2, "NAME ", "name", "repeated", ["listing_date", "owner"])


def test_listing_update_quality_checks_and_features(spark, tmp_path):
    duplicate_update = update(1, 7, km_driven=15.0, selling_price=150.0, fuel="Coal")
    update_records = [
        duplicate_update,
        duplicate_update,
        update(2, 7, changed_at=at(24), brand=" ", km_driven=math.nan),
    ]
    update_records.append(update(3, None, changed_at=None, year=0))
    data_dir = add_parquet_file(
        write_stored_listings(tmp_path, *make_price_overrides([100, 200])),
        "listing_updates",
        update_records,
    )
    assert whole(
        quality.check_table_constraints(spark, data_dir).filter("status = 'FAIL'")
    ) == [
        ("not_null", "km_driven", 1, "FAIL", 2),
        ("not_null", "listing_id", 1, "FAIL", 3),
        ("unique", "listing_id", 2, "FAIL", 1),
    ]
    assert whole(quality.find_duplicate_listing_ids(spark, data_dir)) == [
        (7, 3, 2, 2, at(0), at(24))
    ]
    assert whole(updates.stream_quality_monitor(spark, data_dir)) == [
        (None, 1, 0, 1, 0, 0, 0, 0, 0, "FAIL"),
        (date(2024, 12, 1), 1, 0, 0, 0, 0, 0, 1, 0, "FAIL"),
        (date(2024, 12, 2), 1, 0, 0, 0, 1, 0, 0, 1, "FAIL"),
    ]
    assert whole(updates.stream_listing_features(spark, data_dir)) == [
        (
            1,
            7,
            6,
            2,
            pytest.approx(math.log(16)),
            "Economy",
            "Low",
            150,
            150,
            None,
            0,
            0,
            0,
        )
    ]


def test_invalid_categories_are_normalized_and_ranked(spark, tmp_path):
    raw_records = [
        raw(n, fuel=fuel)
        for n, fuel in enumerate(["Wood", " PETROL", "coal", " ", "wood ", None], 1)
    ]
    report_df = quality.invalid_category_report(
        spark, add_parquet_file(tmp_path, "raw_listings", raw_records)
    )
    assert whole(report_df) == [
        ("fuel", "", 1, 4, 2),
        ("fuel", "coal", 1, 3, 3),
        ("fuel", "wood", 2, 1, 1),
    ]


def test_repost_deduplication_counts_distinct_messages(spark, tmp_path):
    messages = [
        message(1, received_at=at(9)),
        message(5),
        message(4),
        message(4),
        message(6, name="velmora Tavik"),
    ]
    deduplicated_df = listings.stream_drop_reposts(
        spark, add_parquet_file(tmp_path, "incoming_listings", messages)
    )
    assert rows(
        deduplicated_df, "first_message_id", "first_seen", "last_seen", "messages"
    ) == [(4, at(0), at(9), 3), (6, at(0), at(0), 1)]
