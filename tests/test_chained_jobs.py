"""Integration tests for jobs that read the output of upstream jobs or their own previous runs."""

from dataclasses import replace
from datetime import date

import pytest

from lotmill.catalog import register_views
from lotmill.config import DEFAULTS, CsvSettings, ForestSettings
from lotmill.plans import (
    cleaning,
    features,
    forecasting,
    ingestion,
    maintenance,
    modeling,
    reports,
)
from lotmill.streaming import updates
from tests.support import add_parquet_file, at, listing, message, request, rows, update

FILES = {
    7: [
        "name,year,selling_price,km_driven,listing_date,Colour,Seats,colour",
        "Velmora Tavik,2018,5000,100,2023-01-05 10:00:00,red,4,ignored",
        'Velmora Tavik,2018,5000,100,2023-01-05 10:00:00," blue",NA',
        "Korvane Orlik,2019,5000,200,20230230,,7",
    ],
    3: [
        "seats,colour,listing_date,name,year,selling_price,km_driven",
        "2,,06/02/2022,Halvenn Bexano,2020,5000,300",
        "4,red,2023-01-05 10:00:00,Velmora Tavik,2018,5000,100",
    ],
}


@pytest.fixture
def delivered(tmp_path):
    lines = [
        {"file_id": file_id, "line_no": i * 5000, "line": line}
        for file_id, content in FILES.items()
        for i, line in enumerate(content)
    ]
    return add_parquet_file(tmp_path, "listing_file_lines", lines)


def test_ingested_files_can_be_cleaned(spark, delivered, output_dir):
    ingestion.ingest_listing_files(spark, delivered, output_dir)
    cleaned_df = cleaning.clean_listings(spark, output_dir)
    assert rows(cleaned_df, "listing_id", "brand") == [
        (1, "Halvenn"),
        (2, "Velmora"),
        (3, "Korvane"),
    ]


def test_cleaning_preserves_extra_columns_and_parses_alternate_date_formats(
    spark, delivered, output_dir, warehouse
):
    settings = replace(DEFAULTS, csv=CsvSettings(extra_columns=(("seats", "double"),)))
    cleaned_df = cleaning.clean_delivered_files(
        spark, delivered, output_dir, settings=settings
    )
    assert rows(
        cleaned_df, "listing_id", "file_id", "line_no", "parsed_date", "extras", "seats"
    ) == [
        (1, 3, 5000, date(2022, 2, 6), [], 2),
        (2, 3, 10000, date(2023, 1, 5), ["colour=red"], 4),
        (3, 7, 10000, date(2023, 1, 5), ["colour= blue"], 4),
        (4, 7, 15000, None, [], 7),
    ]
    assert warehouse.read_report("date_report") == {"parsed": 3, "filled": 1}


def test_series_refresh_tracks_repeated_brand_and_month_changes(
    spark, tmp_path, output_dir, warehouse
):
    data_dir = add_parquet_file(tmp_path, "stored_listings", [listing(1), listing(2)])
    for i, (brand, month) in enumerate(
        [("Velmora", 1), ("Velmora", 2), ("Korvane", 2)]
    ):
        listing_update = update(
            i, 1, changed_at=at(i), brand=brand, listing_date=date(2024, month, 1)
        )
        changes_df = maintenance.refresh_brand_monthly_series(
            spark,
            add_parquet_file(data_dir, "listing_updates", [listing_update]),
            output_dir,
        )
        expected = sorted([("Velmora", "2023-03", 1), (brand, f"2024-0{month}", 1)])
        series_df = warehouse.read_table("brand_monthly_forecasting_data")
        assert rows(series_df, "brand", "year_month", "listing_count") == expected
        assert rows(changes_df, "brand", "year_month", "listing_count") == expected


@pytest.fixture
def market(tmp_path):
    add_parquet_file(
        tmp_path,
        "stored_listings",
        [listing(1), listing(2, selling_price=7000.0), listing(3, listing_date=None)],
    )
    add_parquet_file(
        tmp_path,
        "listing_updates",
        [update(1, 9, brand="Korvane"), update(2, 1, year=1900)],
    )
    return add_parquet_file(
        tmp_path,
        "incoming_listings",
        [*[message(1, selling_price=9000.0)] * 2, message(2, year=0)],
    )


def test_reports_and_sql_read_merged_appended_and_streaming_tables(
    spark, market, output_dir
):
    maintenance.merge_listing_updates(spark, market, output_dir)
    assert rows(reports.top_brands(spark, output_dir), "brand", "listing_count") == [
        ("Korvane", 1),
        ("Velmora", 3),
    ]
    maintenance.append_cleaned_batch(spark, market, output_dir)
    assert rows(reports.top_brands(spark, output_dir), "brand", "listing_count") == [
        ("Velmora", 4)
    ]
    updates.stream_quality_monitor(spark, market, output_dir)
    view_names = register_views(spark, output_dir)
    assert view_names == [
        "extended_listings",
        "live_daily_quality",
        "merged_listings",
        "unusable_updates",
    ]
    assert [spark.table(name).count() for name in view_names] == [4, 1, 4, 1]


def test_daily_changes_update_all_tables_idempotently(
    spark, market, output_dir, warehouse
):
    # The merged prices have Q1 = 5000 and Q3 = 5500, so the new listing is capped at 6250.
    for _ in range(2):
        series_df = maintenance.apply_daily_changes(spark, market, output_dir)
        assert rows(
            series_df,
            "brand",
            "year_month",
            "listing_count",
            "brand_rank",
            "median_price",
        ) == [
            ("Korvane", "2023-03", 1, 2, 5000),
            ("Velmora", "2023-03", 2, 1, 6000),
            ("Velmora", "2024-11", 1, 1, 6250),
        ]
    assert rows(warehouse.read_table("current_listings"), "listing_id") == [
        (1,),
        (2,),
        (3,),
        (9,),
        (10,),
    ]
    assert rows(warehouse.read_table("dropped_messages"), "message_id", "reasons") == [
        (2, ["invalid_year"])
    ]
    trend_df = reports.monthly_listing_trend(spark, output_dir)
    assert all(forecasting.MONTHLY_TABLE in path for path in trend_df.inputFiles())
    assert rows(trend_df, "year_month", "avg_price") == [
        ("2023-03", 5667),
        ("2024-11", 6250),
    ]


def test_training_from_feature_table_uses_random_split(
    spark, small_dir, output_dir, warehouse
):
    settings = replace(
        DEFAULTS, test_share=0.3, seed=7, forest=ForestSettings(trees=2, max_depth=3)
    )
    result = rows(
        modeling.train_from_feature_table(spark, small_dir, output_dir, settings)
    )
    split_assignments = [(row["listing_id"], row["split"]) for row in result]
    assert split_assignments == rows(
        modeling.split_train_test(spark, small_dir, settings), "listing_id", "split"
    )
    assert all(
        (row["split"] == "train")
        == (row["linear_price"] is None)
        == (row["forest_price"] is None)
        for row in result
    )
    report = warehouse.read_report("model_metrics")
    assert report["training_info"]["test_samples"] == -(-len(result) * 3 // 10)
    assert {row["best_model"] for row in result} == {report["best_model"]["model"]}


def test_drift_distance_is_kolmogorov_smirnov_statistic(spark, tmp_path, tight_limits):
    add_parquet_file(
        tmp_path,
        "stored_listings",
        [listing(n, year=year) for n, year in enumerate([2010, 2012, 2012, 2020])],
    )
    price_requests = [
        request(n, year=year) for n, year in enumerate([2012, 2015, 2021, 1900])
    ]
    drift_df = features.measure_feature_drift(
        spark, add_parquet_file(tmp_path, "price_requests", price_requests)
    )
    by_feature = {row["feature"]: row for row in rows(drift_df)}
    assert list(by_feature["year"].values())[1:] == [
        4,
        3,
        2013.5,
        2016,
        pytest.approx(3 / 4 - 1 / 3),
    ]
    assert (
        len(by_feature),
        by_feature["km_driven"]["distance"],
        by_feature["brand_average_price"]["distance"],
    ) == (11, 1, 0)


def test_drift_handles_empty_input(spark, empty_dir):
    drift_df = features.measure_feature_drift(spark, empty_dir)
    assert (
        rows(drift_df, "listing_count", "listing_mean", "distance")
        == [(0, None, None)] * 11
    )
