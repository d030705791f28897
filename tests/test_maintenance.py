from datetime import date

from lotmill.operators import series
from lotmill.plans import maintenance
from lotmill.sources.batches import AppendTable
from tests.support import (
    add_parquet_file,
    at,
    listing,
    message,
    read_records,
    rows,
    update,
)


def test_each_message_is_appended_exactly_once_after_stored_listings(
    spark, tmp_path, output_dir, warehouse
):
    stored_rows = [listing(3), listing(40, name=None)]
    data_dir = add_parquet_file(tmp_path, "stored_listings", stored_rows)

    def append_batch(messages):
        add_parquet_file(data_dir, "incoming_listings", messages)
        return rows(
            maintenance.append_cleaned_batch(spark, data_dir, output_dir),
            "message_id",
            "listing_id",
        )

    assert append_batch(
        [message(7, received_at=at(1)), message(8), message(8), message(9, year=1900)]
    ) == [(7, 42), (8, 41)]
    assert append_batch([]) == [(7, 42), (8, 41)]
    assert append_batch([message(1), message(8)]) == [(1, 43), (7, 42), (8, 41)]
    extended_rows = rows(
        AppendTable(warehouse.table(maintenance.EXTENDED_LISTINGS))
        .read()
        .drop("message_id")
    )
    assert extended_rows[:2] == stored_rows == read_records(data_dir, "stored_listings")
    assert len(extended_rows) == 5


def test_merge_records_rejected_updates_with_reasons(
    spark, tmp_path, output_dir, warehouse
):
    invalid_update = update(
        12, 1, changed_at=at(9), selling_price=float("nan"), owner=None
    )
    updates = [
        update(11, 1, year=2011),
        update(10, 1, year=2010),
        invalid_update,
        invalid_update,
        update(13, 3, changed_at=None),
    ]
    add_parquet_file(tmp_path, "stored_listings", [listing(1), listing(2)])
    maintenance.merge_listing_updates(
        spark, add_parquet_file(tmp_path, "listing_updates", updates), output_dir
    )
    merged_rows = rows(
        warehouse.read_table("merged_listings"),
        "listing_id",
        "year",
        "action",
        "update_id",
    )
    assert merged_rows == [
        (1, 2011, "updated", 11),
        (2, 2018, "kept", None),
        (3, 2018, "inserted", 13),
    ]
    rejected_rows = rows(
        warehouse.read_table("unusable_updates"), "update_id", "reasons"
    )
    assert rejected_rows == [(12, ["invalid_price", "missing_owner"])]


def test_series_refresh_matches_full_rebuild_and_is_idempotent(
    spark, tmp_path, output_dir, warehouse
):
    stored_rows = [listing(1), listing(2, brand="Korvane"), listing(3, brand="Halvenn")]
    updates = [
        update(10, 1, listing_date=date(2020, 1, 1)),
        update(11, 4, brand="Korvane", selling_price=1.0),
    ]
    add_parquet_file(tmp_path, "stored_listings", stored_rows)
    data_dir = add_parquet_file(tmp_path, "listing_updates", updates)
    rebuilt_rows = rows(
        series.build_brand_monthly_series(
            maintenance.merge_listing_updates(spark, data_dir)
        )
    )

    changes_df = maintenance.refresh_brand_monthly_series(spark, data_dir, output_dir)
    assert rows(changes_df, "brand", "year_month", "action") == [
        ("Korvane", "2023-03", "updated"),
        ("Velmora", "2020-01", "inserted"),
        ("Velmora", "2023-03", "deleted"),
    ]
    assert rows(warehouse.read_table("brand_monthly_forecasting_data")) == rebuilt_rows
    maintenance.refresh_brand_monthly_series(spark, data_dir, output_dir)
    assert rows(warehouse.read_table("brand_monthly_forecasting_data")) == rebuilt_rows
