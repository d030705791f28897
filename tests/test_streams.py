"""Streams end with the same tables however their input is ordered, divided or interrupted."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lotmill.sources.batches import BatchLog
from lotmill.streaming import (
    listings,
    listings_sql,
    requests,
    requests_sql,
    updates,
    updates_sql,
)
from lotmill.streaming.runner import Pace
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    listing,
    message,
    read_records,
    request,
    rows,
    update,
)

SOURCE_AND_SQL_BY_JOB = {
    listings.stream_ingest_listings: (
        "incoming_listings",
        listings_sql.INGESTED_MESSAGES,
    ),
    listings.stream_drop_reposts: (
        "incoming_listings",
        listings_sql.DEDUPLICATED_LISTINGS,
    ),
    listings.stream_clean_listings: (
        "incoming_listings",
        listings_sql.CLEANED_MESSAGES,
    ),
    listings.stream_brand_monthly_series: (
        "stored_listings",
        listings_sql.LIVE_BRAND_SERIES,
    ),
    updates.stream_quality_monitor: ("listing_updates", updates_sql.DAILY_VIOLATIONS),
    updates.stream_listing_features: ("listing_updates", updates_sql.UPDATE_FEATURES),
    updates.stream_merge_listing_updates: (
        "listing_updates",
        updates_sql.CURRENT_VERSIONS,
    ),
    requests.stream_score_requests: ("price_requests", requests_sql.LIVE_PREDICTIONS),
    requests.stream_request_demand: ("price_requests", requests_sql.HOURLY_DEMAND),
}


@pytest.mark.parametrize(
    "stream", SOURCE_AND_SQL_BY_JOB, ids=lambda stream: stream.__name__
)
def test_shuffled_feed_with_a_stop_after_a_batch_was_written(
    spark, odd_dir, tmp_path, output_dir, monkeypatch, stream
):
    feed, statement = SOURCE_AND_SQL_BY_JOB[stream]
    data_dir = str(tmp_path)
    for table in {"stored_listings", "saved_model_terms"} - {feed}:
        add_parquet_file(data_dir, table, read_records(odd_dir, table))
    records = read_records(odd_dir, feed)
    random.Random(1).shuffle(records)
    write = BatchLog.write

    def write_then_stop(table, batch_rows, batch):
        write(table, batch_rows, batch)
        if batch == 1:
            raise InterruptedError("made-up stop")

    add_parquet_file(data_dir, feed, records[0::3])
    add_parquet_file(data_dir, feed, records[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patch.setattr(BatchLog, "write", write_then_stop)
        stream(spark, data_dir, output_dir, pace=Pace(files_per_batch=1))
    add_parquet_file(data_dir, feed, records[2::3])
    assert_matches_sql(stream(spark, data_dir, output_dir), data_dir, statement)


def test_a_restart_cleans_with_the_first_statistics_and_keeps_what_it_drops(
    spark, tmp_path, output_dir, warehouse
):
    data_dir = add_parquet_file(tmp_path, "stored_listings", [listing(1)])
    impossible = message(2, year=1900, km_driven=None)
    add_parquet_file(
        data_dir, "incoming_listings", [message(1, selling_price=None), impossible]
    )
    listings.stream_clean_listings(spark, data_dir, output_dir)
    add_parquet_file(
        data_dir,
        "stored_listings",
        [listing(number, selling_price=9e4) for number in range(2, 9)],
    )
    add_parquet_file(
        data_dir, "incoming_listings", [message(3, selling_price=None), impossible]
    )
    listings.stream_clean_listings(spark, data_dir, output_dir)
    assert rows(
        listings.CLEANED_LISTINGS_TABLE.read(warehouse), "message_id", "selling_price"
    ) == [(1, 5000), (3, 5000)]
    assert rows(listings.DROPPED_LISTINGS_TABLE.read(warehouse)) == [
        {**impossible, "reasons": ["invalid_year"]}
    ]


def test_a_redelivered_unusable_update_is_kept_once(
    spark, tmp_path, output_dir, warehouse
):
    for _ in range(2):
        add_parquet_file(tmp_path, "listing_updates", [update(1, None)])
    assert (
        rows(
            updates.stream_merge_listing_updates(
                spark, str(tmp_path), output_dir, pace=Pace(1)
            )
        )
        == []
    )
    assert rows(updates.INVALID_UPDATES_TABLE.read(warehouse)) == [
        update(1, None, reasons=["missing_listing_id"])
    ]


def test_rejected_requests_are_kept(spark, tmp_path, output_dir, warehouse):
    add_parquet_file(
        tmp_path, "saved_model_terms", [{"term": "intercept", "weight": 1.0}]
    )
    requests.stream_score_requests(
        spark,
        add_parquet_file(tmp_path, "price_requests", [request(1, km_driven=-1)]),
        output_dir,
    )
    assert rows(requests.REJECTED_REQUESTS_TABLE.read(warehouse)) == [
        request(1, km_driven=-1, reasons=["km_driven_out_of_range"])
    ]


def test_a_stream_with_an_interval_takes_new_files_until_it_is_stopped(
    spark, tmp_path, output_dir, warehouse
):
    data_dir = add_parquet_file(tmp_path, "price_requests", [request(1)])
    pace = Pace(interval="1 second")
    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            requests.stream_request_demand, spark, data_dir, output_dir, pace=pace
        )
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            assert rows(requests.DEMAND_TABLE.read(warehouse), "requests") == [(1,)]
            add_parquet_file(data_dir, "price_requests", [request(2), request(3)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert rows(running.result(), "requests") == [(3,)]


def test_a_flood_of_one_message_lands_once_and_state_is_kept_on_disk(
    spark, tmp_path, output_dir, warehouse
):
    data_dir = add_parquet_file(
        tmp_path, "incoming_listings", [message(1)] * 30_000 + [message(2)]
    )
    options = spark.conf.getAll
    assert rows(
        listings.stream_ingest_listings(spark, data_dir, output_dir), "message_id"
    ) == [(1,), (2,)]
    assert list(
        Path(warehouse.stream_progress(listings.RAW_LISTINGS_TABLE.name).path).rglob(
            "*.changelog"
        )
    )
    assert spark.conf.getAll == options
