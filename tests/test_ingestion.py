"""Tests for CSV ingestion. All malformed lines are synthetic."""

import pytest

from lotmill.errors import MissingInputError
from lotmill.operators.ingestion import ParsedFiles
from lotmill.plans import ingestion
from lotmill.plans.cleaning import clean_listings
from lotmill.sources.deliveries import read_csv_lines
from tests.support import add_parquet_file, listing, rows


@pytest.fixture
def delivery(tmp_path):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "a.csv").write_bytes(
        '﻿Name,Year\r\n"Tavik, red",2018.0\r\n\r\nNA\r\nNA\r\n"cut,2011\r\n'.encode()
    )
    (input_dir / "b.csv").write_text(
        "Selling Price,colour,NAME\n7450,red,Orlik\n7,450,red,Orlik\n"
    )
    return input_dir


def test_ingests_files_with_different_headers(spark, delivery, output_dir, warehouse):
    ingestion.ingest_listing_files(spark, "unused", output_dir, csv_path=str(delivery))
    assert rows(
        warehouse.read_table("raw_car_listings"),
        "row_no",
        "line_no",
        "name",
        "year",
        "selling_price",
    ) == [
        (2, 2, "Tavik, red", 2018, None),
        (4, 4, None, None, None),
        (5, 5, None, None, None),
        (8, 2, "Orlik", None, 7450),
    ]
    assert rows(
        warehouse.read_table("malformed_lines"), "line_no", "line", "reason"
    ) == [
        (3, "7,450,red,Orlik", "too_many_fields"),
        (6, '"cut,2011', "broken_quoting"),
    ]
    report = warehouse.read_report("ingestion_report")
    assert (report["rows"], report["duplicate_rows"], report["total_missing"]) == (
        4,
        1,
        32,
    )
    assert (report["column_types"]["year"], report["missing_values"]["name"]) == (
        "bigint",
        2,
    )


def test_line_order_is_preserved_across_input_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    path = tmp_path / "large.csv"
    path.write_text("".join(f"{n}\n" for n in range(1, 2001)))
    assert rows(read_csv_lines(spark, str(path)), "line_no", "line") == [
        (n, str(n)) for n in range(1, 2001)
    ]


@pytest.mark.parametrize("csv_name", [None, "absent"])
def test_error_message_identifies_missing_input(spark, tmp_path, csv_name):
    with pytest.raises(MissingInputError, match=csv_name or "listing_file_lines"):
        ingestion.ingest_listing_files(
            spark, str(tmp_path), csv_path=csv_name and str(tmp_path / csv_name)
        )


def test_each_file_is_loaded_exactly_once_after_interruption(
    spark, delivery, output_dir, warehouse, monkeypatch
):
    def load():
        ledger_df = ingestion.ingest_new_files(
            spark, "unused", output_dir, csv_path=str(delivery)
        )
        return rows(
            ledger_df,
            "data_lines",
            "empty_lines",
            "malformed_lines",
            "loaded_rows",
            "short_lines",
        )

    def raise_interrupted(*_):
        raise InterruptedError

    assert load() == [(2, 0, 1, 1, 0), (5, 1, 1, 3, 2)]
    (delivery / "c.csv").write_text("name\nBexano\n")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParsedFiles, "ledger", raise_interrupted)
        load()
    assert ingestion.read_loaded(warehouse).count() == 4
    assert load() == load() == [(1, 0, 0, 1, 0), (2, 0, 1, 1, 0), (5, 1, 1, 3, 2)]
    loaded_df = ingestion.read_loaded(warehouse)
    assert rows(loaded_df, "name") == [
        (None,),
        (None,),
        ("Bexano",),
        ("Orlik",),
        ("Tavik, red",),
    ]
    assert (
        ingestion.read_loaded(warehouse, ingestion.LOADED_MALFORMED_LINES).count() == 2
    )


def test_export_is_idempotent(spark, tmp_path, output_dir, warehouse):
    stored_rows = [listing(1, name=None), listing(2, name=""), listing(3, name="NA")]
    data_dir = add_parquet_file(tmp_path, "stored_listings", stored_rows)
    ingestion.export_and_reload_listings(spark, data_dir, output_dir)
    assert (
        rows(ingestion.export_and_reload_listings(spark, data_dir, output_dir))
        == stored_rows
    )
    assert rows(warehouse.read_table("exported_listings")) == stored_rows


def write_input_files(input_dir, files):
    for name, content in files.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(content.encode())
    return str(input_dir)


def test_same_named_files_use_own_headers_and_hidden_files_are_reported(
    spark, tmp_path, output_dir, warehouse
):
    files = {
        "day=1/listings.csv": "name,selling_price,km_driven\nTavik,5000,60000\n",
        "day=2/listings.csv": "name,km_driven,selling_price\nOrlik,80000,7000\n",
        "dealer7/deep/x.csv": "name\nBexano\n",
        "_late.csv": "name\nLate\n",
        "dealer7/.draft/y.csv": "name\nDraft\n",
        "day=1/_SUCCESS": "",
    }
    raw_df = ingestion.ingest_listing_files(
        spark, "unused", output_dir, csv_path=write_input_files(tmp_path / "in", files)
    )
    assert rows(raw_df, "row_no", "line_no", "name", "selling_price", "km_driven") == [
        (2, 2, "Tavik", 5000, 60000),
        (4, 2, "Orlik", 7000, 80000),
        (6, 2, "Bexano", None, None),
    ]
    hidden_paths = warehouse.read_report("skipped_files")["hidden"]
    assert [path.rpartition("/in/")[2] for path in hidden_paths] == [
        "_late.csv",
        "dealer7/.draft",
    ]


def test_daily_files_load_incrementally_and_can_be_cleaned(
    spark, tmp_path, output_dir, warehouse
):
    def load(day, content):
        ingestion.ingest_new_files(
            spark,
            "unused",
            output_dir,
            write_input_files(tmp_path / day, {"listings.csv": content}),
        )
        return warehouse.read_report("skipped_files")["changed_since_loaded"]

    header = "name,year,selling_price,km_driven\n"
    assert (
        load("mon", f"{header}Tavik,2018,5000,100\n")
        == load("tue", f"{header}Orlik,2019,5000,200\n")
        == []
    )
    assert load("mon", f"{header}Tavik,2018,5000,100\nMore,2018,5000,100\n") == [
        "listings.csv"
    ]
    assert rows(ingestion.read_loaded(warehouse), "row_no", "name") == [
        (2, "Tavik"),
        (4, "Orlik"),
    ]
    assert rows(clean_listings(spark, output_dir), "listing_id", "brand") == [
        (1, "Tavik"),
        (2, "Orlik"),
    ]


def test_multiline_fields_are_preserved_and_truncated_line_is_isolated(
    spark, tmp_path, warehouse, configure
):
    configure("spark.sql.files.maxPartitionBytes", 30)
    records = [
        '1,"one,\n\n""two""\r\nthree"',
        '2,"cut off',
        '3,",\n"',
        '4,",\n"',
        "5, back\\slash ",
    ]
    path = write_input_files(
        tmp_path / "in", {"a b+%/x.csv": "\r\n".join(["Message ID,name", *records, ""])}
    )
    assert rows(
        ingestion.load_csv_folder(path, warehouse, ingestion.DAILY_CSV_SETTINGS),
        "message_id",
        "name",
        "source_file",
    ) == [
        (1, 'one,\n\n"two"\r\nthree', "a b+%/x.csv"),
        (3, ",\n", "a b+%/x.csv"),
        (4, ",\n", "a b+%/x.csv"),
        (5, " back\\slash ", "a b+%/x.csv"),
    ]
    assert rows(
        ingestion.read_loaded(warehouse, ingestion.LOADED_MALFORMED_LINES), "line"
    ) == [('2,"cut off',)]
