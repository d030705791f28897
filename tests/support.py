"""Helpers for building test inputs and comparing results."""

import contextlib
import io
import math
import uuid
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lotmill import schemas

TABLE_SCHEMAS = {
    "raw_listings": {"row_no": "bigint", **schemas.RAW_LISTING},
    "listing_file_lines": {"file_id": "bigint", "line_no": "bigint", "line": "string"},
    "incoming_listings": schemas.INCOMING_LISTING,
    "stored_listings": schemas.LISTING,
    "listing_updates": schemas.LISTING_UPDATE,
    "price_requests": schemas.PRICE_REQUEST,
    "request_bodies": {
        "body_id": "bigint",
        "received_at": "timestamp",
        "body": "string",
    },
    "saved_model_terms": {"term": "string", "weight": "double"},
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# The cars, brands and dealers in all tests are fictional.
_DEFAULT_CATEGORIES = {
    "fuel": "Petrol",
    "seller_type": "Dealer",
    "transmission": "Manual",
    "owner": "First Owner",
}
_DEFAULT_CAR = {
    "name": "Velmora Tavik",
    "year": 2018,
    "selling_price": 5000.0,
    "km_driven": 40000.0,
    **_DEFAULT_CATEGORIES,
}


def at(hours):
    """Return the timestamp the given number of hours after 2024-12-01 00:00 UTC."""
    return datetime(2024, 12, 1, tzinfo=UTC) + timedelta(hours=hours)


def raw(row_no, **changes):
    return {"row_no": row_no, **_DEFAULT_CAR, "listing_date": "2023-03-15", **changes}


def message(message_id, **changes):
    return {
        "message_id": message_id,
        "received_at": at(0),
        **_DEFAULT_CAR,
        "listing_date": "2024-11-30",
        **changes,
    }


def listing(listing_id, **changes):
    details = {"brand": "Velmora", "model": "Tavik", "listing_date": date(2023, 3, 15)}
    return {"listing_id": listing_id, **_DEFAULT_CAR, **details, **changes}


def update(update_id, listing_id, **changes):
    return {
        "update_id": update_id,
        "changed_at": at(0),
        **listing(listing_id),
        **changes,
    }


def request(request_id, **changes):
    car = {
        "year": 2018,
        "km_driven": 45000,
        **_DEFAULT_CATEGORIES,
        "brand": "Velmora",
        "model": "Tavik",
    }
    return {"request_id": request_id, "requested_at": at(0), **car, **changes}


def to_arrow_table(table, records):
    schema = pa.schema(
        {
            name: _ARROW_TYPES[sql_type]
            for name, sql_type in TABLE_SCHEMAS[table].items()
        }
    )
    return pa.Table.from_pylist(list(records), schema)


def frame(spark, table, records):
    """Create a DataFrame from records using the named input table's schema."""
    return spark.createDataFrame(to_arrow_table(table, records))


def add_parquet_file(data_dir, table, records):
    """Add a Parquet file to an input table atomically, as streaming sources require. Return the data directory."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table, records), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def read_records(data_dir, table):
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def rows(df, *columns):
    """Collect rows in a deterministic order, as tuples of ``columns`` if given and as dicts otherwise."""
    records = _sort_records(
        (df.select(*columns) if columns else df).toArrow().to_pylist()
    )
    return [tuple(record.values()) for record in records] if columns else records


def column(df, name, by):
    """Collect the values of column ``name``, sorted by column ``by``."""
    return [value for _, value in rows(df, by, name)]


def evaluate_column_function(spark, function, values, sql_type="string"):
    """Apply a column function to ``values`` and return the results as a list."""
    input_df = spark.createDataFrame(
        pa.table({"value": pa.array(values, _ARROW_TYPES[sql_type])})
    )
    return input_df.select(function(input_df.value)).toArrow().column(0).to_pylist()


def create_partitioned_df(spark, **columns):
    """Create a DataFrame with three partitions from equal-length lists or arrays."""
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, data_dir, query, ordered=False):
    """Assert that column names, types and rows match the query. Doubles use a tolerance as summation order varies."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert [_field_signature(field) for field in actual.schema] == [
        _field_signature(field) for field in expected.schema
    ]
    assert_same_records(actual.to_pylist(), expected.to_pylist(), ordered)


def assert_same_records(actual, expected, ordered=False):
    if not ordered:
        actual = _sort_records(actual)
        expected = _sort_records(expected)
    for actual_row, expected_row in zip(actual, expected):
        differences = {
            name: (actual_row[name], value)
            for name, value in expected_row.items()
            if not _values_match(actual_row[name], value)
        }
        assert not differences, expected_row
    assert len(actual) == len(expected)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _field_signature(field):
    return field.name, str(field.type).partition("<")[0]


def _sort_records(records):
    """Sort records by non-float values first, so floating-point error does not affect the order."""

    def sort_key(record):
        values = sorted(record.values(), key=lambda value: isinstance(value, float))
        return [
            (type(value).__name__, value if value is not None else 0)
            for value in values
        ]

    return sorted(records, key=sort_key)
