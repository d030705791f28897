"""Test that pipeline stages minimize shuffle volume and output size."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col

from lotmill import Settings
from lotmill.limits import BROADCAST_MAX_BYTES_KEY
from lotmill.operators import profiling
from lotmill.plans.cleaning import publish_cleaned
from lotmill.plans.features import publish_features
from tests.support import frame, listing, raw, rows


def test_only_duplicate_rows_are_flagged_for_full_comparison(spark):
    names_df = spark.range(5010).select((col("id") % 5000).cast("string").alias("name"))
    flagged_df = profiling.flag_duplicate_candidates(names_df, "flag").where("flag")
    assert sorted(row.name for row in flagged_df.collect()) == sorted("0123456789" * 2)


@pytest.mark.parametrize("broadcast_bytes", [1, 2**26])
def test_profile_is_exact_despite_false_positive_duplicate_candidates(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_MAX_BYTES_KEY, broadcast_bytes)
    duplicate_rows = [
        ("a", "b", 0.0),
        ("a", "b", -0.0),
        *[("a", "b", float("nan"))] * 2,
        *[(None, None, None)] * 3,
    ]
    hash_collision_rows = [("c", None, 1.0), (None, "c", 1.0)]
    unique_rows = [(str(i), None, 2.0) for i in range(500)]
    df = spark.createDataFrame(
        duplicate_rows + hash_collision_rows + unique_rows,
        "fuel string, name string, price double",
    )
    actual = rows(
        profiling.profile(df, df.columns),
        "column_name",
        "missing",
        "total_rows",
        "duplicate_rows",
    )
    assert actual == [("fuel", 4, 509, 4), ("name", 504, 509, 4), ("price", 3, 509, 4)]


@pytest.mark.parametrize(
    ("publish", "source", "record", "export"),
    [
        (publish_cleaned, "raw_listings", raw, "cleaned_car_listings"),
        (publish_features, "stored_listings", listing, "ml_features"),
    ],
)
def test_large_exports_are_compressed_and_match_uncompressed_rows(
    spark, warehouse, publish, source, record, export
):
    def export_and_read(settings, pattern):
        publish(
            frame(
                spark, source, [record(n, km_driven=100.0 * n) for n in range(1, 300)]
            ),
            warehouse,
            settings,
        )
        files = list(Path(warehouse.csv(export).path).glob(pattern))
        pdf = pd.concat(map(pd.read_csv, files)).sort_values(
            "listing_id", ignore_index=True
        )
        return pdf, sum(file.stat().st_size for file in files)

    compressed_pdf, compressed_bytes = export_and_read(Settings(), "*.csv.gz")
    uncompressed_pdf, uncompressed_bytes = export_and_read(
        Settings(export_compression="none"), "*.csv"
    )
    assert len(compressed_pdf) == 299 and compressed_pdf.equals(uncompressed_pdf)
    assert compressed_bytes < uncompressed_bytes / 3
