import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from lotmill.limits import BROADCAST_MAX_BYTES_KEY
from lotmill.operators.lookups import Lookup, join_lookups, semi_join_lookup
from lotmill.sources.scratch import materialize
from tests.support import get_physical_plan, rows, create_partitioned_df

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def cars(spark):
    """Build skewed data: one model has half the rows; a known brand, an unknown brand and null each have a quarter."""
    rng = np.random.default_rng(1)
    brands = [
        ("hot", "unknown", None, f"brand {i % 500}")[i % 4] for i in range(NUM_ROWS)
    ]
    models = [
        f"model {i}" if rng.random() < 0.5 else "model 0" for i in range(NUM_ROWS)
    ]
    return materialize(
        create_partitioned_df(spark, id=range(NUM_ROWS), brand=brands, model=models)
    )


def build_lookups(cars_df):
    known_brands_df = cars_df.filter("brand <> 'unknown'")
    brand_stats_df = known_brands_df.groupBy("brand").agg(
        count("*").alias("cars"), F.max("id").alias("last")
    )
    model_stats_df = (
        cars_df.filter("id % 7 <> 0").groupBy("model").agg(F.min("id").alias("first"))
    )
    return Lookup.of(brand_stats_df, ["brand"]), Lookup.of(model_stats_df, ["model"])


@pytest.mark.parametrize("limit", [10**8, 50_000, 2000, 0])
def test_join_lookups_matches_left_joins_at_any_broadcast_limit(cars, configure, limit):
    configure(BROADCAST_MAX_BYTES_KEY, limit)
    brand_lookup, model_lookup = build_lookups(cars)
    joined_df = join_lookups(cars, brand_lookup, model_lookup)
    assert joined_df.columns == ["id", "brand", "model", "cars", "last", "first"]
    expected_df = cars.join(brand_lookup.frame, "brand", "left").join(
        model_lookup.frame, "model", "left"
    )
    assert rows(joined_df) == rows(expected_df.select(joined_df.columns))


def test_small_lookups_avoid_shuffle(cars):
    assert "hashpartitioning" not in get_physical_plan(
        join_lookups(cars, *build_lookups(cars))
    )


def test_large_lookups_spread_hot_key_across_partitions(cars, configure):
    configure(BROADCAST_MAX_BYTES_KEY, 2000)
    configure("spark.sql.adaptive.enabled", "false")
    brand_lookup, model_lookup = build_lookups(cars)
    joined_df = (
        join_lookups(cars, model_lookup, brand_lookup)
        .withColumn("task", spark_partition_id())
        .filter("model <> 'model 0'")
    )
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy("task").count(), "task", "count")
    ]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 1.3 * np.mean(partition_sizes)


def test_size_estimate_includes_string_key_length(spark, configure):
    configure(BROADCAST_MAX_BYTES_KEY, 10_000)
    assert Lookup.of(
        create_partitioned_df(spark, model=["short"], price=[1.0]), ["model"]
    ).fits_broadcast
    assert not Lookup.of(
        create_partitioned_df(spark, model=["long" * 5000], price=[1.0]), ["model"]
    ).fits_broadcast


@pytest.mark.parametrize("limit", [10**8, 2000])
def test_semi_join_lookup_matches_left_semi_join(cars, configure, limit):
    configure(BROADCAST_MAX_BYTES_KEY, limit)
    brand_lookup, _ = build_lookups(cars)
    expected_df = cars.join(brand_lookup.frame, "brand", "left_semi").select(
        cars.columns
    )
    assert rows(semi_join_lookup(cars, brand_lookup)) == rows(expected_df)


def test_large_lookup_supports_string_and_array_columns(spark, tight_limits):
    left_df = spark.range(300).selectExpr("id", "if(id < 240, id % 3, id - 240) AS key")
    lookup_df = spark.range(1, 50).selectExpr(
        "id AS key",
        "repeat('x', id) AS note",
        "sequence(0, if(id = 2, 500, id)) AS numbers",
    )
    lookup = Lookup.of(lookup_df, ["key"])
    assert not lookup.fits_broadcast
    joined_df = join_lookups(left_df, lookup)
    assert sorted(joined_df.collect()) == sorted(
        left_df.join(lookup_df, "key", "left").select(joined_df.columns).collect()
    )
