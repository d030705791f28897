"""Check that approximate results match exact values within their stated error bounds."""

import math
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest

from lotmill.functions.text import WHITE_SPACE
from lotmill.operators import sketches
from lotmill.plans import estimates
from tests.support import rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load(data_dir, table):
    return pd.read_parquet(Path(data_dir, f"{table}.parquet"))


def assert_quantile(values, estimate, probability, rank_error):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


def assert_quartiles(values, quartiles, rank_error):
    assert list(quartiles) == sorted(quartiles)
    for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
        assert_quantile(values, estimate, probability, rank_error)


def test_approx_price_fences(spark, data_dir):
    prices = load(data_dir, "raw_listings").query("selling_price > 0")["selling_price"]
    (actual,) = estimates.approx_price_fences(spark, data_dir).collect()
    assert_quartiles(prices, (actual.q1, actual.median, actual.q3), 0.001)
    iqr_margin = 1.5 * (actual.q3 - actual.q1)
    assert (actual.lower_bound, actual.upper_bound) == (
        max(0, actual.q1 - iqr_margin),
        actual.q3 + iqr_margin,
    )
    assert actual.price_count == len(prices)
    assert (
        actual.outliers
        == (~prices.between(actual.lower_bound, actual.upper_bound)).sum()
    )


def test_approx_price_segments(spark, data_dir):
    listings_pdf = load(data_dir, "stored_listings")
    actual = rows(estimates.approx_price_segments(spark, data_dir))
    (edges,) = {(row["edge_25"], row["edge_50"], row["edge_75"]) for row in actual}
    assert_quartiles(listings_pdf["selling_price"], edges, 0.001)
    labels = ["Budget", "Economy", "Mid-Range", "Premium"]
    prices = dict(zip(listings_pdf["listing_id"], listings_pdf["selling_price"]))
    expected = {
        listing_id: labels[sum(price > edge for edge in edges)]
        for listing_id, price in prices.items()
    }
    assert {row["listing_id"]: row["price_segment"] for row in actual} == expected


def test_approx_raw_profile(spark, data_dir):
    raw_pdf = load(data_dir, "raw_listings").drop(columns="row_no")
    profile = estimates.approx_raw_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(raw_pdf)
    for row in profile:
        values = raw_pdf[row.column_name].dropna()
        assert (row.total_rows, row.missing) == (
            len(raw_pdf),
            len(raw_pdf) - len(values),
        )
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        if values.dtype == object:
            assert row.approx_median is None
        else:
            assert_quantile(values, row.approx_median, 0.5, 0.005)


def assert_monthly_quartiles(result_df, listings_pdf):
    months = listings_pdf["listing_date"].map("{:%Y-%m}".format)
    groups = {
        ("brand", *key): group for key, group in listings_pdf.groupby(["brand", months])
    }
    groups |= {
        ("all", None, month): group for month, group in listings_pdf.groupby(months)
    }
    for row in result_df.collect():
        group = groups.pop((row.scope, row.brand, row.year_month))
        assert row.listing_count == len(group)
        assert row.approx_models == pytest.approx(
            group["model"].nunique(), rel=0.1, abs=2
        )
        assert_quartiles(
            group["selling_price"].to_numpy(), (row.q1, row.median_price, row.q3), 0.01
        )
    assert not groups


def test_brand_monthly_quartiles(spark, data_dir):
    listings_pdf = load(data_dir, "stored_listings").dropna(subset="listing_date")
    assert_monthly_quartiles(
        estimates.approx_brand_monthly_medians(spark, data_dir), listings_pdf
    )


def test_brand_monthly_quartiles_when_groups_exceed_sketch_capacity(spark):
    listings_df = spark.range(300_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 7)) AS brand",
        "string(id % 50021) AS model",
        "exp(id / 30000D) AS selling_price",
        "make_date(2024, id % 2 + 1, 1) AS listing_date",
    )
    assert_monthly_quartiles(
        sketches.monthly_quartiles(listings_df), listings_df.toArrow().to_pandas()
    )


def assert_frequent_names(result_df, exact_counts):
    total = exact_counts.total()
    actual = {
        name: (count, reported_total)
        for name, count, reported_total in result_df.collect()
    }
    assert {
        name for name, count in exact_counts.items() if count >= 0.005 * total
    } <= set(actual)
    for name, (count, reported_total) in actual.items():
        assert exact_counts[name] >= 0.004 * total
        assert math.isclose(count, exact_counts[name], abs_tol=0.001 * total)
        assert reported_total == total


def test_frequent_names(spark, data_dir):
    names = (
        name.strip(WHITE_SPACE).lower()
        for name in load(data_dir, "raw_listings")["name"].dropna()
    )
    assert_frequent_names(
        estimates.approx_top_listing_names(spark, data_dir),
        Counter(filter(None, names)),
    )


def test_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 200 = 0 THEN 'just enough' WHEN id % 251 = 1 THEN 'too few' ELSE string(id) END AS name"
    names_df = spark.range(400_000, numPartitions=4).selectExpr(name_expr)
    assert_frequent_names(
        sketches.frequent_names(names_df),
        Counter(names_df.toArrow()["name"].to_pylist()),
    )


def test_empty_tables(spark, empty_dir):
    assert [
        tuple(row) for row in estimates.approx_price_fences(spark, empty_dir).collect()
    ] == [(0, *[None] * 5, 0)]
    assert {
        row[1:] for row in estimates.approx_raw_profile(spark, empty_dir).collect()
    } == {(0, 0, 0, None)}
    assert estimates.approx_price_segments(spark, empty_dir).collect() == []
    assert estimates.approx_brand_monthly_medians(spark, empty_dir).collect() == []
    assert estimates.approx_top_listing_names(spark, empty_dir).collect() == []
