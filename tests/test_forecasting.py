from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from lotmill.errors import SchemaError
from lotmill.models.price_index import mix_adjusted_index
from lotmill.operators import series
from lotmill.plans import forecasting as jobs
from tests.support import (
    add_parquet_file,
    assert_same_records,
    column,
    frame,
    listing,
    read_records,
    rows,
)


def read_dated_listings(data_dir):
    listings_pdf = pd.DataFrame(read_records(data_dir, "stored_listings")).dropna(
        subset="listing_date"
    )
    return listings_pdf.assign(
        month=pd.PeriodIndex(listings_pdf["listing_date"], freq="M")
    )


def test_publishes_both_series_with_csv_exports_sorted_by_key(
    spark, tmp_path, output_dir, warehouse
):
    stored_listings = [
        listing(1, listing_date=date(2024, 2, 1), selling_price=100.0),
        listing(2, listing_date=date(2024, 2, 29), selling_price=100.25),
        listing(3, listing_date=date(2023, 12, 31)),
        listing(4, listing_date=date(2024, 2, 2), brand="Korvane"),
        listing(5, listing_date=None),
    ]
    jobs.prepare_forecast_tables(
        spark,
        add_parquet_file(tmp_path, "stored_listings", stored_listings),
        output_dir,
    )

    def read_csv_export(name):
        return pd.concat(
            map(pd.read_csv, sorted(Path(warehouse.csv(name).path).glob("*.csv")))
        )

    assert read_csv_export("brand_monthly_forecasting_data").values.tolist() == [
        ["Korvane", "2024-02", 5000, 1, 40000, 5000],
        ["Velmora", "2023-12", 5000, 1, 40000, 5000],
        ["Velmora", "2024-02", 100.12, 2, 40000, 100.12],
    ]
    assert read_csv_export("monthly_forecasting_data")["year_month"].tolist() == [
        "2023-12",
        "2024-02",
    ]
    monthly_df = warehouse.read_table("monthly_forecasting_data")
    assert rows(monthly_df, "listing_count", "median_price", "std_price") == [
        (1, 5000, None),
        (3, 100.25, 2828.94),
    ]
    assert warehouse.read_table("brand_monthly_forecasting_data").count() == 3


def test_monthly_series_requires_listing_date_column(spark):
    with pytest.raises(SchemaError, match="listing_date"):
        series.build_monthly_series(
            frame(spark, "stored_listings", [listing(1)]).drop("listing_date")
        )


def test_demand_forecast_matches_numpy_least_squares(spark, odd_dir):
    listings_pdf = read_dated_listings(odd_dir)
    expected = []
    for brand, brand_pdf in listings_pdf.groupby("brand"):
        months = pd.period_range(
            brand_pdf["month"].min(), listings_pdf["month"].max() + 6, freq="M"
        )
        counts = brand_pdf["month"].value_counts().reindex(months[:-6], fill_value=0)
        if len(counts) >= 24:
            design_matrix = np.column_stack(
                [np.arange(len(months)), np.eye(12)[months.month - 1]]
            )
            predictions = (
                design_matrix[-6:] @ np.linalg.lstsq(design_matrix[:-6], counts)[0]
            )
            expected += [
                (
                    brand,
                    str(month),
                    horizon,
                    len(counts),
                    pytest.approx(max(count, 0), abs=1e-6),
                )
                for horizon, (month, count) in enumerate(
                    zip(months[-6:], predictions), start=1
                )
            ]
    forecast_df = jobs.forecast_brand_demand(spark, odd_dir)
    assert (
        rows(
            forecast_df,
            "brand",
            "year_month",
            "horizon",
            "history_months",
            "forecast_count",
        )
        == expected
    )


def test_price_index_matches_numpy_least_squares(spark, small_dir):
    listings_pdf = read_dated_listings(small_dir).query("selling_price > 0")
    ages = listings_pdf["month"].dt.year - listings_pdf["year"]
    group_dummies = pd.get_dummies(
        listings_pdf.groupby(["brand", "model", ages]).ngroup()
    )
    month_dummies = pd.get_dummies(listings_pdf["month"])
    design_matrix = np.column_stack([month_dummies.iloc[:, 1:], group_dummies]).astype(
        float
    )
    effects, _, rank, _ = np.linalg.lstsq(
        design_matrix, np.log(listings_pdf["selling_price"])
    )
    assert rank == design_matrix.shape[1]
    expected = [
        {
            "year_month": str(month),
            "listing_count": len(prices),
            "avg_price": prices.mean(),
            "price_index": index,
        }
        for (month, prices), index in zip(
            listings_pdf.groupby("month")["selling_price"], 100 * np.exp([0, *effects])
        )
    ]
    assert_same_records(
        rows(jobs.mix_adjusted_price_index(spark, small_dir)), expected, ordered=True
    )


def test_price_index_adjusts_for_mix_and_is_null_for_disconnected_months(spark):
    offers = [
        (1, "cheap", 100),
        (2, "cheap", 110),
        (2, "dear", 900),
        (3, "dear", 450),
        (4, "new", 1),
        (5, "new", 2),
    ]
    stored_listings = [
        listing(
            listing_id,
            listing_date=date(2024, month, 1),
            model=model,
            selling_price=float(price),
        )
        for listing_id, (month, model, price) in enumerate(
            [*offers, (1, "cheap", 0), (6, "cheap", -5)]
        )
    ]
    index = column(
        mix_adjusted_index(frame(spark, "stored_listings", stored_listings)),
        "price_index",
        by="year_month",
    )
    assert index == [100, pytest.approx(110), pytest.approx(55), None, None]


@pytest.mark.parametrize(
    "job", [jobs.forecast_brand_demand, jobs.mix_adjusted_price_index]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert rows(job(spark, empty_dir)) == []
