import math
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from lotmill import Settings
from lotmill.errors import SchemaError
from lotmill.operators import features
from lotmill.operators.encoding import JoinedCodes, learn_codes
from lotmill.plans import features as jobs
from lotmill.schemas import LISTING, LISTING_FEATURES, MODEL_FEATURES
from tests.support import (
    add_parquet_file,
    assert_same_records,
    column,
    frame,
    listing,
    rows,
    create_partitioned_df,
)

SAMPLE_LISTINGS = [
    listing(
        1,
        year=2018,
        selling_price=5000.0,
        km_driven=30003.0,
        listing_date=date(2023, 1, 15),
    ),
    listing(
        2,
        year=2020,
        selling_price=7000.0,
        km_driven=15006.0,
        brand="Korvane",
        fuel="Diesel",
        listing_date=None,
    ),
    listing(
        3,
        year=2015,
        selling_price=3000.0,
        km_driven=75000.0,
        model="Orlik",
        listing_date=date(2022, 3, 10),
    ),
    listing(
        4,
        year=2025,
        selling_price=15001.0,
        km_driven=5000.0,
        model="Orlik",
        listing_date=date(2023, 1, 5),
    ),
    listing(
        5,
        year=2010,
        selling_price=2000.0,
        km_driven=-1.0,
        brand="Halvenn",
        fuel="CNG",
        listing_date=None,
    ),
]


@pytest.fixture
def cars(spark):
    return frame(spark, "stored_listings", SAMPLE_LISTINGS)


def test_feature_values_and_outputs(spark, tmp_path, output_dir, warehouse):
    features_df = jobs.engineer_features(
        spark,
        add_parquet_file(tmp_path, "stored_listings", SAMPLE_LISTINGS),
        output_dir,
    )
    assert features_df.dtypes == list((LISTING | LISTING_FEATURES).items())
    table_rows = rows(warehouse.read_table("ml_features"))
    expected = {
        "car_age": [6, 4, 9, 0, 14],
        "mileage_per_year": [5000, 3752, 8333, 5000, 0],
        "log_price": pytest.approx(
            [math.log1p(car["selling_price"]) for car in SAMPLE_LISTINGS]
        ),
        "price_segment": ["Economy", "Mid-Range", "Budget", "Premium", "Budget"],
        "mileage_bucket": ["Medium", "Low", "High", "Low", None],
        "brand_average_price": [7667, 7000, 7667, 7667, 2000],
        "model_average_price": [4667, 4667, 9000, 9000, 4667],
        "fuel_type_encoded": [2, 1, 2, 2, 0],
        "listing_season": ["Winter", None, "Spring", "Winter", None],
        "monthly_average_price": [10000, 4500, 3000, 10000, 4500],
        "brand_monthly_listing_count": [2, 1, 1, 2, 1],
    }
    assert {name: [row[name] for row in table_rows] for name in expected} == expected
    assert (
        rows(warehouse.read_csv("ml_features", LISTING | LISTING_FEATURES))
        == table_rows
    )
    fuel_codes_df = warehouse.read_table("category_codes").filter(
        "column_name = 'fuel'"
    )
    assert column(fuel_codes_df, "value", by="training_code") == [
        "CNG",
        "Diesel",
        "Petrol",
    ]


def test_car_age_uses_current_year_setting(cars):
    features_df = features.add_usage_features(cars, Settings(current_year=2030))
    assert column(features_df, "car_age", by="listing_id") == [12, 10, 15, 5, 20]


def test_skips_features_for_missing_optional_columns(cars):
    features_df, _ = features.engineer(cars.drop("listing_date", "owner"))
    assert len(features_df.columns) == 10 + 11
    assert features_df.count() == len(SAMPLE_LISTINGS)
    with pytest.raises(SchemaError, match="km_driven"):
        features.engineer(cars.drop("km_driven"))


def test_accepts_string_listing_dates(cars):
    date_string_col = when(col("listing_id") == 1, "2023-07-01").otherwise("unreadable")
    features_df, _ = features.engineer(cars.withColumn("listing_date", date_string_col))
    assert column(features_df, "listing_season", by="listing_id") == [
        "Summer",
        None,
        None,
        None,
        None,
    ]


def test_examples_from_listings_match_examples_from_feature_table(cars):
    examples_df = features.build_model_examples(cars)
    assert examples_df.columns == ["listing_id", *MODEL_FEATURES, "selling_price"]
    example_rows = rows(examples_df)
    assert [row["listing_id"] for row in example_rows] == [1, 2, 3, 4]
    assert_same_records(
        example_rows, rows(features.examples_from_features(features.engineer(cars)[0]))
    )


def test_held_out_prices_do_not_leak_into_training_only_averages(cars):
    def collect_features(df):
        return rows(
            features.build_model_examples(
                df, Settings(training_only_averages=True)
            ).drop("selling_price")
        )

    modified_price_col = when(col("listing_id") == 5, 1e6).otherwise(
        col("selling_price")
    )
    assert collect_features(
        cars.withColumn("selling_price", modified_price_col)
    ) == collect_features(cars)


def test_high_cardinality_column_is_encoded_exactly(spark, tight_limits):
    fuels = [f"fuel {i:03}" for i in range(300)]
    listings_df = create_partitioned_df(
        spark, id=range(600), fuel=fuels + [fuels[7]] * 300, owner=["b", "a"] * 300
    )
    codes = learn_codes(listings_df)
    assert isinstance(codes, JoinedCodes)
    expected = zip(range(600), [*range(300), *[7] * 300], [1, 0] * 300)
    assert rows(
        codes.encode(listings_df), "id", "fuel_type_encoded", "owner_type_encoded"
    ) == list(expected)
