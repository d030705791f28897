"""Feature engineering for listings. Group statistics are aggregated and joined back instead of using windows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnotnull,
    lit,
    log1p,
    month,
    rint,
    try_divide,
    year,
)

from lotmill.config import CATEGORIES, DEFAULTS, Settings
from lotmill.functions import listing
from lotmill.functions.dates import parse_listing_date, month_number, season
from lotmill.operators.encoding import Codes, learn_codes
from lotmill.operators.lookups import Lookup, join_lookups
from lotmill.operators.quantiles import QUARTILES, exact_quantiles
from lotmill.schemas import (
    AVERAGE_COLUMNS,
    LISTING_FEATURES,
    MODEL_FEATURES,
    TARGET,
    existing_columns,
    require_columns,
)
from lotmill.session import run_concurrently

_REQUIRED_COLUMNS = ("year", "selling_price", "km_driven", "brand", "model")

# Month key used to group listings with a null date; no real date maps to it.
_NULL_MONTH_SENTINEL = -(2**31) + 1


def average_prices(listings: DataFrame) -> list[Lookup]:
    """Build lookups of mean price by brand and by model, rounded to whole euros. Models are pooled across brands."""
    keys = list(AVERAGE_COLUMNS)
    totals = Lookup.of(
        listings.groupBy(keys).agg(
            F.sum(TARGET).alias("turnover"), F.count(TARGET).alias("listings")
        ),
        keys,
    )
    mean = rint(try_divide(F.sum("turnover"), F.sum("listings")))
    return [
        totals.reduced_to(
            totals.frame.groupBy(key).agg(mean.alias(AVERAGE_COLUMNS[key])), [key]
        )
        for key in keys
    ]


def segment_edges(listings: DataFrame) -> list[float | None]:
    """Return the exact price quartiles used as price segment boundaries."""
    return exact_quantiles(listings, ["selling_price"], QUARTILES.values())[
        "selling_price"
    ]


def add_usage_features(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add car age, annual mileage rounded to whole kilometres, and log mileage."""
    return df.withColumns(
        {
            "car_age": listing.car_age(settings),
            "mileage_per_year": rint(listing.mileage_per_year(settings)),
            "log_mileage": log1p("km_driven"),
        }
    )


@dataclass(frozen=True)
class Market:
    """Table-level listing statistics needed to compute features."""

    averages: list[Lookup]
    codes: Codes
    edges: list[float | None]

    @classmethod
    def of(cls, listings: DataFrame) -> "Market":
        tasks = (
            partial(func, listings)
            for func in (average_prices, learn_codes, segment_edges)
        )
        return cls(*run_concurrently(listings.sparkSession, *tasks))

    def add_features(
        self, df: DataFrame, settings: Settings = DEFAULTS, more: Sequence[Lookup] = ()
    ) -> DataFrame:
        """Add all non-calendar features to existing or new listings, and join any extra lookups in `more`."""
        enriched_df = add_usage_features(
            join_lookups(df, *self.averages, *more), settings
        )
        return self.codes.encode(enriched_df).withColumns(
            {
                "mileage_per_year": col("mileage_per_year").try_cast("bigint"),
                "log_price": log1p("selling_price"),
                "price_segment": listing.price_segment(self.edges),
                "mileage_bucket": listing.mileage_bucket(),
            }
        )


def engineer(
    listings: DataFrame, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Return the listings with all 19 features added, and the category code mapping used.

    Features derived from the date or a categorical column are skipped if that column is missing.
    """
    require_columns(listings, _REQUIRED_COLUMNS, "feature engineering")
    market, (dated_df, monthly_lookups) = run_concurrently(
        listings.sparkSession,
        lambda: Market.of(listings),
        lambda: _build_calendar_features(listings),
    )
    features_df = market.add_features(dated_df, settings, more=monthly_lookups)
    return (
        features_df.select(
            *listings.columns, *existing_columns(features_df, LISTING_FEATURES)
        ),
        market.codes.dictionary(),
    )


def _build_calendar_features(listings: DataFrame) -> tuple[DataFrame, list[Lookup]]:
    """Add month, year and season, and build lookups of monthly mean price and listing count, overall and by brand."""
    if "listing_date" not in listings.columns:
        return listings, []
    listing_date = parse_listing_date(listings)
    dated_df = listings.withColumns(
        {
            "listing_month": month(listing_date),
            "listing_year": year(listing_date),
            "listing_season": season(listing_date),
            "_month": coalesce(month_number(listing_date), lit(_NULL_MONTH_SENTINEL)),
        }
    )
    keys = ["brand", "_month"]
    totals_df = dated_df.groupBy(keys).agg(
        F.sum(TARGET).alias("turnover"), F.count(TARGET).alias("listings")
    )
    totals = Lookup.of(totals_df, keys)

    def build_stats(prefix: str, price_sum: Column, count: Column) -> list[Column]:
        mean = rint(try_divide(price_sum, count))
        return [
            mean.alias(f"{prefix}_average_price"),
            count.alias(f"{prefix}_listing_count"),
        ]

    overall_df = totals.frame.groupBy("_month").agg(
        *build_stats("monthly", F.sum("turnover"), F.sum("listings"))
    )
    by_brand_df = totals.frame.select(
        *keys, *build_stats("brand_monthly", col("turnover"), col("listings"))
    )
    return dated_df, [
        totals.reduced_to(overall_df, ["_month"]),
        totals.reduced_to(by_brand_df, keys),
    ]


def add_holdout_averages(
    listings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add brand and model average prices computed from the training set only, to avoid target leakage.

    Brands and models unseen in training fall back to the overall training mean, with
    `brand_seen` or `model_seen` set to false.
    """
    train_df = listings.filter(~listing.is_held_out(settings))
    averages, (overall_mean,) = run_concurrently(
        listings.sparkSession,
        lambda: average_prices(train_df),
        train_df.agg(rint(avg(TARGET))).first,
    )
    seen_flags = {
        f"{key}_seen": isnotnull(name) for key, name in AVERAGE_COLUMNS.items()
    }
    filled_averages = {
        name: coalesce(name, lit(overall_mean)) for name in AVERAGE_COLUMNS.values()
    }
    return join_lookups(listings, *averages).withColumns(seen_flags | filled_averages)


def filter_complete_features(listings: DataFrame) -> DataFrame:
    """Keep listings that have a price and valid inputs for every model feature."""
    has_log_mileage = col("km_driven") > -1
    return listings.filter(has_log_mileage).dropna(
        subset=existing_columns(listings, [*_REQUIRED_COLUMNS, *CATEGORIES])
    )


def build_model_examples(
    listings: DataFrame,
    settings: Settings = DEFAULTS,
    keep: Sequence[str] = ("listing_id",),
) -> DataFrame:
    """Return the model features and target price, excluding listings where any of them is undefined."""
    require_columns(listings, _REQUIRED_COLUMNS, "a price model")

    def add_average_prices() -> DataFrame:
        if settings.training_only_averages:
            return add_holdout_averages(listings, settings)
        return join_lookups(listings, *average_prices(listings))

    enriched_df, codes = run_concurrently(
        listings.sparkSession, add_average_prices, lambda: learn_codes(listings)
    )
    features_df = add_usage_features(
        codes.encode(filter_complete_features(enriched_df)), settings
    )
    return features_df.select(
        *keep, *existing_columns(features_df, MODEL_FEATURES), TARGET
    )


def examples_from_features(features_df: DataFrame) -> DataFrame:
    """Return the equivalent of `build_model_examples` from a precomputed feature table."""
    return features_df.select(
        "listing_id", *existing_columns(features_df, MODEL_FEATURES), TARGET
    ).dropna()
