"""Row-level features derived from a listing's columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, pmod, when

from lotmill.config import MILEAGE_BUCKETS, PRICE_SEGMENTS, Settings
from lotmill.functions.numbers import clip_lower


def years_since_production(settings: Settings) -> Column:
    """Return the current year minus the production year; negative for next year's models."""
    return settings.current_year - col("year").cast("bigint")


def car_age(settings: Settings) -> Column:
    """Return years since production, clipped to a minimum of 0."""
    return clip_lower(years_since_production(settings), 0)


def mileage_per_year(settings: Settings) -> Column:
    """Return kilometres per year of age, unrounded. New cars are treated as one year old."""
    return col("km_driven") / clip_lower(years_since_production(settings), 1)


def mileage_bucket() -> Column:
    """Return the mileage bucket label, using inclusive lower bounds; null for negative mileage."""
    mileage = col("km_driven")
    return coalesce(
        *(
            when(mileage >= lower, label)
            for label, lower in reversed(MILEAGE_BUCKETS.items())
        )
    )


def price_segment(edges: Sequence[float | None]) -> Column:
    """Return the price segment, using `edges` as inclusive upper bounds so equal prices share a segment."""
    price = col("selling_price")
    return coalesce(
        *(
            when(price <= edge, label)
            for label, edge in zip(PRICE_SEGMENTS, [*edges, float("inf")])
        )
    )


def fold_number(settings: Settings) -> Column:
    """Return the cross-validation fold. It is derived from the listing id, so it is stable across runs."""
    return pmod("listing_id", lit(settings.folds)).cast("int")


def is_held_out(settings: Settings) -> Column:
    """Return whether the listing belongs to the held-out test set."""
    return fold_number(settings) == 0
