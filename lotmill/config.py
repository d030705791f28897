"""Marketplace domain constants and configurable business rules."""

from dataclasses import dataclass
from datetime import date

from lotmill.errors import InputError

# Allowed values for the four categorical listing columns.
VALID_VALUES = {
    "fuel": ("Petrol", "Diesel", "CNG", "LPG", "Electric"),
    "seller_type": ("Individual", "Dealer", "Trustmark Dealer"),
    "transmission": ("Manual", "Automatic"),
    "owner": (
        "First Owner",
        "Second Owner",
        "Third Owner",
        "Fourth & Above Owner",
        "Test Drive Car",
    ),
}
CATEGORIES = tuple(VALID_VALUES)

# Placeholder for string values that cannot be derived or imputed.
UNKNOWN = "Unknown"

# Price quartile labels, in ascending order.
PRICE_SEGMENTS = ("Budget", "Economy", "Mid-Range", "Premium")

# Mileage bucket labels and their inclusive lower bounds in km.
MILEAGE_BUCKETS = {"Low": 0, "Medium": 25_000, "High": 75_000, "Very High": 150_000}

# Meteorological seasons of three months each, starting in December.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. All features are considered at every split."""

    trees: int = 100
    max_depth: int = 15
    min_rows_per_leaf: int = 2


@dataclass(frozen=True)
class CsvSettings:
    """CSV ingestion options for multiline records and columns beyond the nine in the raw schema.

    `multiline` allows line breaks in quoted fields when reading directly from files. `extra_columns` lists additional
    columns to load as (standardised name, type) pairs, with type `bigint`, `double` or `string`; cleaning imputes the
    numeric ones with their median. `keep_extras` stores all remaining fields as `name=value` in the `extras` array.
    """

    multiline: bool = False
    extra_columns: tuple[tuple[str, str], ...] = ()
    keep_extras: bool = False


@dataclass(frozen=True)
class Settings:
    """Configuration shared by all jobs.

    The current year is configured rather than read from the system clock, so reruns produce
    the same ages and valid production year range. `training_only_averages` excludes held-out
    listings from the brand and model average price features to prevent target leakage.
    The train/test split is by id or, with `random_split`, a seeded sample of `test_share` of the listings.
    `date_formats` lists the date patterns that cleaning accepts, built from yyyy, MM, dd, HH, mm and ss.
    `export_compression` is the codec for the CSV exports of the cleaned and feature tables, or "none".
    """

    current_year: int = 2024
    min_year: int = 1990
    max_km: int = 1_000_000
    iqr_multiplier: float = 1.5
    first_stand_in_day: date = date(2020, 1, 1)
    last_stand_in_day: date = date(2024, 12, 30)
    max_request_year: int = 2030
    default_market_price: float = 5000.0
    folds: int = 5
    seed: int = 42
    training_only_averages: bool = False
    random_split: bool = False
    test_share: float = 0.2
    date_formats: tuple[str, ...] = ("yyyy-MM-dd",)
    csv: CsvSettings = CsvSettings()
    forest: ForestSettings = ForestSettings()
    export_compression: str = "gzip"

    def __post_init__(self):
        if not 0 < self.test_share < 1:
            raise InputError("the test share must lie between 0 and 1")
        if self.random_split and self.training_only_averages:
            raise InputError(
                "training-only averages need the split by id, not the random one"
            )

    @property
    def max_year(self) -> int:
        """The latest valid production year. Includes next year, since those models are already on sale."""
        return self.current_year + 1


DEFAULTS = Settings()
