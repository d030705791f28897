"""Individual cleaning steps. Each step skips columns that are missing from its input.

Data-dependent steps follow a fit/transform pattern: one function computes statistics from a
table, and another applies them row by row to that table, a later batch or a stream.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    instr,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    shiftright,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import IntegralType, NumericType

from lotmill.config import CATEGORIES, DEFAULTS, UNKNOWN, VALID_VALUES, Settings
from lotmill.errors import SchemaError
from lotmill.functions.conditions import all_of, count_true
from lotmill.functions.dates import parse_listing_date, synthetic_date
from lotmill.functions.fences import Fences
from lotmill.functions.rules import range_checks, normalize_category
from lotmill.functions.text import snake_case_name, strip, tidy_name, title_case
from lotmill.operators.lookups import Lookup, join_lookups
from lotmill.operators.profiling import column_modes
from lotmill.operators.quantiles import QUARTILES, exact_quantiles
from lotmill.operators.ranking import running_totals
from lotmill.schemas import LINEAGE_COLUMNS, existing_columns
from lotmill.session import run_concurrently
from lotmill.sources.scratch import checkpoint_and_measure

NUMERIC_COLUMNS = ("year", "selling_price", "km_driven")
STRING_COLUMNS = ("brand", "model", *CATEGORIES)

ROW_NO = "row_no"
COPIES = "copies"

# A missing value after being exported as a string and then title-cased.
_NAN_TEXT = "Nan"

# Lines in the same file whose numbers differ only in these low bits share a contiguous block of row numbers.
_BLOCK_BITS = 12

FillValues = Mapping[str, float | str | None]


def standardize_column_names(df: DataFrame) -> DataFrame:
    """Rename all columns to snake case. Raises `SchemaError` if this produces duplicate names."""
    names = [snake_case_name(name) for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise SchemaError(f"several columns would be named {', '.join(duplicates)}")
    return df.toDF(*names)


def deduplicate(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns except `row_no` and lineage, keeping the earliest row and a `copies` count.

    Uses an aggregation instead of a window so that heavily duplicated listings are combined before the shuffle.
    """
    metadata_cols = (
        existing_columns(df, [ROW_NO, *LINEAGE_COLUMNS]) if ROW_NO in df.columns else []
    )
    key_cols = [name for name in df.columns if name not in (*metadata_cols, COPIES)]
    earliest_exprs = [
        (F.min(name) if name == ROW_NO else min_by(name, ROW_NO)).alias(name)
        for name in metadata_cols
    ]
    return (
        df.groupBy(*key_cols)
        .agg(*earliest_exprs, F.count("*").alias(COPIES))
        .select(*metadata_cols, *key_cols, COPIES)
    )


def with_row_no(df: DataFrame) -> DataFrame:
    """Add a `row_no` in source order if the input has lineage columns but no row number.

    The numbering has gaps, and is assigned without shuffling the listings.
    """
    if ROW_NO in df.columns or existing_columns(df, LINEAGE_COLUMNS) != list(
        LINEAGE_COLUMNS
    ):
        return df
    block_keys = ["file_id", "_block"]
    blocks_df = df.withColumn("_block", shiftright("line_no", _BLOCK_BITS))
    offsets_df = running_totals(
        checkpoint_and_measure(blocks_df.select(block_keys).distinct()),
        [],
        block_keys,
        lit(1 << _BLOCK_BITS),
    )
    joined_df = join_lookups(
        blocks_df, Lookup.of(offsets_df.drop("group_weight"), block_keys)
    )
    return joined_df.select(
        (col("weight_before") + pmod("line_no", lit(1 << _BLOCK_BITS))).alias(ROW_NO),
        *df.columns,
    )


def split_names(df: DataFrame) -> DataFrame:
    """Split `name` into title-cased `brand` (the first word) and `model` (the remainder).

    Missing parts default to Unknown. The brand of a null name and any "nan" part are null, to be imputed later.
    """
    if "name" not in df.columns:
        return df
    first_word = substring_index("_tidy", " ", 1)
    space_pos = instr("_tidy", " ")
    name_parts = {
        "brand": when(col("_tidy") == "", UNKNOWN).otherwise(first_word),
        "model": when(space_pos > 0, substr("_tidy", space_pos + 1)).otherwise(UNKNOWN),
    }
    split_df = (
        df.withColumn("_tidy", tidy_name(col("name")))
        .withColumns(name_parts)
        .drop("_tidy")
    )
    return _nan_text_as_null(split_df, list(name_parts))


def normalize_categories(df: DataFrame) -> DataFrame:
    """Trim and title-case categorical values, including invalid ones, and convert "nan" strings to null."""

    def normalize_column(name: str) -> Column:
        value = col(name)
        is_normalized = value.isin([valid.title() for valid in VALID_VALUES[name]])
        return when(is_normalized, value).otherwise(title_case(strip(value)))

    columns = existing_columns(df, CATEGORIES)
    return _nan_text_as_null(
        df.withColumns({name: normalize_column(name) for name in columns}), columns
    )


def _nan_text_as_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {name: when(col(name) != _NAN_TEXT, col(name)) for name in columns}
    )


def compute_medians(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Return each column's exact median, rounded down for integer columns, or None if it has no values."""
    return _medians_to_fill_values(
        df,
        {
            name: median
            for name, (median,) in exact_quantiles(df, columns, [0.5]).items()
        },
    )


def compute_medians_and_fences(
    listings: DataFrame, settings: Settings = DEFAULTS
) -> tuple[FillValues, Fences]:
    """Return the results of `compute_medians` and `compute_fences` from a single quantile computation."""
    quartiles = exact_quantiles(listings, NUMERIC_COLUMNS, QUARTILES.values())
    q1, _, q3 = quartiles["selling_price"]
    medians = _medians_to_fill_values(
        listings, {name: median for name, (_, median, _) in quartiles.items()}
    )
    return medians, Fences.around(q1, q3, settings.iqr_multiplier)


def _medians_to_fill_values(
    df: DataFrame, medians: Mapping[str, float | None]
) -> FillValues:
    integer_cols = [
        name for name in medians if isinstance(df.schema[name].dataType, IntegralType)
    ]
    return {
        **medians,
        **{
            name: math.floor(medians[name])
            for name in integer_cols
            if medians[name] is not None
        },
    }


def compute_modes(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> FillValues:
    """Return each column's mode, optionally weighted by `weight_col`, or Unknown if it has no values."""
    modes = column_modes(df, columns, weight_col)
    return {name: modes.get(name, UNKNOWN) for name in columns}


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names, excluding `row_no` and `copies`."""
    return [
        field.name
        for field in df.drop(ROW_NO, COPIES).schema
        if isinstance(field.dataType, NumericType)
    ]


def compute_fill_values(df: DataFrame) -> FillValues:
    """Compute fill values: medians for numeric columns, and modes for brand, model and categorical columns."""
    numeric_cols = get_numeric_columns(df)
    medians, modes = run_concurrently(
        df.sparkSession,
        lambda: compute_medians(df, numeric_cols),
        lambda: compute_modes(df, existing_columns(df, STRING_COLUMNS)),
    )
    return {**medians, **modes}


def fill_missing(
    df: DataFrame, fill_values: FillValues, count_as: str | None = None
) -> DataFrame:
    """Replace nulls with each column's fill value, optionally storing the number filled per row in `count_as`."""
    columns = [
        name
        for name in existing_columns(df, fill_values)
        if fill_values[name] is not None
    ]
    if count_as:
        df = df.withColumn(count_as, count_true(isnull(name) for name in columns))
    return df.withColumns(
        {name: coalesce(name, lit(fill_values[name])) for name in columns}
    )


def filter_valid_ranges(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Drop listings whose year, mileage or price is null or out of range."""
    checks = range_checks(settings)
    return df.filter(all_of(checks[name] for name in existing_columns(df, checks)))


def compute_fences(df: DataFrame, settings: Settings = DEFAULTS) -> Fences:
    """Compute the IQR outlier fences for `selling_price`."""
    if "selling_price" not in df.columns:
        return Fences()
    q1, q3 = exact_quantiles(df, ["selling_price"], [0.25, 0.75])["selling_price"]
    return Fences.around(q1, q3, settings.iqr_multiplier)


def cap_prices(df: DataFrame, fences: Fences) -> DataFrame:
    """Clip outlier prices to the fences."""
    return df.withColumns(
        {
            name: fences.clip(col(name))
            for name in existing_columns(df, ["selling_price"])
        }
    )


def compute_category_replacements(
    df: DataFrame, weight_col: str | None = None
) -> dict[str, str]:
    """Return each categorical column's most frequent valid value, if any, after normalizing spelling."""
    columns = existing_columns(df, CATEGORIES)
    return column_modes(
        df.withColumns({name: normalize_category(name) for name in columns}),
        columns,
        weight_col,
    )


def fix_categories(
    df: DataFrame, replacements: Mapping[str, str], count_as: str | None = None
) -> DataFrame:
    """Map categorical values to their canonical spelling, and invalid values to their column's replacement.

    Nulls are preserved, as are invalid values in columns without a replacement. `count_as` stores the
    number of values replaced per row, excluding those that only had their spelling normalized.
    """
    columns = existing_columns(df, CATEGORIES)
    normalized_df = df.withColumns(
        {f"_valid_{name}": normalize_category(name) for name in columns}
    )
    is_invalid = {name: isnotnull(name) & isnull(f"_valid_{name}") for name in columns}
    if count_as:
        normalized_df = normalized_df.withColumn(
            count_as,
            count_true(is_invalid[name] for name in columns if name in replacements),
        )
    corrected_exprs = {
        name: coalesce(
            f"_valid_{name}", when(is_invalid[name], replacements.get(name)), name
        )
        for name in columns
    }
    return normalized_df.withColumns(corrected_exprs).drop(
        *(f"_valid_{name}" for name in columns)
    )


def impute_dates(
    df: DataFrame, key_col: str = ROW_NO, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add `parsed_date` and use it as `listing_date`, falling back to a synthetic date derived from `key_col`."""
    fallback_date = synthetic_date(
        col(key_col),
        settings.first_stand_in_day,
        settings.last_stand_in_day,
        settings.seed,
    )
    parsed_df = df.withColumn(
        "parsed_date", parse_listing_date(df, settings.date_formats)
    )
    return parsed_df.withColumn("listing_date", coalesce("parsed_date", fallback_date))
