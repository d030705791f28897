"""Cleaning pipelines for bulk deliveries and incremental listings."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from lotmill.config import CATEGORIES, DEFAULTS, Settings
from lotmill.functions.conditions import all_of, is_true, count_true
from lotmill.functions.dates import parse_listing_date
from lotmill.functions.fences import Fences
from lotmill.functions.rules import range_checks, range_violations
from lotmill.operators import cleaning, routing
from lotmill.operators.cleaning import (
    COPIES,
    NUMERIC_COLUMNS,
    ROW_NO,
    STRING_COLUMNS,
    FillValues,
)
from lotmill.operators.ranking import key_block_id, number_by_key, number_rows
from lotmill.schemas import LISTING, existing_columns
from lotmill.session import run_concurrently
from lotmill.sources.scratch import SizedFrame, materialize, checkpoint_and_measure

_RANGE_STEPS = {"year": "years", "km_driven": "mileage", "selling_price": "prices"}
_NAME_COLUMNS = ("brand", "model")


@dataclass(frozen=True)
class CleaningStatistics:
    """Statistics computed from one table and used to clean incoming listings.

    They are applied row by row, so cleaning works on streams and results do not depend on batch boundaries.
    """

    fills: FillValues
    fences: Fences
    replacements: Mapping[str, str]

    @classmethod
    def of_stored(
        cls, listings: DataFrame, settings: Settings = DEFAULTS
    ) -> "CleaningStatistics":
        """Compute statistics from listings that have already been cleaned."""
        (medians, fences), modes = run_concurrently(
            listings.sparkSession,
            lambda: cleaning.compute_medians_and_fences(listings, settings),
            lambda: cleaning.compute_modes(listings, STRING_COLUMNS),
        )
        return cls(
            {**medians, **modes}, fences, {name: modes[name] for name in CATEGORIES}
        )

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> "CleaningStatistics":
        return cls(
            document["fills"], Fences(**document["fences"]), document["replacements"]
        )

    def to_document(self) -> dict[str, Any]:
        return asdict(self)

    def believable(self, df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
        """Impute missing numeric values and return the rows that pass the range checks."""
        return cleaning.filter_valid_ranges(self._with_numbers(df), settings)

    def clean(self, df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
        """Clean and return the rows that pass the range checks. Unparseable dates are left null."""
        corrected_df = cleaning.fix_categories(
            cleaning.split_names(self.believable(df, settings)), self.replacements
        )
        filled_df = cleaning.fill_missing(
            corrected_df, {**self.fills, **self.replacements}
        )
        capped_df = cleaning.cap_prices(filled_df, self.fences)
        return capped_df.withColumn(
            "listing_date", parse_listing_date(df, settings.date_formats)
        )

    def dropped(self, df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
        """Return the rows that `clean` rejects, with their original values and rejection `reasons`."""
        filled_df = self._with_numbers(df.withColumn("_arrival", struct("*")))
        return routing.filter_rejected(filled_df, range_violations(settings)).select(
            "_arrival.*", "reasons"
        )

    def _with_numbers(self, df: DataFrame) -> DataFrame:
        return cleaning.fill_missing(
            df, {name: self.fills[name] for name in NUMERIC_COLUMNS}
        )


class _CleaningStep(NamedTuple):
    """A cleaning step, with its filter predicate and per-row count of changed values."""

    name: str
    keeps: Column
    changes: Column


class DeliveryCleaner:
    """Cleans a bulk delivery using statistics computed from that delivery.

    Deduplication, string normalization and date parsing run once and are materialized in a scratch table. Medians
    and fences scan only numeric columns; all other statistics and counts come from one grouping-sets aggregation.
    Deduplication compares all content columns; pass `keep` to retain only a subset of columns afterwards.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        settings: Settings = DEFAULTS,
        keep: tuple[str, ...] | None = None,
    ):
        self._settings = settings
        deduplicated_df = cleaning.deduplicate(
            cleaning.standardize_column_names(raw_df)
        )
        normalized_df = cleaning.normalize_categories(
            cleaning.split_names(deduplicated_df)
        )
        parsed_df = normalized_df.withColumn(
            "listing_date", parse_listing_date(normalized_df, settings.date_formats)
        )
        self._distinct = materialize(
            parsed_df.select(*existing_columns(parsed_df, keep), COPIES)
            if keep
            else parsed_df
        )

    @cached_property
    def _medians(self) -> FillValues:
        """Medians of the deduplicated rows, computed before range filtering."""
        return cleaning.compute_medians(
            self._distinct, cleaning.get_numeric_columns(self._distinct)
        )

    @cached_property
    def _plausible(self) -> DataFrame:
        filled_df = cleaning.fill_missing(self._distinct.drop(COPIES), self._medians)
        return cleaning.filter_valid_ranges(filled_df, self._settings)

    @cached_property
    def _fences(self) -> Fences:
        return cleaning.compute_fences(self._plausible, self._settings)

    @cached_property
    def _census(self) -> SizedFrame:
        """Row counts (`_rows`) by brand and model, by block of valid rows, and by cleaning outcome, from one scan.

        An outcome is a row's categories plus each step's effect on it. Columns outside a grouping set are null.
        """
        df = cleaning.fill_missing(
            self._distinct, self._medians, count_as="_numbers_filled"
        )
        checks = range_checks(self._settings)
        name_cols = existing_columns(df, _NAME_COLUMNS)
        range_flags = {
            f"_believable_{name}": is_true(checks[name])
            for name in existing_columns(df, checks)
        }
        audit_exprs = {
            **range_flags,
            "_survives": all_of(range_flags.values()),
            "_names_filled": count_true(map(isnull, name_cols)),
            "_undated": count_true(map(isnull, existing_columns(df, ["listing_date"]))),
        }
        if "selling_price" in df.columns:
            audit_exprs["_capped"] = self._fences.excludes(col("selling_price"))
        df = df.withColumns(audit_exprs)
        grouping_sets = [
            [*existing_columns(df, CATEGORIES), "_numbers_filled", *audit_exprs]
        ]
        if name_cols:
            grouping_sets.append(name_cols)
        if ROW_NO in df.columns:
            df = df.withColumn("_block", when(col("_survives"), key_block_id(ROW_NO)))
            grouping_sets.append(["_block"])
        grouped = df.groupingSets(
            grouping_sets,
            *(name for grouping_set in grouping_sets for name in grouping_set),
        )
        return checkpoint_and_measure(
            grouped.agg(count("*").alias("_rows"), F.sum(COPIES).alias(COPIES))
        )

    @cached_property
    def statistics(self) -> CleaningStatistics:
        """Fill values, plus the price fences and valid category modes of the rows that pass the range checks."""
        counts_df = self._census.frame
        modes = cleaning.compute_modes(
            counts_df, existing_columns(counts_df, STRING_COLUMNS), "_rows"
        )
        replacements = cleaning.compute_category_replacements(
            cleaning.fill_missing(counts_df.filter("_survives"), modes), "_rows"
        )
        return CleaningStatistics(
            {**self._medians, **modes}, self._fences, replacements
        )

    def survivors(self) -> DataFrame:
        """Return valid rows with nulls imputed, prices capped and categories corrected. Unparseable dates are null."""
        return self._corrected(self._plausible)

    def listings(self) -> DataFrame:
        """Return cleaned rows with dates imputed and IDs assigned in delivery order, falling back to content order."""
        numbered_df = self._numbered(self._plausible.drop("listing_id"))
        key_col = ROW_NO if ROW_NO in numbered_df.columns else "listing_id"
        dated_df = cleaning.impute_dates(
            self._corrected(numbered_df), key_col, self._settings
        )
        return dated_df.select(
            *existing_columns(dated_df, LISTING),
            *(name for name in dated_df.columns if name not in LISTING),
        )

    def _numbered(self, valid_df: DataFrame) -> DataFrame:
        if ROW_NO not in valid_df.columns:
            return number_rows(
                cleaning.fill_missing(valid_df, self.statistics.fills),
                valid_df.columns,
                "listing_id",
            )
        block_sizes = replace(
            self._census, frame=self._census.frame.select("_block", "_rows").dropna()
        )
        return number_by_key(valid_df, ROW_NO, "listing_id", block_sizes)

    def _corrected(self, df: DataFrame) -> DataFrame:
        stats = self.statistics
        filled_df = cleaning.fill_missing(
            df,
            {name: stats.fills[name] for name in existing_columns(df, STRING_COLUMNS)},
        )
        return cleaning.fix_categories(
            cleaning.cap_prices(filled_df, stats.fences), stats.replacements
        )

    def step_counts(self) -> list[dict[str, Any]]:
        """Return the counts of input rows, output rows, changed rows and changed values for each step, in order."""
        outcomes_df, steps = self._traced()

        def weighted_sum(expr: Column) -> Column:
            return zeroifnull(F.sum(expr.cast("bigint") * col("_rows")))

        is_retained, agg_exprs = lit(True), []
        for step in steps:
            is_retained &= step.keeps
            changes = when(is_retained, step.changes)
            agg_exprs.append(
                array(
                    weighted_sum(is_retained),
                    weighted_sum(changes > 0),
                    weighted_sum(changes),
                )
            )
        rows_in, *totals = outcomes_df.agg(
            zeroifnull(F.sum(COPIES)), *agg_exprs
        ).first()
        counts = []
        for step_no, (step, (rows_out, rows_changed, values_changed)) in enumerate(
            zip(steps, totals), start=1
        ):
            counts.append(
                {
                    "step_no": step_no,
                    "step": step.name,
                    "rows_in": rows_in,
                    "rows_out": rows_out,
                    "rows_changed": rows_changed,
                    "values_changed": values_changed,
                }
            )
            rows_in = rows_out
        return counts

    def _traced(self) -> tuple[DataFrame, list[_CleaningStep]]:
        """Apply the string cleaning steps to the aggregated outcomes and return them with all applicable steps."""
        keep_all = lit(True)
        no_changes = lit(0)
        stats = self.statistics
        outcomes_df = self._census.frame.filter(isnotnull("_survives"))
        category_cols = existing_columns(outcomes_df, CATEGORIES)
        steps = [
            _CleaningStep("duplicates", keep_all, no_changes),
            _CleaningStep("fill_numbers", keep_all, col("_numbers_filled")),
        ]
        if existing_columns(outcomes_df, STRING_COLUMNS):
            outcomes_df = cleaning.fill_missing(
                outcomes_df,
                {name: stats.fills[name] for name in category_cols},
                count_as="_filled",
            )
            steps.append(
                _CleaningStep(
                    "fill_texts", keep_all, col("_names_filled") + col("_filled")
                )
            )
        range_cols = existing_columns(self._distinct, _RANGE_STEPS)
        steps += [
            _CleaningStep(_RANGE_STEPS[name], col(f"_believable_{name}"), no_changes)
            for name in range_cols
        ]
        if "selling_price" in range_cols:
            steps.append(
                _CleaningStep("cap_prices", keep_all, col("_capped").cast("int"))
            )
        if category_cols:
            outcomes_df = cleaning.fix_categories(
                outcomes_df, stats.replacements, count_as="_replaced"
            )
            steps.append(_CleaningStep("categories", keep_all, col("_replaced")))
        steps.append(_CleaningStep("dates", keep_all, col("_undated")))
        return outcomes_df, steps
