"""Parse the lines of delivered CSV files, each with its own header, into typed raw listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_position,
    array_size,
    col,
    concat,
    count_if,
    explode,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from lotmill.config import CsvSettings
from lotmill.errors import SchemaError
from lotmill.functions.conditions import is_true
from lotmill.functions.delimited import split_fields, unquote
from lotmill.functions.numbers import parse_decimal, parse_whole
from lotmill.functions.text import snake_case, snake_case_name
from lotmill.operators.lookups import Lookup, join_lookups
from lotmill.schemas import LISTING, LINEAGE_COLUMNS, RAW_LISTING

# Strings that source files use to represent a missing value.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

EXTRAS = "extras"

_RESERVED_COLUMNS = (
    "",
    *LISTING,
    *LINEAGE_COLUMNS,
    EXTRAS,
    "row_no",
    "source_file",
    "copies",
    "parsed_date",
    "batch",
)
_BYTE_ORDER_MARK = r"^\x{FEFF}"
_NUMBER_PARSERS = {"bigint": parse_whole, "double": parse_decimal}


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line into `raw_names` and standardised `names`; null if it is empty or malformed."""
    header_line_lookup = Lookup.of(
        lines.groupBy("file_id").agg(F.min("line_no").alias("header_line_no")),
        ["file_id"],
    )
    first_lines_df = join_lookups(
        lines.select("file_id", "line_no", "line"), header_line_lookup
    ).filter("line_no = header_line_no")
    bom_stripped_df = first_lines_df.withColumn(
        "header", regexp_replace("line", _BYTE_ORDER_MARK, "")
    )
    fields = split_fields(nullif("header", lit("")))
    headers_df = bom_stripped_df.select(
        "file_id", "header_line_no", transform(fields, unquote).alias("raw_names")
    )
    return headers_df.withColumn("names", transform("raw_names", snake_case))


def audit_headers(lines: DataFrame) -> DataFrame:
    """Return one row per header field with its load status and the columns missing from its file."""
    missing_columns = array_except(lit(sorted(RAW_LISTING)), "names")
    fields_df = parse_file_headers(lines).select(
        "*", posexplode("raw_names").alias("index", "raw_name")
    )
    position = col("index") + 1
    name = get("names", "index")
    status = (
        when(~name.isin(*RAW_LISTING), "unknown")
        .when(array_position("names", name) < position, "repeated")
        .otherwise("used")
    )
    return fields_df.select(
        "file_id",
        position.alias("position"),
        "raw_name",
        name.alias("column_name"),
        status.alias("status"),
        missing_columns.alias("missing_columns"),
    )


class ParsedFiles:
    """CSV data lines, each joined with the column layout declared by its file's header.

    Layouts are joined as a lookup and lines are parsed in their input partitions, so a large file is
    never shuffled into a single task. All columns of `lines` except `line` are passed through to the results.
    """

    def __init__(self, lines: DataFrame, csv: CsvSettings = CsvSettings()):
        self._keys = [name for name in lines.columns if name != "line"]
        self._columns = _declared_columns(csv)
        self._keep_extras = csv.keep_extras
        names = col("names")

        def get_extra_name(name: Column, index: Column) -> Column:
            return when(
                ~name.isin(*self._columns) & (array_position(names, name) == index + 1),
                name,
            ).otherwise("")

        layouts_df = parse_file_headers(lines).select(
            "file_id",
            "header_line_no",
            array_size(names).alias("header_width"),
            *(
                (array_position(names, name) - 1).cast("int").alias(f"{name}_at")
                for name in self._columns
            ),
            *(
                [array_join(transform(names, get_extra_name), ",").alias("extra_names")]
                if csv.keep_extras
                else []
            ),
        )
        self._is_data = col("line_no") > col("header_line_no")
        self._has_text = self._is_data & (col("line") != "")
        # Use a generator so each line is split once. Spark inlines a plain column's expression into every filter on it.
        fields = explode(array(split_fields(col("line"))))
        self._lines = join_lookups(
            lines, Lookup.of(layouts_df, ["file_id"])
        ).withColumn("fields", fields)
        self._fields_lacking = col("header_width") - array_size("fields")

    def listings(self) -> DataFrame:
        """Return one typed row per well-formed line. Missing trailing fields are null."""
        valid_df = self._lines.filter(
            self._has_text & is_true(self._fields_lacking >= 0)
        )
        raw_fields_df = valid_df.select(
            *self._keys,
            *(
                unquote(get("fields", f"{name}_at")).alias(name)
                for name in self._columns
            ),
            *([_collect_extras().alias(EXTRAS)] if self._keep_extras else []),
        )
        return raw_fields_df.withColumns(
            {
                name: _parse_field(col(name), sql_type)
                for name, sql_type in self._columns.items()
            }
        )

    def malformed(self) -> DataFrame:
        """Return the raw lines that cannot be loaded, with the rejection `reason`."""
        reason = (
            when(isnull("header_width"), "unusable_header")
            .when(isnull(self._fields_lacking), "broken_quoting")
            .otherwise("too_many_fields")
        )
        malformed_df = self._lines.filter(
            self._has_text & ~is_true(self._fields_lacking >= 0)
        )
        return malformed_df.select(*self._keys, "line", reason.alias("reason"))

    def ledger(self, *extra_aggs: Column) -> DataFrame:
        """Return one row per file with its data line counts by outcome, plus any `extra_aggs` over its lines."""
        missing_field_count = when(self._has_text, self._fields_lacking)
        return self._lines.groupBy("file_id").agg(
            count_if(self._is_data).alias("data_lines"),
            count_if(self._is_data & ~self._has_text).alias("empty_lines"),
            count_if(self._has_text & ~is_true(missing_field_count >= 0)).alias(
                "malformed_lines"
            ),
            count_if(missing_field_count >= 0).alias("loaded_rows"),
            count_if(missing_field_count > 0).alias("short_lines"),
            *extra_aggs,
        )


def _declared_columns(csv: CsvSettings) -> dict[str, str]:
    for name, sql_type in csv.extra_columns:
        if (
            name in _RESERVED_COLUMNS
            or name != snake_case_name(name)
            or sql_type not in ("string", *_NUMBER_PARSERS)
        ):
            raise SchemaError(f"an extra column cannot be {name} {sql_type}")
    return {**RAW_LISTING, **dict(csv.extra_columns)}


def _collect_extras() -> Column:
    """Collect a line's undeclared fields into a sorted array of `name=value` strings."""

    def format_entry(name: Column, field: Column) -> Column:
        return when(
            name != "", concat(name, lit("="), _parse_field(unquote(field), "string"))
        )

    return sort_array(
        array_compact(zip_with(split("extra_names", ","), "fields", format_entry))
    )


def _parse_field(text: Column, sql_type: str) -> Column:
    if sql_type in _NUMBER_PARSERS:
        return _NUMBER_PARSERS[sql_type](text)
    return when(~text.isin(*MISSING_MARKERS), text)
