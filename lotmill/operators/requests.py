"""Parse and validate price estimate requests, and derive their model features."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_json,
    is_variant_null,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    log1p,
    nullif,
    schema_of_variant,
    try_divide,
    when,
    window,
)

from lotmill.config import DEFAULTS, Settings
from lotmill.functions import listing
from lotmill.functions.conditions import any_of
from lotmill.functions.json_bodies import needs_normalization, normalize_json
from lotmill.functions.numbers import parse_whole
from lotmill.functions.rules import is_valid, rejection_reasons, request_violations
from lotmill.functions.text import normalize_for_matching, labels_where
from lotmill.operators import routing
from lotmill.operators.encoding import scoring_code
from lotmill.operators.profiling import stack_records
from lotmill.schemas import AVERAGE_COLUMNS, ENCODED_COLUMNS, REQUEST_FIELDS, to_ddl

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_bodies(bodies: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse each JSON body and classify it as valid (with typed fields), invalid (with `bad_fields`) or malformed."""
    values = {name: col("json")[name] for name in REQUEST_FIELDS}
    strings_df = _with_json_fields(bodies).withColumns(
        {name: value.try_cast("string") for name, value in values.items()}
    )
    typed_df = strings_df.withColumns(
        {
            name: _decode_json_value(values[name], col(name), sql_type)
            for name, sql_type in REQUEST_FIELDS.items()
        }
    )
    is_present = {
        name: value.isNotNull() & ~is_variant_null(value)
        for name, value in values.items()
    }
    violations = {
        name: is_present[name] & isnull(name) for name in sorted(REQUEST_FIELDS)
    }
    for (name, _), condition in request_violations(settings).items():
        violations[name] |= condition
    is_object = isnotnull("json")
    status = (
        when(~is_object, "malformed")
        .when(array_size("bad_fields") > 0, "invalid")
        .otherwise("valid")
    )
    validated_df = typed_df.withColumn(
        "bad_fields",
        labels_where(
            {name: is_object & condition for name, condition in violations.items()}
        ),
    )
    fields = [
        when(col("status") == "valid", col(name)).alias(name) for name in REQUEST_FIELDS
    ]
    return validated_df.withColumn("status", status).select(
        "body_id", "status", "bad_fields", *fields
    )


def _with_json_fields(bodies: DataFrame) -> DataFrame:
    """Add a `json` struct of the request fields as variants, or null unless the body is exactly one JSON object.

    Spark's JSON parsers ignore anything after the first value. To detect trailing content, the body is
    parsed once wrapped in an object and once in an array, since no trailing text is valid in both.
    """
    schema = f"request struct<{to_ddl(dict.fromkeys(REQUEST_FIELDS, 'variant'))}>, unreadable string"
    parsed_object = from_json(
        concat(lit('{"request":'), "body", lit("}")), schema, _STANDARD_JSON
    )
    array_length = json_array_length(concat(lit("["), "body", lit("]")))
    is_single_value = isnull("_parsed.unreadable") & (array_length == 1)
    should_normalize = needs_normalization(col("body"))
    normalized_df = bodies.filter(~should_normalize).union(
        bodies.filter(should_normalize).withColumn(
            "body", normalize_json(col("body"), REQUEST_FIELDS)
        )
    )
    parsed_df = normalized_df.withColumn("_parsed", parsed_object)
    return parsed_df.withColumn(
        "json", when(is_single_value, col("_parsed.request"))
    ).drop("_parsed")


def _decode_json_value(value: Column, text: Column, sql_type: str) -> Column:
    """Decode a variant as a string or integer from its text form, returning null on a type mismatch."""
    is_string = schema_of_variant(value) == "STRING"
    if sql_type == "string":
        return when(is_string, text)
    return when(~is_string | text.rlike(r"^[0-9]+\z"), parse_whole(text))


def valid_requests(requests: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return valid requests, using simple filters that allow predicate pushdown. A null field is itself a violation."""
    return requests.filter(
        reduce(
            and_, (~violation for violation in request_violations(settings).values())
        )
    )


def rejected_requests(requests: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the requests that fail validation, with their rejection `reasons`."""
    return routing.filter_rejected(requests, rejection_reasons(settings))


def add_request_features(
    requests: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add row-level model features to valid requests.

    Unlike listing features, age may be negative, yearly mileage is not rounded, both price
    averages use a fixed default, and categories are encoded with their scoring codes.
    """
    default_price = lit(float(settings.default_market_price))
    return requests.withColumns(
        {
            "car_age": listing.years_since_production(settings),
            "mileage_per_year": listing.mileage_per_year(settings),
            "log_mileage": log1p("km_driven"),
            **dict.fromkeys(AVERAGE_COLUMNS.values(), default_price),
            **{
                feature: scoring_code(col(name), name)
                for name, feature in ENCODED_COLUMNS.items()
            },
        }
    )


def count_request_issues(
    requests: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count requests per issue, covering both violations that cause rejection and unknown categories."""
    violations = request_violations(settings)
    warnings = {(name, "unknown_value"): ~is_valid(name) for name in ENCODED_COLUMNS}
    records = [
        {
            "field": field,
            "problem": issue,
            "requests": count_if(condition),
            "share": try_divide(count_if(condition), count("*")),
            "rejects": (field, issue) in violations,
        }
        for (field, issue), condition in {**violations, **warnings}.items()
    ]
    return requests.select(stack_records(records))


def hourly_demand(requests: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count total and valid requests per UTC hour and normalized brand. Supports batch and streaming input."""
    brand_key = coalesce(
        nullif(normalize_for_matching(col("brand")), lit("")), lit("unknown")
    )
    is_valid_request = ~any_of(request_violations(settings).values())
    hourly_df = requests.groupBy(
        window("requested_at", "1 hour"), brand_key.alias("brand_key")
    ).agg(
        count("*").alias("requests"),
        count_if(is_valid_request).alias("valid_requests"),
        avg(when(is_valid_request, col("km_driven"))).alias("avg_km"),
    )
    return hourly_df.select(
        col("window.start").alias("hour_start"),
        "brand_key",
        "requests",
        "valid_requests",
        "avg_km",
    )
