"""Parser edge-case tests. The oversized and malformed request bodies are synthetic."""

from datetime import date

from lotmill.functions.dates import parse_day
from lotmill.functions.numbers import parse_whole
from lotmill.functions.text import title_case
from lotmill.operators.requests import parse_bodies
from lotmill.plans import cleaning, scoring
from tests.support import at, evaluate_column_function, frame, get_physical_plan, rows

CAR = '"year":2018,"fuel":"Petrol","transmission":"Manual","seller_type":"Dealer","\\u006fwner":"First Owner"'


def test_parse_bodies_allows_oversized_ignored_fields_and_parses_numbers_exactly(spark):
    nested_array = "[" * 20_000 + "]" * 20_000
    cases = [
        ('"km_driven":5,"x":' + "9" * 1200, "valid", 5),
        (f'"km_driven":5,"x":{nested_array}', "valid", 5),
        (
            f'"{"n" * 60_000}":{{"km_driven":6,"y":[{{}},null]}},"km_driven":5',
            "valid",
            5,
        ),
        ('"km_driven":9007199254740993e0', "valid", 9007199254740993),
        ('"km_driven":5.' + "0" * 1200, "valid", 5),
        ('"km_driven":0e99999999999999999999', "valid", 0),
        ('"km_driven":5.' + "0" * 40 + "1", "invalid", None),
        ('"km_driven":1e-400', "invalid", None),
        ('"km_driven":1e19', "invalid", None),
        (f'"km_driven":{nested_array}', "invalid", None),
        (f'"km_driven":5,"x":{nested_array}]', "malformed", None),
        ('"km_driven":5e0,', "malformed", None),
        ('"km_driven":5e0,"x":[1,]', "malformed", None),
        ('"km_driven":05e0', "malformed", None),
        ('"km_driven":5e0} {', "malformed", None),
    ]
    bodies = [
        {"body_id": n, "received_at": at(0), "body": f"{{{CAR},{case[0]}}}"}
        for n, case in enumerate(cases)
    ]
    parsed_df = parse_bodies(frame(spark, "request_bodies", bodies))
    assert rows(parsed_df, "body_id", "status", "km_driven") == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]


def test_integers_in_scientific_notation_are_parsed_exactly(spark):
    cases = {
        "9007199254740993e0": 9007199254740993,
        "20180E-1": 2018,
        "-0.0e-9": 0,
        "1e-400": None,
        "1e999999999": None,
    }
    assert evaluate_column_function(spark, parse_whole, list(cases)) == list(
        cases.values()
    )


def test_title_case_handles_multi_character_case_mapping(spark):
    assert evaluate_column_function(spark, title_case, ["ŉa ŉ"]) == ["ŉa ŉ".title()]


def test_parse_day_requires_exact_format_match(spark):
    date_strings = [
        "29/02/2024",
        "2024-02-29 23:59:59",
        "2024-02-29 24:00:00",
        "1/2/2024",
        "00000101",
        "20230229",
    ]
    actual = evaluate_column_function(
        spark, lambda text: parse_day(text, cleaning.SOURCE_DATE_FORMATS), date_strings
    )
    assert actual == [date(2024, 2, 29)] * 2 + [None] * 4


def test_request_and_price_filters_are_pushed_down(spark, small_dir):
    assert "GreaterThan(selling_price,0.0)" in get_physical_plan(
        cleaning.cap_price_outliers(spark, small_dir)
    )
    assert "GreaterThanOrEqual(year,1990)" in get_physical_plan(
        scoring.build_request_features(spark, small_dir)
    )
