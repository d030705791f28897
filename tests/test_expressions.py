import csv
import random
from datetime import date

from pyspark.sql.functions import size, transform

from lotmill.functions import dates, numbers, text
from lotmill.functions.delimited import split_fields, unquote
from tests.support import at, evaluate_column_function


def random_texts(alphabet, count=3000):
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(count)]


def assert_maps(spark, function, expected, sql_type="string"):
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, function, list(expected), sql_type),
            )
        )
        == expected
    )


def test_title_case_capitalizes_each_letter_sequence(spark):
    names = {
        "arvel-doss": "Arvel-Doss",
        "4x4 pickup": "4X4 Pickup",
        "ZR-Q": "Zr-Q",
        "o'neil": "O'Neil",
        "a_b": "A_B",
    }
    assert_maps(spark, text.title_case, {**names, "": "", None: None})


def test_title_case_matches_python_str_title(spark):
    inputs = random_texts("aZ éÉßǆﬁяЯ星1-'\t\n\U0001f697")
    assert evaluate_column_function(spark, text.title_case, inputs) == [
        value.title() for value in inputs
    ]


def test_tidy_name_is_consistent_with_and_without_fast_path(spark):
    names = random_texts("AAbbé÷É  -.7\t ")
    expected = [" ".join(name.strip().split(maxsplit=1)).title() for name in names]
    assert evaluate_column_function(spark, text.tidy_name, names) == expected


def test_strip_removes_only_unicode_whitespace(spark):
    assert_maps(
        spark, text.strip, {" \t a b　\u0085": "a b", "​a\u001f": "​a\u001f", " ": ""}
    )


def test_snake_case_is_consistent_for_values_and_column_names(spark):
    names = {
        "Car Name": "car_name",
        " Selling-Price *": "selling_price",
        "KM__driven": "km_driven",
        "€": "",
    }
    assert_maps(spark, text.snake_case, names)
    assert {name: text.snake_case_name(name) for name in names} == names


def test_position_in(spark):
    assert_maps(
        spark,
        lambda value: text.position_in(value, ["a", "b"]),
        {"a": 0, "b": 1, "B": None, None: None},
    )
    assert_maps(spark, lambda value: text.position_in(value, []), {"a": None})


def test_csv_fields_round_trip(spark):
    class Echo:
        write = str

    fields = random_texts('a ,"\\é')
    records = [fields[start : start + 3] for start in range(0, len(fields), 3)]
    lines = [csv.writer(Echo, lineterminator="").writerow(record) for record in records]
    assert (
        evaluate_column_function(
            spark, lambda line: transform(split_fields(line), unquote), lines
        )
        == records
    )


def test_split_fields_returns_null_for_malformed_quoting(spark):
    assert_maps(
        spark,
        split_fields,
        dict.fromkeys(['"open', 'a"b', '"a"b', 'a, "b"', '"a""', '"']),
    )


def test_split_fields_handles_very_long_lines(spark):
    line = '"' + 'a""b,' * 200_000 + '",' + '"x",' * 50_000
    assert evaluate_column_function(
        spark, lambda value: size(split_fields(value)), [line]
    ) == [50_002]


def test_ties_round_to_even(spark):
    assert_maps(
        spark,
        lambda value: numbers.round_half_even(value, 0),
        {0.5: 0, 2.5: 2, 3.5: 4, -2.5: -2},
        "double",
    )
    assert_maps(
        spark,
        lambda value: numbers.round_half_even(value, 2),
        {0.125: 0.12, 0.375: 0.38},
        "double",
    )


def test_decimals_are_parsed_strictly(spark):
    rejected = dict.fromkeys(
        ["7,450", "88000 km", "NaN", "Infinity", "1d", "0x10", "", ".", "\t1", "1\n"]
    )
    assert_maps(
        spark,
        numbers.parse_decimal,
        {" -1.5e2 ": -150, "+.5": 0.5, "5.": 5, **rejected},
    )


def test_integer_parsing_preserves_64_bit_precision(spark):
    accepted = {
        "2018": 2018,
        " +2018.00 ": 2018,
        "2.018e3": 2018,
        str(2**63 - 1): 2**63 - 1,
    }
    assert_maps(
        spark,
        numbers.parse_whole,
        {**accepted, **dict.fromkeys(["2018.5", str(2**63), "1e30", "1f"])},
    )


def test_parse_day_accepts_only_valid_iso_dates_by_default(spark):
    rejected = dict.fromkeys(
        [
            "2023-02-29",
            "2024-1-5",
            " 2024-01-05",
            "2024-01-05T00",
            "0000-01-01",
            "bad",
            None,
        ]
    )
    assert_maps(spark, dates.parse_day, {"2024-02-29": date(2024, 2, 29), **rejected})


def test_month_number_converts_to_year_month_label(spark):
    labels = {
        date(1969, 12, 31): "1969-12",
        date(2024, 1, 1): "2024-01",
        date(987, 6, 5): "0987-06",
        None: None,
    }
    assert_maps(
        spark, lambda day: dates.month_label(dates.month_number(day)), labels, "date"
    )


def test_seasons(spark):
    actual = evaluate_column_function(
        spark, dates.season, [date(2024, month, 1) for month in range(1, 13)], "date"
    )
    assert actual == ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + [
        "Autumn"
    ] * 3 + ["Winter"]


def test_day_boundary_is_midnight_utc(spark):
    assert_maps(
        spark,
        dates.utc_day,
        {at(-0.001): date(2024, 11, 30), at(0): date(2024, 12, 1)},
        "timestamp",
    )
