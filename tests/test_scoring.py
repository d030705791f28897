"""Tests for request parsing and scoring. The malformed request bodies are synthetic."""

import json
import re
from decimal import Decimal
from statistics import median

import pytest

from lotmill import ForestSettings, Settings
from lotmill.errors import MissingInputError
from lotmill.operators.requests import add_request_features, parse_bodies
from lotmill.plans import scoring
from lotmill.schemas import MODEL_FEATURES, REQUEST_FIELDS
from lotmill.streaming.requests import stream_score_requests
from tests.support import add_parquet_file, at, frame, read_records, request, rows

WEIGHTS = {"intercept": 13000.5, "car_age": -1000.0, "no_such_feature": 9.0}
TERMS = [{"term": term, "weight": weight} for term, weight in WEIGHTS.items()]

REQUIRED_FIELDS_JSON = '"fuel": "", "transmission": "Manual", "seller_type": "Dealer", "owner": "\\u00e9\\n\\"x\\""'
VALID_BODY = f'{{"year": 2018, "km_driven": 0, {REQUIRED_FIELDS_JSON}}}'
EDGE_CASE_VALUES = [
    *(
        "2018.0",
        "2.018e3",
        "20180e-1",
        "2018.5",
        "2018.0000000000000000001",
        "-0",
        "-0.0",
        "-1",
        "1e400",
        "1e18",
    ),
    *(
        '"2018"',
        '"002018"',
        '"2018.0"',
        '" 2018"',
        '"+2018"',
        '"2018\\n"',
        '"２０１８"',
        '""',
        '"null"',
    ),
    *(
        "9223372036854775807",
        "9223372036854775807.0",
        "9223372036854775808",
        '"9223372036854775807"',
        "1" + "0" * 50,
    ),
    *(
        "null",
        "true",
        "[2018]",
        '{"year": 2018}',
        "NaN",
        "Infinity",
        "02018",
        "+2018",
        "2018.",
        "'2018'",
        '"a\tb"',
    ),
]
EDGE_CASE_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        "{",
        "}",
        f"[{VALID_BODY}]",
        f"﻿{VALID_BODY}",
    ),
    *(
        VALID_BODY + suffix
        for suffix in (
            "",
            " \n",
            "x",
            "}",
            "]",
            ",",
            VALID_BODY,
            ', "more": 1',
            ",1",
            "// note",
        )
    ),
    *(
        VALID_BODY[:-1] + suffix
        for suffix in (
            "",
            ",}",
            ', "extra": {"a": 1, "a": [{"year": 1}]}}',
            ', "unreadable": 1}',
        )
    ),
    VALID_BODY.replace("year", "Year"),
    VALID_BODY.replace("year", "\\u0079ear"),
    VALID_BODY.replace('"year"', "year"),
    *(
        f'{{"year": {value}, "km_driven": 5, {REQUIRED_FIELDS_JSON}}}'
        for value in EDGE_CASE_VALUES
    ),
    *(
        f'{{"year": 2018, "km_driven": {value}, {REQUIRED_FIELDS_JSON}}}'
        for value in EDGE_CASE_VALUES
    ),
    *(
        f'{VALID_BODY[:-1]}, "{field}": {value}}}'
        for value in EDGE_CASE_VALUES
        for field in ("brand", "extra")
    ),
]


def parse_body_reference(body):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_integer_in_range(value, low, high):
        number = (
            Decimal(value)
            if isinstance(value, str) and re.fullmatch("[0-9]+", value)
            else value
        )
        return (
            isinstance(number, Decimal)
            and low <= number <= high
            and number == int(number)
        )

    null_fields = dict.fromkeys(REQUEST_FIELDS)
    try:
        payload = json.loads(
            body or "",
            parse_int=Decimal,
            parse_float=Decimal,
            parse_constant=reject_constant,
        )
    except ValueError:
        payload = None
    if not isinstance(payload, dict):
        return {"status": "malformed", "bad_fields": [], **null_fields}
    fields = {name: payload.get(name) for name in REQUEST_FIELDS}
    is_valid = {name: isinstance(value, str) for name, value in fields.items()}
    is_valid |= {name: True for name in ("brand", "model") if fields[name] is None}
    is_valid |= {
        "year": is_integer_in_range(fields["year"], 1990, 2030),
        "km_driven": is_integer_in_range(fields["km_driven"], 0, 2**63 - 1),
    }
    if not all(is_valid.values()):
        return {
            "status": "invalid",
            "bad_fields": sorted(name for name in is_valid if not is_valid[name]),
            **null_fields,
        }
    return {"status": "valid", "bad_fields": [], **fields} | {
        name: int(fields[name]) for name in ("year", "km_driven")
    }


def test_parse_bodies_matches_strict_json_parser(spark, medium_dir):
    bodies = EDGE_CASE_BODIES + [
        record["body"] for record in read_records(medium_dir, "request_bodies")
    ]
    records = [
        {"body_id": body_id, "body": body} for body_id, body in enumerate(bodies)
    ]
    parsed = rows(parse_bodies(frame(spark, "request_bodies", records)))
    assert [row.pop("body_id") for row in parsed] == list(range(len(bodies)))
    assert [
        (body, row["status"])
        for body, row in zip(bodies, parsed)
        if row != parse_body_reference(body)
    ] == []


def test_request_features(spark):
    requests_df = frame(
        spark,
        "price_requests",
        [request(1, seller_type="Individual"), request(2, year=2030, fuel="lpg")],
    )
    assert rows(add_request_features(requests_df), *MODEL_FEATURES) == [
        (2018, 45000, 6, 7500, pytest.approx(10.71444), 5000, 5000, 4, 1, 1, 0),
        (2030, 45000, -6, 45000, pytest.approx(10.71444), 5000, 5000, 0, 1, 0, 0),
    ]


def test_predictions_and_rejections_are_written_with_request_fields(
    spark, tmp_path, output_dir, warehouse
):
    price_requests = [
        request(1),
        request(2, year=1990),
        request(3, year=2031, owner=None),
    ]
    add_parquet_file(tmp_path, "saved_model_terms", TERMS)
    scoring.score_price_requests(
        spark, add_parquet_file(tmp_path, "price_requests", price_requests), output_dir
    )
    model_fields = {"model_used": "Linear Regression"}
    assert rows(warehouse.read_table("price_answers")) == [
        {
            **price_requests[0],
            "predicted_price": 7000.5,
            "predicted_price_formatted": "EUR 7,000",
            **model_fields,
        },
        {
            **price_requests[1],
            "predicted_price": 0,
            "predicted_price_formatted": "EUR 0",
            **model_fields,
        },
    ]
    reasons = ["owner_missing", "year_out_of_range"]
    assert rows(warehouse.read_table("rejected_requests")) == [
        {**price_requests[2], "reasons": reasons}
    ]


def test_returns_one_response_per_request_body(spark, tmp_path):
    bodies = [VALID_BODY, VALID_BODY.replace("2018", "1900"), "{"]
    records = [
        {"body_id": body_id, "received_at": at(0), "body": body}
        for body_id, body in enumerate(bodies)
    ]
    add_parquet_file(tmp_path, "saved_model_terms", TERMS)
    responses_df = scoring.score_request_bodies(
        spark, add_parquet_file(tmp_path, "request_bodies", records)
    )
    assert rows(responses_df, *responses_df.columns) == [
        (0, "valid", [], 7000.5, "EUR 7,000", "Linear Regression"),
        (1, "invalid", ["year"], None, None, None),
        (2, "malformed", [], None, None, None),
    ]


@pytest.mark.parametrize(
    "job",
    [scoring.score_price_requests, scoring.score_request_bodies, stream_score_requests],
)
def test_scoring_requires_saved_model(spark, tmp_path, job):
    data_dir = add_parquet_file(tmp_path, "price_requests", [request(1)])
    with pytest.raises(MissingInputError, match="saved model"):
        job(spark, data_dir)
    with pytest.raises(MissingInputError, match="saved model"):
        job(spark, add_parquet_file(tmp_path, "saved_model_terms", []))
    with pytest.raises(MissingInputError, match="saved model"):
        job(
            spark,
            add_parquet_file(tmp_path, "saved_model_terms", TERMS),
            trained_in=data_dir,
        )


def test_newly_trained_model_scores_all_valid_requests(
    spark, medium_dir, output_dir, warehouse
):
    settings = Settings(forest=ForestSettings(trees=8, max_depth=9))
    result_df = scoring.train_and_score_requests(
        spark, medium_dir, output_dir, settings
    )
    assert rows(result_df, "request_id") == rows(
        scoring.build_request_features(spark, medium_dir), "request_id"
    )
    predictions = rows(warehouse.read_table("price_answers"))
    assert {row["model_used"] for row in predictions} == {
        warehouse.read_report("model_metrics")["best_model"]["model"]
    }
    newer_car_median_price = median(
        row["predicted_price"] for row in predictions if row["year"] >= 2021
    )
    assert newer_car_median_price > median(
        row["predicted_price"] for row in predictions if row["year"] < 2012
    )
    stream_result_df = stream_score_requests(spark, medium_dir, trained_in=output_dir)
    assert rows(stream_result_df, "request_id", "predicted_price") == rows(
        result_df, "request_id", "predicted_price"
    )
