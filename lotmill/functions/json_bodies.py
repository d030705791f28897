"""Normalize JSON objects that Spark's parser would reject or read with a loss of precision.

The parser limits number length, key length and nesting depth, and reads scientific notation as a
double. Few payloads are affected, and only those go through the Python UDF.
"""

import json
import re
from collections.abc import Collection
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, octet_length, udf

# Payloads shorter than this many bytes cannot hit any parser limit.
_MIN_PARSER_LIMIT = 990

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
)
_TOKEN_PATTERN = re.compile(
    rf"(?P<string>{_STRING_PATTERN})|(?P<scalar>{_SCALAR_PATTERN})|[^ \t\n\r]"
)
_VALUE_START_TOKENS = ("string", "scalar", "{", "[")
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


def needs_normalization(body: Column) -> Column:
    """Return whether `body` needs `normalize_json`; false for null."""
    return coalesce(
        (octet_length(body) > _MIN_PARSER_LIMIT)
        | body.rlike("[0-9](?:[eE]|[0-9.]{30})"),
        lit(False),
    )


def normalize_json(body: Column, fields: Collection[str]) -> Column:
    """Return a JSON object with only the given fields; null unless `body` is exactly one valid JSON object.

    Integers that fit in 64 bits are written as plain digits. Other numbers become 0.5, and arrays and
    objects become an empty array, so they still fail string and integer type checks.
    """
    selected_fields = set(fields)

    def normalize_value(token: str) -> str:
        if token[0] not in "-0123456789":
            return "[]" if token in _CLOSING_BRACKETS else token
        try:
            number = Decimal(token)
        except InvalidOperation:
            return "0.5" if re.match("[-0.]*+[1-9]", token) else "0"
        return (
            str(int(number))
            if -(2**63) <= number < 2**63 and number == number.to_integral_value()
            else "0.5"
        )

    def normalize_body(text: str) -> str | None:
        members, bracket_stack, key = [], [], None
        expected_types, expects_key = ("{",), False
        for match in _TOKEN_PATTERN.finditer(text or ""):
            token = match[0]
            token_type = match.lastgroup or match[0]
            if token_type not in expected_types:
                return None
            if expects_key and token_type == "string":
                key = token
                expected_types = (":",)
                expects_key = False
                continue
            if (
                token_type in _VALUE_START_TOKENS
                and len(bracket_stack) == 1
                and json.loads(key) in selected_fields
            ):
                members.append(f"{key}:{normalize_value(token)}")
            if token_type in _CLOSING_BRACKETS:
                bracket_stack.append(_CLOSING_BRACKETS[token_type])
            elif token_type in _CLOSING_BRACKETS.values():
                bracket_stack.pop()
            expects_key = token_type in ("{", ",") and bracket_stack[-1] == "}"
            if token_type in ("{", "[", ",", ":"):
                expected_types = (
                    *(("string",) if expects_key else _VALUE_START_TOKENS),
                    _CLOSING_BRACKETS.get(token_type),
                )
            else:
                expected_types = (",", bracket_stack[-1]) if bracket_stack else ()
        return None if expected_types else "{" + ",".join(members) + "}"

    return udf(normalize_body, "string", useArrow=True)(body)
