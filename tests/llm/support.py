"""Small corpora for the tests. All texts, chat turns and addresses in these tests are synthetic."""

import random
import re
from pathlib import Path

import duckdb

from lotmill.session import create_small_dataframe
from tests.support import assert_same_records

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu an en in or ur".split()
_FUNCTION_WORDS = "the of and to in is it for was as".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï çödé 😀 漢字\u00a0x",
    "a\x0bb\x0cc\r\nd\n\n",
    "x" * 70_000,
    "\x00 nul",
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "words",
    "lines",
    "leaf",
    "dropped",
    "block",
    "row_key",
    "site",
    "rank",
    "_piece",
    "a.b",
)


def random_sentence(rng, length=12):
    def random_word():
        return (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.4
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )

    return " ".join(random_word() for _ in range(length)).capitalize() + "."


def prose(seed, paragraphs=4):
    rng = random.Random(seed)
    return "\n".join(
        f"{random_sentence(rng)} {random_sentence(rng, rng.randint(8, 16))}"
        for _ in range(paragraphs)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, schema, rows):
    """Create a DataFrame with multiple partitions from tuples."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    return create_small_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).repartition(3)


def create_documents_df(spark, texts):
    """Create a documents DataFrame from texts or (doc_id, text) pairs."""
    pairs = [
        item if isinstance(item, tuple) else (doc_id, item)
        for doc_id, item in enumerate(texts)
    ]
    return table(spark, "doc_id bigint, text string", pairs)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(result):
    records = result.toArrow().select(list(CONFLICTING_COLUMNS)).to_pylist()
    assert records and all(set(record.values()) == {"mine"} for record in records)


def collect_by_id(result, key="doc_id"):
    return {record[key]: record for record in result.toArrow().to_pylist()}


def assert_columns_match_sql(result, data_dir, query):
    """Assert that the result matches the DuckDB query on the columns the query returns."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "conversations"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        expected = connection.sql(query).to_arrow_table()
    assert_same_records(
        result.select(expected.column_names).toArrow().to_pylist(), expected.to_pylist()
    )
