import random

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from lotmill.llm.fingerprints import Fingerprinter, add_fingerprints, compare_versions
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    create_documents_df,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan

VERSIONS_SCHEMA = "doc_id bigint, text string, later string"


def make_numbered_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def paragraphs(text):
    return {line for line in (text or "").split("\n") if split_words(line)}


def test_peeling_recovers_exactly_the_differing_paragraphs(spark):
    rng = random.Random(1)
    pairs = [
        tuple(
            make_numbered_paragraphs(rng.choices(range(60), k=rng.randint(0, 50)))
            for _ in range(2)
        )
        for _ in range(60)
    ]
    pairs += [
        (old_text, new_text)
        for old_text in EDGE_CASE_TEXTS
        for new_text in EDGE_CASE_TEXTS[:5]
    ]
    pairs += [
        (
            make_numbered_paragraphs(range(3000)),
            make_numbered_paragraphs(range(*bounds)),
        )
        for bounds in [(3, 3000), (2, 3001), (2000, 5000)]
    ]
    actual = collect_by_id(
        compare_versions(
            table(
                spark,
                VERSIONS_SCHEMA,
                [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
            ),
            {"change": "later"},
        )
    )

    paragraphs_df = create_documents_df(
        spark,
        list(
            {
                paragraph
                for pair in pairs
                for text in pair
                for paragraph in paragraphs(text)
            }
        ),
    )
    paragraph_hashes = dict(paragraphs_df.select("text", xxhash64("text")).collect())
    for doc_id, pair in enumerate(pairs):
        (old, new), change = map(paragraphs, pair), actual[doc_id]["change"]
        assert change["decoded"]
        assert change["removed"] == sorted(
            paragraph_hashes[paragraph] for paragraph in old - new
        )
        assert change["added"] == sorted(
            paragraph_hashes[paragraph] for paragraph in new - old
        )
        assert change["likeness"] == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )

    # Paragraphs 1 and 3000 happen to collide in all three cells of the smallest table.
    small_edit, colliding_edit, rewrite = (
        actual[len(pairs) - offset]["change"]["cells"] for offset in (3, 2, 1)
    )
    assert (small_edit, colliding_edit) == (36, 144) and rewrite > 4000


def test_stored_fingerprints_decode_small_diffs_and_flag_large_ones_as_undecoded(spark):
    texts = [
        make_numbered_paragraphs(range(500)),
        make_numbered_paragraphs(reversed(range(500))),
        make_numbered_paragraphs(range(1, 502)),
        make_numbered_paragraphs(range(300, 800)),
    ]
    fingerprints = [
        record["fingerprint"]
        for _, record in sorted(
            collect_by_id(add_fingerprints(create_documents_df(spark, texts))).items()
        )
    ]
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]

    stored_df = table(
        spark,
        VERSIONS_SCHEMA,
        [
            (doc_id, fingerprints[0], fingerprint)
            for doc_id, fingerprint in enumerate(fingerprints)
        ],
    )
    actual = collect_by_id(
        stored_df.select(
            "doc_id",
            Fingerprinter().subtract(col("text"), col("later")).alias("change"),
        )
    )
    assert [actual[doc_id]["change"]["decoded"] for doc_id in range(4)] == [
        True,
        True,
        True,
        False,
    ]
    assert (len(actual[2]["change"]["removed"]), len(actual[2]["change"]["added"])) == (
        1,
        2,
    )


def test_compares_edge_case_tables_without_python_udfs_or_shuffle(spark):
    versions_df = table(spark, VERSIONS_SCHEMA, [(None, "a\nb", "b\nc")] * 2)
    result = compare_versions(
        with_conflicting_columns(versions_df).withColumn("fingerprint", lit(1)),
        {"change": "later"},
    )
    assert_conflicting_columns_preserved(result)
    assert result.columns.count("fingerprint") == 1
    assert [row.likeness for row in result.select("change.likeness").collect()] == [
        pytest.approx(1 / 3)
    ] * 2
    assert add_fingerprints(create_documents_df(spark, [])).count() == 0

    plan = get_physical_plan(
        compare_versions(
            spark.range(3).selectExpr("string(id) AS text"), {"change": "text"}
        )
    )
    assert "Exchange" not in plan and "Python" not in plan
