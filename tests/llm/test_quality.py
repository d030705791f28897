import random
from collections import Counter

import pytest

from lotmill.llm import jobs, jobs_sql, quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    assert_conflicting_columns_preserved,
    collect_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_records


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(3)
    texts = [
        "".join(
            rng.choice("ab") + rng.choice("   \n\t") for _ in range(rng.randint(5, 90))
        )
        for _ in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "<é> #1 & 50%\n \nx\nx\nx \n ",
        prose(1, 3000),
    ]
    actual = collect_by_id(
        quality.assess_quality(
            create_documents_df(spark, texts), carry=["doc_id"]
        ).report()
    )
    for doc_id, text in enumerate(texts):
        n_words, *_, n_repeated_words = expected = compute_reference_metrics(text)
        assert (
            tuple(actual[doc_id][name] for name in quality.METRIC_COLUMNS[:5])
            == expected
        )
        assert actual[doc_id]["base_failed"] == (
            n_words < 20 or 100 * n_repeated_words > 30 * n_words
        )
        assert not (actual[doc_id]["base_failed"] and actual[doc_id]["kept"])


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(4)
    sensitivities = [0.98, 0.95, 0.9, 0.6, 0.85]
    specificities = [0.9, 0.7, 0.8, 0.5, 0.95]

    def sample_votes():
        label, accuracies = (
            (quality.GOOD, sensitivities)
            if rng.random() < 0.7
            else (quality.BAD, specificities)
        )
        return tuple(
            0 if rng.random() < 0.2 else label if rng.random() < accuracy else -label
            for accuracy in accuracies
        )

    model = quality.LabelModel.fit(
        list(Counter(sample_votes() for _ in range(40_000)).items()), 5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(sensitivities, abs=0.02)
    assert model.right_on_bad == pytest.approx(specificities, abs=0.02)


def test_rejection_requires_multiple_failed_rules(spark):
    # The uppercase texts are deliberately corrupted.
    corrupted = [prose(seed).upper().replace(" ", "### ") for seed in range(10)]
    actual = collect_by_id(
        quality.assess_quality(
            create_documents_df(
                spark, [prose(0).replace(".", ""), *corrupted, *map(prose, range(50))]
            )
        ).report()
    )
    assert quality.BAD in actual[0]["votes"]
    assert [
        doc_id for doc_id, record in sorted(actual.items()) if not record["kept"]
    ] == list(range(1, 11))


def test_handles_edge_case_inputs(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [(None, prose(1)), (1, prose(2)), (1, prose(2)), (2, None)]
        )
    )
    docs = docs.selectExpr("*", "'mine' AS kept")
    assessment = quality.assess_quality(docs)
    assert (
        assessment.kept().columns == docs.columns
        and assessment.kept().filter("kept = 'mine'").count() == 3
    )
    assert_conflicting_columns_preserved(assessment.report().filter("kept"))
    assert quality.assess_quality(create_documents_df(spark, [])).report().count() == 0


def test_job_matches_sql_and_held_out_labels(spark, medium_dir):
    report_df = jobs.assess_document_quality(spark, medium_dir)
    assert_columns_match_sql(report_df, medium_dir, jobs_sql.QUALITY_MEASURES)
    actual = collect_by_id(report_df)
    labels = [
        label
        for label in read_records(medium_dir, "labels")
        if not actual[label["doc_id"]]["base_failed"]
    ]
    assert (
        sum(actual[label["doc_id"]]["kept"] == label["quality"] for label in labels)
        / len(labels)
        > 0.97
    )
