import random
import re
from dataclasses import replace

import pytest

from lotmill.llm import jobs, jobs_sql
from lotmill.llm.similarity import JoinSettings, drop_near_duplicates, link_documents
from lotmill.llm.similarity.candidates import choose_size_boundary
from lotmill.llm.similarity.components import connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    assert_conflicting_columns_preserved,
    create_documents_df,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows


def compute_reference_clusters(texts, settings):
    def extract_shingles(text):
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        width = settings.shingle_words
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }

    def is_similar(left, right):
        return left and 100 * len(left & right) >= settings.min_percent * len(
            left | right
        )

    shingles = list(map(extract_shingles, texts))
    neighbors = [
        [j for j, right in enumerate(shingles) if i != j and is_similar(left, right)]
        for i, left in enumerate(shingles)
    ]
    labels = list(range(len(shingles)))
    while (
        new_labels := [
            min(labels[n] for n in (node, *adjacent))
            for node, adjacent in enumerate(neighbors)
        ]
    ) != labels:
        labels = new_labels
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], len(neighbors[doc_id]))
        for doc_id in range(len(shingles))
    ]


def make_near_duplicate_corpus():
    """Build clusters and edit chains of deliberately corrupted copies, plus short texts with varying overlap."""
    rng = random.Random(8)

    def mutate(words):
        index = rng.randrange(len(words))
        return [
            *words[:index],
            *[f"typo{rng.randrange(30)}"] * rng.randint(0, 1),
            *words[index + 1 :],
        ]

    texts = [" ".join(rng.choices("abC", k=rng.randint(1, 9))) for _ in range(90)]
    for seed, n_copies in enumerate([60, 8, 5, 3, 2, 2]):
        base = split_words(prose(seed, seed + 3))
        texts += [
            " ".join(mutate(mutate(base)) if rng.random() < 0.5 else mutate(base))
            for _ in range(n_copies)
        ]
    chain_words = split_words(prose(50))
    texts += [" ".join(chain_words := mutate(chain_words)) for _ in range(30)]
    texts += [prose(60)] * 20 + [
        prose(60).upper(),
        prose(61, 400),
        prose(61, 390),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [
        jobs.NEAR_DUPLICATE_SETTINGS,
        replace(
            jobs.NEAR_DUPLICATE_SETTINGS,
            boundary=0,
            cell_shingles=4000,
            block_bytes=20_000,
        ),
        JoinSettings(boundary=1000, cell_shingles=8000),
        JoinSettings(shingle_words=2, min_percent=50, subset_size=3, boundary=5),
    ],
)
def test_similarity_join_matches_brute_force(spark, settings):
    texts = make_near_duplicate_corpus()
    linked_df = link_documents(create_documents_df(spark, texts), settings)
    assert rows(
        linked_df, "doc_id", "n_shingles", "component_id", "n_links"
    ) == compute_reference_clusters(texts, settings)


def test_jaccard_threshold_is_inclusive(spark, tight_limits):
    texts = [
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in zip("aabb", (12, 11, 11, 10))
    ]
    linked_df = link_documents(
        create_documents_df(spark, texts), jobs.NEAR_DUPLICATE_SETTINGS
    )
    assert rows(linked_df, "doc_id", "n_shingles", "component_id") == [
        (0, 10, 0),
        (1, 9, 0),
        (2, 9, 2),
        (3, 8, 3),
    ]


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c = map(prose, range(3))
    records = [
        (5, text_a),
        (3, f"{text_a} more"),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (None, text_c),
        (8, None),
        (9, None),
        (5, "x"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, records))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_conflicting_columns_preserved(deduped_df)
    assert rows(deduped_df, "doc_id", "text") == [
        (None, text_c),
        (3, f"{text_a} more"),
        (5, "x"),
        (7, text_b),
        (8, None),
        (9, None),
    ]


def test_handles_empty_input(spark):
    assert link_documents(create_documents_df(spark, [])).count() == 0


def test_size_boundary_depends_on_posting_list_lengths():
    assert choose_size_boundary([(2, 10, 40), (4, 10, 80), (30, 10, 600)], 2) == 2
    assert choose_size_boundary([(2, 10, 40), (4, 10, 80), (30, 10, 90_000)], 2) == 30
    assert choose_size_boundary([(30, 10, 600)], 2) == choose_size_boundary([], 2) == 0


def test_connected_components_separates_path_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(40)] + [(500, leaf) for leaf in range(400, 600)]
    labels = dict(
        connected_components(table(spark, "a bigint, b bigint", edges)).frame.collect()
    )
    assert labels == dict.fromkeys(range(41), labels[0]) | dict.fromkeys(
        range(400, 600), labels[500]
    )
    assert labels[0] != labels[500]


def test_job_matches_sql(spark, medium_dir):
    assert_columns_match_sql(
        jobs.group_similar_documents(spark, medium_dir),
        medium_dir,
        jobs_sql.SIMILAR_DOCUMENTS,
    )
