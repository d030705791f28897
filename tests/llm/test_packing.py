import random
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lotmill.llm.packing import (
    BatchShape,
    optimal_boundaries,
    pack_tokens,
    padded_batches,
    plan_batches,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import rows

COUNTS_SCHEMA = "doc_id bigint, n bigint"
BATCH_SHAPE = BatchShape(max_length=100, buckets=4, token_budget=500)


def count_padding_tokens(histogram, boundaries):
    return sum(
        count * (min(b for b in boundaries if b >= length) - length)
        for length, count in histogram.items()
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=12),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    boundaries = optimal_boundaries(histogram, n_buckets)
    *shorter_lengths, max_length = sorted(histogram)
    candidates = (
        [*subset, max_length]
        for size in range(n_buckets)
        for subset in combinations(shorter_lengths, size)
    )
    assert len(boundaries) <= n_buckets
    assert count_padding_tokens(histogram, boundaries) == min(
        count_padding_tokens(histogram, other) for other in candidates
    )


def test_plan_assigns_each_token_once_and_fills_batches_within_budget(spark, configure):
    rng = random.Random(7)
    token_counts = list(
        enumerate(
            [rng.randint(1, 130) for _ in range(300)] + [17] * 200 + [100, 200, 20_050]
        )
    )
    docs = with_conflicting_columns(table(spark, COUNTS_SCHEMA, token_counts))
    plan = rows(plan_batches(docs, col("n"), BATCH_SHAPE))

    expected = [
        (doc_id, start, min(100, n - start))
        for doc_id, n in token_counts
        for start in range(0, n, 100)
    ]
    assert [(row["doc_id"], row["start"], row["length"]) for row in plan] == expected
    boundaries = optimal_boundaries(Counter(length for _, _, length in expected), 4)
    batches = defaultdict(list)
    for row in plan:
        assert (
            row["padded_length"]
            == boundaries[row["bucket"]]
            == min(b for b in boundaries if b >= row["length"])
        )
        batches[row["batch_id"], row["padded_length"]].append(row["slot"])
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, padded_length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * padded_length <= 500
        )
        assert (
            len(slots) == 500 // padded_length
            or (batch_id + 1, padded_length) not in batches
        )

    configure("spark.sql.shuffle.partitions", 3)
    assert rows(plan_batches(docs, col("n"), BATCH_SHAPE)) == plan


def test_handles_edge_case_inputs(spark):
    plan_df = plan_batches(
        table(
            spark,
            COUNTS_SCHEMA,
            [(1, None), (2, 0), (3, -4), (None, 5), (4, 5), (4, 5)],
        ),
        col("n"),
        BATCH_SHAPE,
    )
    expected = [
        (None, 5, 0),
        (1, 0, None),
        (2, 0, None),
        (3, 0, None),
        (4, 5, 0),
        (4, 5, 0),
    ]
    assert rows(plan_df, "doc_id", "length", "batch_id") == expected
    assert plan_batches(table(spark, COUNTS_SCHEMA, []), col("n")).count() == 0
    assert rows(
        plan_batches(table(spark, COUNTS_SCHEMA, [(1, 0)]), col("n")), "length", "slot"
    ) == [(0, None)]


def test_tokens_are_padded_into_matrices(spark):
    docs = table(
        spark,
        "doc_id bigint, ids array<int>",
        [(1, [1, 2, 3, 4, 5]), (2, [6, 7, 8]), (3, None), (4, [])],
    )
    sequences_df = pack_tokens(
        docs, col("ids"), BatchShape(max_length=4, buckets=2, token_budget=8)
    )
    batches = {
        batch["batch_id"]: sorted(batch["input_ids"])
        for batch in rows(padded_batches(sequences_df, pad_id=-1))
    }
    assert batches == {0: [[5]], 1: [[1, 2, 3, 4], [6, 7, 8, -1]]}
    assert sequences_df.count() == 5
