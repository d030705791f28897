import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from lotmill.limits import TASK_MAX_ROWS_KEY
from lotmill.operators import ranking
from lotmill.sources.scratch import checkpoint_and_measure
from tests.support import column, get_physical_plan, rows, create_partitioned_df

# A dense range spanning zero, sparse keys, and the minimum and maximum bigint values.
KEYS = [*range(-5000, 5000), *range(10**6, 10**15, 10**13), -(2**63), 2**63 - 1]


def test_number_by_key_assigns_consecutive_numbers(spark):
    numbered_df = ranking.number_by_key(
        create_partitioned_df(spark, key=KEYS), "key", "number"
    )
    assert numbered_df.dtypes == [("number", "bigint"), ("key", "bigint")]
    assert column(numbered_df, "number", by="key") == list(range(1, len(KEYS) + 1))


def test_number_by_key_avoids_single_partition_when_blocks_exceed_task_limit(
    spark, tight_limits
):
    numbered_df = ranking.number_by_key(
        create_partitioned_df(spark, key=KEYS), "key", "number"
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert column(numbered_df, "number", by="key") == list(range(1, len(KEYS) + 1))


def test_number_rows_continues_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = create_partitioned_df(spark, second=[key % 3 == 0 for key in KEYS], key=KEYS)
    numbered_df = ranking.number_rows(df, ["second", "key"], "number", start=100)
    assert [
        number for *_, number in rows(numbered_df, "second", "key", "number")
    ] == list(range(100, 100 + len(KEYS)))


@pytest.mark.parametrize("task_rows", [10**6, 10])
def test_running_totals_match_pandas(spark, configure, task_rows):
    configure(TASK_MAX_ROWS_KEY, task_rows)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = np.random.default_rng(1)
    data = {
        "group": rng.zipf(2, 2000),
        "order": np.arange(2000),
        "weight": rng.integers(0, 9, 2000),
    }
    totals_df = ranking.running_totals(
        checkpoint_and_measure(create_partitioned_df(spark, **data)),
        ["group"],
        ["order"],
        col("weight"),
    )
    weights = pd.DataFrame(data).groupby("group")["weight"]
    expected = zip(
        data["order"], weights.cumsum() - data["weight"], weights.transform("sum")
    )
    assert rows(totals_df, "order", "weight_before", "group_weight") == list(expected)


def test_top_n_per_group_drops_rows_before_shuffle(spark):
    df = spark.range(100).withColumn("group", col("id") % 2)
    top_n_df = ranking.top_n_per_group(df, ["group"], [desc("id")], 2)
    assert "Partial" in get_physical_plan(top_n_df)
    assert rows(top_n_df, "group", "rank", "id") == [
        (0, 1, 98),
        (0, 2, 96),
        (1, 1, 99),
        (1, 2, 97),
    ]
