import math

import numpy as np
import pytest

from lotmill.limits import BROADCAST_MAX_BYTES_KEY, TASK_MAX_ROWS_KEY
from lotmill.operators.group_quantiles import grouped_quantiles
from lotmill.operators.quantiles import exact_quantiles, order_statistics
from tests.support import rows, create_partitioned_df

PROBABILITIES = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "highest": 1.0}
SAMPLE_SIZE = 1002

generator = np.random.default_rng(1)
SAMPLES = {
    "prices": generator.lognormal(9, 1, SAMPLE_SIZE).round(2),
    "one_hot_value": np.where(
        generator.random(SAMPLE_SIZE) < 0.4,
        5000.0,
        generator.normal(5000, 10, SAMPLE_SIZE),
    ),
    "constant": np.full(SAMPLE_SIZE, 0.1),
    "both_signs": generator.normal(0, 1e-3, SAMPLE_SIZE),
    "all_magnitudes": generator.choice([-1, 1], SAMPLE_SIZE)
    * 10 ** generator.uniform(-9, 300, SAMPLE_SIZE),
    "neighbouring_doubles": 1 + np.arange(SAMPLE_SIZE) * np.finfo(float).eps,
    "two_clusters": np.repeat([1.0, 1e6], SAMPLE_SIZE // 2),
}
EXPECTED_QUANTILES = {
    name: pytest.approx(
        np.quantile(values, list(PROBABILITIES.values())).tolist(), rel=1e-12, abs=0
    )
    for name, values in SAMPLES.items()
}


def test_exact_quantiles_match_numpy(spark):
    assert (
        exact_quantiles(
            create_partitioned_df(spark, **SAMPLES),
            list(SAMPLES),
            PROBABILITIES.values(),
        )
        == EXPECTED_QUANTILES
    )


def test_quartiles_interpolate_and_skip_nulls(spark):
    df = spark.createDataFrame(
        [(1, None), (2, None), (None, None), (3, None), (10, None)], "a int, b double"
    )
    assert exact_quantiles(df, ["a", "b"], [0.25, 0.5, 0.75]) == {
        "a": [1.75, 2.5, 4.75],
        "b": [None] * 3,
    }


def test_exact_quantiles_handle_infinite_values(spark):
    df = create_partitioned_df(spark, a=[math.inf, 2.0, -math.inf, 1.0, math.inf])
    assert exact_quantiles(df, ["a"], [0, 0.25, 0.5, 0.9]) == {
        "a": [-math.inf, 1, 2, math.inf]
    }


def test_order_statistics_preserve_bigint_precision(spark):
    values = [2**62 + offset for offset in range(50)] + [-(2**63), 2**63 - 1]
    actual = order_statistics(
        create_partitioned_df(spark, a=values), ["a"], lambda size: [0, 7, size - 1]
    )["a"]
    assert actual == (52, {0: -(2**63), 7: 2**62 + 6, 51: 2**63 - 1})


@pytest.mark.parametrize(
    "limits", [{}, {TASK_MAX_ROWS_KEY: 5}, {BROADCAST_MAX_BYTES_KEY: 1500}], ids=str
)
def test_grouped_quantiles_match_numpy(spark, configure, limits):
    for key, value in limits.items():
        configure(key, value)
    groups = [
        *np.repeat(list(SAMPLES), SAMPLE_SIZE).tolist(),
        "single",
        "single",
        "no_values",
        None,
    ]
    values = [*np.concatenate(list(SAMPLES.values())).tolist(), 7.0, None, None, 1.0]
    result_df = grouped_quantiles(
        create_partitioned_df(spark, group=groups, price=values),
        ["group"],
        "price",
        PROBABILITIES,
    )
    by_group = {
        group: (size, quantiles)
        for group, size, *quantiles in rows(
            result_df, "group", "value_count", *PROBABILITIES
        )
    }
    assert by_group == {"single": (1, [7.0] * 5)} | {
        name: (SAMPLE_SIZE, EXPECTED_QUANTILES[name]) for name in SAMPLES
    }


def test_grouped_quantiles_apply_frequency_weights(spark):
    weighted_df = create_partitioned_df(
        spark, group=[1, 1, 1], price=[10.0, 20.0, 40.0], times=[3, 1, 4]
    )
    result_df = grouped_quantiles(
        weighted_df, ["group"], "price", {"q1": 0.25, "median": 0.5}, copies="times"
    )
    assert rows(result_df) == [
        {"group": 1, "value_count": 8, "q1": 10.0, "median": 30.0}
    ]
