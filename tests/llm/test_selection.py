import pytest

from lotmill.llm.support.selection import highest
from tests.llm.support import table
from tests.support import rows


@pytest.mark.parametrize(
    ("limit", "expected"),
    [(0, []), (1, [900]), (2, [900]), (3, [7, 7, 900]), (9, [-5, 7, 7, 900])],
)
def test_top_k_excludes_ties_spanning_the_cutoff(spark, limit, expected):
    counts_df = table(spark, "count bigint", [(7,), (900,), (-5,), (7,)])
    assert rows(highest(counts_df, "count", limit), "count") == [
        (count,) for count in expected
    ]
