"""Size-aware candidate generation for sets with overlapping prefixes (Deng, Tao and Li, 2018).

Small sets enumerate all fixed-size subsets of their prefix and are joined on matching subsets. Large sets
would produce too many subsets, so they scan the posting list of each prefix shingle and count the hits.
The size boundary between the two strategies is chosen to minimise the total number of rows processed.

Posting lists reference cells rather than sets. A cell holds a bounded number of sets with the same anchor,
so a thousand near duplicates need only two or three entries, and the search returns candidate cells for each
set instead of pairs. Each pair is considered in one direction only, from the set with the higher `rank`.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from lotmill.llm.similarity.prefixes import DIGEST_COLUMNS
from lotmill.llm.similarity.settings import JoinSettings
from lotmill.operators.lookups import Lookup, join_lookups
from lotmill.sources.scratch import checkpoint

# Larger prefixes are never worth enumerating. The size is stored in the top seven bits of the rank.
_MAX_SMALL_SIZE = 126
# Each set counts as at least this many shingles, which bounds the number of sets per cell.
_MIN_WEIGHT = 512


def weight() -> Column:
    return greatest("n_shingles", lit(_MIN_WEIGHT))


def assign_cells(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Add each set's `cell`, its prefix `size`, and a `rank` that increases with that size."""
    cell_counts = sets.groupBy("anchor").agg(
        ceil(F.sum(weight()) / settings.cell_shingles).alias("parts")
    )
    with_cell_count = join_lookups(
        sets, Lookup.of(cell_counts.filter(col("parts") > 1), ["anchor"])
    )
    prefix_size = least(F.size("prefix"), lit(_MAX_SMALL_SIZE + 1))
    return with_cell_count.withColumns(
        {
            "cell": xxhash64("anchor", pmod(xxhash64("set_no"), "parts")),
            "size": prefix_size,
            "rank": shiftleft(prefix_size.cast("bigint"), 56)
            + shiftrightunsigned(DIGEST_COLUMNS[1], 8),
        }
    )


def find_probes(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each set's `set_no` and `n_shingles` with every `cell` that may contain a lower-ranked match.

    `sets` must have the columns added by `assign_cells`.
    """
    postings = sets.select(
        "set_no",
        "n_shingles",
        "cell",
        "size",
        "rank",
        explode("prefix").alias("signature"),
    )
    inverted_index = checkpoint(_summarize_posting_lists(postings))
    boundary = settings.boundary
    if boundary is None:
        boundary = choose_size_boundary(
            _scan_costs(postings, inverted_index), settings.subset_size
        )
    is_small = col("size") <= min(boundary, _MAX_SMALL_SIZE)

    probes = _join_postings(postings.filter(~is_small), inverted_index).filter(
        col("hits") >= settings.subset_size
    )
    if boundary >= settings.subset_size:
        subsets = _enumerate_subsets(sets.filter(is_small), settings.subset_size)
        probes = probes.unionByName(
            _join_postings(subsets, checkpoint(_summarize_posting_lists(subsets)))
        )
    return probes.drop("hits")


def choose_size_boundary(costs: list[tuple[int, int, int]], subset_size: int) -> int:
    """Return the lowest-cost prefix size limit for subset enumeration, or 0 if all sets should scan.

    `costs` holds (prefix size, set count, rows scanned) tuples. Each subset costs two rows: one to index it
    and one to look it up.
    """
    sorted_costs = sorted(costs)
    savings = accumulate(
        (
            scan_rows - 2 * n_sets * math.comb(size, subset_size)
            for size, n_sets, scan_rows in sorted_costs
        ),
        initial=0,
    )
    return max(zip(savings, [0, *(size for size, _, _ in sorted_costs)]))[1]


def _scan_costs(
    postings: DataFrame, inverted_index: DataFrame
) -> list[tuple[int, int, int]]:
    lookup_counts = (
        postings.filter(col("size") <= _MAX_SMALL_SIZE)
        .groupBy("signature", "size")
        .count()
    )
    list_lengths = inverted_index.groupBy("signature").agg(count("*").alias("length"))
    by_size = lookup_counts.join(list_lengths, "signature").groupBy("size")
    totals = by_size.agg(
        F.sum("count"), F.sum(col("count") * (col("length") + 1.0))
    ).collect()
    return [
        (size, n_lookups // size, int(scan_rows))
        for size, n_lookups, scan_rows in totals
    ]


def _enumerate_subsets(sets: DataFrame, subset_size: int) -> DataFrame:
    """Return one row per subset of each prefix. Prefixes share a global order, so equal subsets get equal signatures."""
    set_columns = ["set_no", "n_shingles", "cell", "rank"]
    subsets = sets.select(
        *set_columns,
        lit(0).cast("bigint").alias("signature"),
        col("prefix").alias("rest")
    )
    for _ in range(subset_size):
        exploded = subsets.select("*", posexplode("rest").alias("at", "shingle"))
        remaining = F.slice("rest", col("at") + 2, _MAX_SMALL_SIZE)
        subsets = exploded.select(
            *set_columns,
            xxhash64("signature", "shingle").alias("signature"),
            remaining.alias("rest")
        )
    return subsets.drop("rest")


def _summarize_posting_lists(postings: DataFrame) -> DataFrame:
    return postings.groupBy("signature", "cell").agg(F.min("rank").alias("lowest_rank"))


def _join_postings(postings: DataFrame, inverted_index: DataFrame) -> DataFrame:
    """Join postings to the inverted index and count lower-ranked signature hits per set and cell.

    Both sides come directly from a shuffle, so adaptive query execution can split skewed signatures across tasks.
    """
    matches = (
        postings.drop("cell")
        .join(inverted_index, "signature")
        .filter(col("lowest_rank") < col("rank"))
    )
    return matches.groupBy("set_no", "n_shingles", "cell").agg(count("*").alias("hits"))
