"""Distributed connected components using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from lotmill.operators.lookups import Lookup, join_lookups
from lotmill.sources.scratch import checkpoint_and_measure


def connected_components(edges: DataFrame) -> Lookup:
    """Return a component `label` for each non-isolated `node`, given edges as two integer columns.

    Nodes share a label if and only if they are connected, and the label is a node of that component. Each
    round merges every node into the lowest-ordered node among itself and its neighbours, until no edges
    remain. The number of rounds is logarithmic in the component size, even for path and star graphs.
    """
    edges = edges.toDF("node", "other").filter(col("node") != col("other"))
    merges = []
    while True:
        merges.append(_merge_targets(edges, len(merges)))
        partly_relabelled = join_lookups(edges, merges[-1]).select(
            col("other").alias("node"), col("label").alias("other")
        )
        relabelled = join_lookups(partly_relabelled, merges[-1]).filter(
            col("label") != col("other")
        )
        canonical_edges = relabelled.select(
            greatest("label", "other").alias("node"),
            least("label", "other").alias("other"),
        )
        remaining = checkpoint_and_measure(canonical_edges.distinct())
        if not remaining.rows:
            break
        edges = remaining.frame

    labels = merges.pop()
    for previous_merge in reversed(merges):
        resolved = join_lookups(previous_merge.frame.toDF("origin", "node"), labels)
        labels = Lookup.of(
            resolved.select("origin", coalesce("label", "node")).toDF("node", "label"),
            ["node"],
        )
    return labels


def _merge_targets(edges: DataFrame, round_index: int) -> Lookup:
    """Map each node to its merge target for this round.

    Each pair of rounds uses the same node ordering, so the second collapses the star graphs created by the first.
    """

    def sort_key(node: Column) -> Column:
        return node if round_index < 2 else xxhash64(node, lit(round_index // 2))

    node, other = col("node"), col("other")
    min_endpoint = when(sort_key(node) < sort_key(other), node).otherwise(other)
    candidates = edges.select(
        min_endpoint.alias("offer"), explode(array(node, other)).alias("node")
    )
    return Lookup.of(
        candidates.groupBy("node").agg(
            min_by("offer", sort_key(col("offer"))).alias("label")
        ),
        ["node"],
    )
