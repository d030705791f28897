"""Spark jobs that train a random forest. Each tree samples from all training rows; each split considers all features.

Rows are binned, sorted and partitioned into blocks. A node that is too large for one task is split using
histograms aggregated over all blocks, in one pass per level. The rows of each smaller node are then shuffled to a
single task, which grows its subtree. Nearly all nodes belong to these subtrees and are written directly to a table.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, floor

from lotmill.config import ForestSettings, Settings
from lotmill.models import splits
from lotmill.models.thresholds import Thresholds
from lotmill.operators.ranking import number_rows
from lotmill.schemas import TARGET
from lotmill.session import create_small_dataframe
from lotmill.sources.scratch import checkpoint

# Serialize `splits` with each task's closure, so executors do not need lotmill installed.
cloudpickle.register_pickle_by_value(splits)

# (tree index, node ID)
NodeKey = tuple[int, int]

# `features` and `cuts` hold one byte per node, `prices` one little-endian double per leaf, `gains` one value per feature.
TREE_SCHEMA = (
    "tree int, features binary, cuts binary, prices binary, gains array<double>"
)

_NODES_SCHEMA = "tree bigint, nodes binary"


def partition_into_blocks(
    train_df: DataFrame,
    features: Sequence[str],
    thresholds: Thresholds,
    row_count: int,
    num_blocks: int,
) -> DataFrame:
    """Pack the data into equal-sized blocks of cell bins, cell indices and prices, with one row and partition per block.

    Blocks are assigned by exact rank, since Spark's range sampling is nondeterministic. A large cell spans several blocks.
    """

    def encode_cell_key(*columns: pa.Array) -> pa.Array:
        bins = splits.to_bins(
            [column.to_numpy(zero_copy_only=False) for column in columns], thresholds
        )
        keys = pa.Array.from_buffers(
            pa.binary(len(bins)), bins.shape[1], [None, pa.py_buffer(bins.T.tobytes())]
        )
        return keys.cast(pa.binary())

    def serialize_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank")
        bins = np.frombuffer(b"".join(table["key"].to_numpy()), np.uint8).reshape(
            len(table), -1
        )
        is_cell_start = np.append(True, (bins[1:] != bins[:-1]).any(axis=1))
        cell_indices = is_cell_start.cumsum(dtype=np.int32) - 1
        arrays = {
            "bins": bins[is_cell_start].T,
            "cells": cell_indices,
            "prices": table["price"].to_numpy(),
        }
        return pa.table(
            {
                "block": table["block"][:1],
                **{name: [array.tobytes()] for name, array in arrays.items()},
            }
        )

    cell_key = arrow_udf(encode_cell_key, "binary")(
        *(col(name).cast("double") for name in features)
    )
    binned_df = train_df.select(
        cell_key.alias("key"), col(TARGET).cast("double").alias("price"), "listing_id"
    )
    ranked_df = number_rows(binned_df, binned_df.columns, "rank", start=0).drop(
        "listing_id"
    )
    with_block_df = ranked_df.withColumn(
        "block", floor(col("rank") * num_blocks / row_count).cast("int")
    )
    grouped = with_block_df.repartitionById(num_blocks, "block").groupBy("block")
    return checkpoint(
        grouped.applyInArrow(
            serialize_block, "block int, bins binary, cells binary, prices binary"
        )
    )


def grow_trees(
    blocks_df: DataFrame,
    thresholds: Thresholds,
    row_count: int,
    settings: Settings,
    rows_per_task: int,
    tasks: int,
) -> DataFrame:
    """Return one row per trained tree. Subtrees of up to about `rows_per_task` rows are spread over `tasks` tasks."""
    forest_settings = settings.forest
    bins_per_feature = [len(edges) + 1 for edges in thresholds]
    finalized_nodes: dict[NodeKey, bytes] = {}
    node_sizes = {(tree, 1): row_count for tree in range(forest_settings.trees)}
    while large_nodes := {
        key for key, size in node_sizes.items() if size > rows_per_task
    }:
        histograms_df = _route_to_nodes(
            blocks_df,
            _build_partial_trees(finalized_nodes, node_sizes, large_nodes),
            bins_per_feature,
            settings.seed,
            as_histograms=True,
        )
        for tree, node, node_bytes, child_sizes in _split_nodes(
            histograms_df, bins_per_feature, forest_settings
        ).collect():
            finalized_nodes[tree, node] = bytes(node_bytes)
            del node_sizes[tree, node]
            node_sizes |= {
                (tree, 2 * node + side): size for side, size in enumerate(child_sizes)
            }
    cells_df = _route_to_nodes(
        blocks_df,
        _build_partial_trees(finalized_nodes, node_sizes, set(node_sizes)),
        bins_per_feature,
        settings.seed,
        as_histograms=False,
    )
    upper_nodes = [
        {"tree": tree, "nodes": node_bytes}
        for (tree, _), node_bytes in finalized_nodes.items()
    ]
    subtrees_df = _grow_subtrees(
        balance_across_tasks(cells_df, node_sizes, tasks),
        bins_per_feature,
        forest_settings,
    )
    return _assemble_trees(
        subtrees_df.union(
            create_small_dataframe(blocks_df.sparkSession, upper_nodes, _NODES_SCHEMA)
        ),
        len(bins_per_feature),
    )


def balance_across_tasks(
    cells_df: DataFrame, node_sizes: dict[NodeKey, float], tasks: int
) -> DataFrame:
    """Repartition cells by `task`, greedily assigning each node, largest first, to the least loaded task.

    With so few nodes, hash partitioning would be skewed: some tasks would get twice the load while other cores idle.
    """
    load_heap = [(0.0, task) for task in range(tasks)]
    assignments = []
    for (tree, node), size in sorted(
        node_sizes.items(), key=lambda item: (-item[1], item[0])
    ):
        load, task = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, task))
        assignments.append({"tree": tree, "node": node, "task": task})
    assignments_df = create_small_dataframe(
        cells_df.sparkSession, assignments, "tree bigint, node bigint, task int"
    )
    return cells_df.join(broadcast(assignments_df), ["tree", "node"]).repartitionById(
        tasks, "task"
    )


def _build_partial_trees(
    finalized_nodes: dict[NodeKey, bytes],
    pending_nodes: Iterable[NodeKey],
    target_nodes: set[NodeKey],
) -> dict[int, tuple]:
    """Return (features, cuts, leaf IDs) for each partial tree with a target node. Non-target leaves get ID 0."""
    partial_trees = {tree: ([], [], []) for tree, _ in sorted(target_nodes)}
    for key in sorted([*finalized_nodes, *pending_nodes]):
        if key[0] in partial_trees:
            features, cuts, leaf_ids = partial_trees[key[0]]
            node = (
                np.frombuffer(finalized_nodes[key], splits.NODE_DTYPE)[0]
                if key in finalized_nodes
                else {"feature": 0, "cut": splits.LEAF}
            )
            features.append(node["feature"])
            cuts.append(node["cut"])
            if node["cut"] == splits.LEAF:
                leaf_ids.append(key[1] if key in target_nodes else 0)
    return {
        tree: (np.uint8(features), np.uint8(cuts), leaf_ids)
        for tree, (features, cuts, leaf_ids) in partial_trees.items()
    }


def _route_to_nodes(
    blocks_df: DataFrame,
    partial_trees: dict[int, tuple],
    bins_per_feature: Sequence[int],
    seed: int,
    as_histograms: bool,
) -> DataFrame:
    """Return the bins and totals of the sampled cells, or only their histograms, for each block and target node.

    A bootstrap sample depends only on the seed, tree and block, so each pass recomputes it instead of storing it.
    """

    def serialize_cells(
        bins: np.ndarray,
        bundles: list[splits.FeatureBundle],
        node_cells: np.ndarray,
        totals: np.ndarray,
    ) -> dict:
        if as_histograms:
            return {
                "bins": b"",
                "totals": splits.totals_by_bin(
                    bundles, node_cells, totals, bins_per_feature
                ).tobytes(),
            }
        # Transposing groups similar bytes, mostly zeros, so the shuffle data compresses much better.
        return {
            "bins": bins.take(node_cells, axis=1).tobytes(),
            "totals": totals[:, None].view(np.uint8).T.copy().tobytes(),
        }

    def route_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            bins = np.frombuffer(block["bins"], np.uint8).reshape(
                len(bins_per_feature), -1
            )
            bundles = (
                splits.bundle_features(bins, bins_per_feature) if as_histograms else []
            )
            cell_indices = np.frombuffer(block["cells"], np.int32).astype(np.intp)
            row_totals = 1 + 1j * np.frombuffer(block["prices"])
            for tree, (features, cuts, leaf_ids) in partial_trees.items():
                node_masks = {
                    leaf_ids[leaf]: mask
                    for leaf, mask in splits.iter_leaf_masks(bins, features, cuts)
                    if leaf_ids[leaf]
                }
                if not node_masks:
                    continue
                weights = splits.bootstrap_weights(
                    len(row_totals), [seed, tree, block["block"]]
                )
                totals = splits.sum_by(
                    cell_indices, row_totals * weights, bins.shape[1]
                )
                is_sampled, records = totals.real > 0, []
                for node, mask in node_masks.items():
                    if len(node_cells := np.flatnonzero(mask & is_sampled)):
                        record_key = {
                            "tree": tree,
                            "block": block["block"],
                            "node": node,
                        }
                        records.append(
                            record_key
                            | serialize_cells(
                                bins, bundles, node_cells, totals.take(node_cells)
                            )
                        )
                if records:
                    yield pa.RecordBatch.from_pylist(records)

    return blocks_df.mapInArrow(
        route_blocks,
        "tree bigint, block bigint, node bigint, bins binary, totals binary",
    )


def _split_nodes(
    histograms_df: DataFrame,
    bins_per_feature: Sequence[int],
    forest_settings: ForestSettings,
) -> DataFrame:
    """Return each node's best split and child row counts. Blocks are summed in order to keep rounding deterministic."""
    max_depth = forest_settings.max_depth
    min_rows = forest_settings.min_rows_per_leaf

    def split_node(table: pa.Table) -> pa.Table:
        node_ids = table["node"][:1].to_numpy()
        bin_totals = sum(
            np.frombuffer(buffer, complex)
            for buffer in table.sort_by("block")["totals"].to_pylist()
        )
        totals_by_feature = np.split(
            bin_totals, np.cumsum(bins_per_feature[:-1], dtype=int)
        )
        feature_indices = (
            ()
            if node_ids[0] >> max_depth
            else splits.feature_order(table["tree"][0].as_py(), len(bins_per_feature))
        )
        candidates = {
            feature: splits.node_histogram(totals_by_feature[feature])
            for feature in feature_indices
        }
        (node,) = splits.find_best_splits(
            node_ids, totals_by_feature[0].sum(keepdims=True), candidates, min_rows
        )
        child_bin_counts = (
            []
            if node["cut"] == splits.LEAF
            else np.split(totals_by_feature[node["feature"]].real, [node["cut"] + 1])
        )
        child_sizes = pa.array(
            [[counts.sum() for counts in child_bin_counts]], pa.list_(pa.float64())
        )
        return pa.table(
            {
                "tree": table["tree"][:1],
                "node": node_ids,
                "packed": [node.tobytes()],
                "children": child_sizes,
            }
        )

    schema = "tree bigint, node bigint, packed binary, children array<double>"
    return histograms_df.groupBy("tree", "node").applyInArrow(split_node, schema)


def _grow_subtrees(
    cells_df: DataFrame,
    bins_per_feature: Sequence[int],
    forest_settings: ForestSettings,
) -> DataFrame:
    max_depth = forest_settings.max_depth
    min_rows = forest_settings.min_rows_per_leaf

    def concat_buffers(buffers: list[bytes], bytes_per_cell: int) -> np.ndarray:
        return np.hstack(
            [
                np.frombuffer(buffer, np.uint8).reshape(bytes_per_cell, -1)
                for buffer in buffers
            ]
        )

    def build_subtree(table: pa.Table) -> pa.Table:
        node_data = table.sort_by("block").to_pydict()
        bins = concat_buffers(node_data["bins"], len(bins_per_feature))
        totals = np.frombuffer(
            concat_buffers(node_data["totals"], np.dtype(complex).itemsize).T.copy(),
            complex,
        )
        nodes = splits.grow_subtree(
            node_data["node"][0],
            bins,
            totals,
            bins_per_feature,
            max_depth,
            min_rows,
            node_data["tree"][0],
        )
        return pa.table({"tree": node_data["tree"][:1], "nodes": [nodes.tobytes()]})

    return cells_df.groupBy("task", "tree", "node").applyInArrow(
        build_subtree, _NODES_SCHEMA
    )


def _assemble_trees(nodes_df: DataFrame, num_features: int) -> DataFrame:
    def assemble_tree(table: pa.Table) -> pa.Table:
        tree = np.frombuffer(b"".join(table["nodes"].to_pylist()), splits.NODE_DTYPE)
        tree = tree.take(tree["id"].argsort())
        arrays = {
            "features": tree["feature"],
            "cuts": tree["cut"],
            "prices": tree["price"][tree["cut"] == splits.LEAF],
        }
        serialized = {name: [array.tobytes()] for name, array in arrays.items()}
        gains = np.bincount(tree["feature"], tree["gain"], num_features)
        return pa.table(
            {"tree": table["tree"][:1].cast(pa.int32()), **serialized, "gains": [gains]}
        )

    return nodes_df.groupBy("tree").applyInArrow(assemble_tree, TREE_SCHEMA)
