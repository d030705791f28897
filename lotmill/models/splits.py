"""NumPy regression tree routines that each task runs on its own partition.

`bins` has one row per feature and one column per listing or cell; a cell groups listings with identical bins.
A total is a complex number (real: sampled row count, imaginary: price sum), so one addition updates both.
The root is node 1, and the children of node n are 2n and 2n + 1.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# Sentinel cut that marks a leaf. No bin exceeds it, so rows stay at that node during traversal.
LEAF = 255

NODE_DTYPE = np.dtype(
    [("id", "<i8"), ("feature", "u1"), ("cut", "u1"), ("gain", "<f8"), ("price", "<f8")]
)

# Relative differences below this are treated as floating-point error.
_GAIN_TOLERANCE = 1e-9

# A feature is added to a bundle if the cardinality stays low or grows only slightly, as when adding age to year.
_SMALL_BUNDLE_CARDINALITY = 2048
_MAX_BUNDLE_GROWTH = 1.5

# Larger chunks contain more duplicate rows, which only need to be processed once.
_ROWS_PER_PORTION = 200_000

# Evenly spaced quantiles of the Poisson(1) distribution. A table lookup is much faster than sampling directly.
_POISSON_TABLE_SIZE = 1 << 16
_POISSON_TABLE = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)]),
    (np.arange(_POISSON_TABLE_SIZE) + 0.5) / _POISSON_TABLE_SIZE,
).astype(np.uint8)


def iter_feature_chunks(
    batches: Iterable[Sequence[Sequence[float]]],
) -> Iterator[np.ndarray]:
    """Concatenate batches of feature columns into larger chunks, with one row per feature and NaN for nulls."""
    buffer, row_count = [], 0
    for columns in batches:
        buffer.append(np.array([np.asarray(column) for column in columns]))
        row_count += buffer[-1].shape[1]
        if row_count >= _ROWS_PER_PORTION:
            yield np.hstack(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield np.hstack(buffer)


def to_sort_keys(values: np.ndarray) -> np.ndarray:
    """Map doubles to integer sort keys that follow Spark's ordering: -0.0 equals 0.0, and NaN sorts last."""
    bits = np.where(np.isnan(values), np.nan, np.abs(values)).view(np.int64)
    return np.where(values < 0, -bits, bits)


def from_sort_keys(keys: np.ndarray) -> np.ndarray:
    return np.copysign(np.abs(keys).view(np.float64), keys)


def to_bins(
    values: Sequence[np.ndarray], thresholds: Sequence[Sequence[float]]
) -> np.ndarray:
    """Return each value's bin index: the number of its feature's thresholds that it exceeds."""
    return np.array(
        [np.searchsorted(edges, column) for edges, column in zip(thresholds, values)],
        np.uint8,
    )


def bootstrap_weights(rows: int, seed: Sequence[int]) -> np.ndarray:
    """Return a Poisson(1) bootstrap weight for each row, resampling if all weights are zero."""
    rng = np.random.default_rng([part % 2**64 for part in seed])
    while True:
        weights = _POISSON_TABLE.take(
            rng.integers(_POISSON_TABLE_SIZE, size=rows, dtype=np.uint16)
        )
        if weights.any():
            return weights


def feature_order(tree: int, features: int) -> np.ndarray:
    """Rotate the feature order per tree, so splits are spread across tied features such as year and age."""
    return np.roll(np.arange(features), -tree)


def sum_by(group: np.ndarray, totals: np.ndarray, num_groups: int) -> np.ndarray:
    sums = np.zeros(num_groups, complex)
    np.add.at(sums, group, totals)
    return sums


class FeatureBundle(NamedTuple):
    """Adjacent features with few distinct bin combinations, which share one aggregation of cells by combination."""

    combination: np.ndarray
    bins: np.ndarray


class Histogram(NamedTuple):
    """Sparse histogram of one feature: the totals of each non-empty (node, bin) pair, ordered by node and bin."""

    node: np.ndarray
    bin: np.ndarray
    totals: np.ndarray


def bundle_features(
    bins: np.ndarray, bins_per_feature: Sequence[int]
) -> list[FeatureBundle]:
    """Group all features, in order, into bundles that map cells to combinations and combinations to bins."""

    def extend_bundle(
        bundle: FeatureBundle, feature: np.ndarray, num_bins: int
    ) -> FeatureBundle:
        codes = bundle.combination * num_bins + feature
        seen = np.zeros(bundle.bins.shape[1] * num_bins, bool)
        seen[codes] = True
        prev_combinations, feature_bins = np.divmod(np.flatnonzero(seen), num_bins)
        return FeatureBundle(
            (seen.cumsum() - 1).take(codes),
            np.vstack([bundle.bins.take(prev_combinations, axis=1), feature_bins]),
        )

    empty_bundle = FeatureBundle(np.zeros(1, np.intp), np.zeros((0, 1), np.intp))
    bundles = []
    for feature, num_bins in zip(bins, bins_per_feature):
        if bundles:
            extended = extend_bundle(bundles[-1], feature, num_bins)
            if extended.bins.shape[1] <= max(
                _SMALL_BUNDLE_CARDINALITY,
                _MAX_BUNDLE_GROWTH * bundles[-1].bins.shape[1],
            ):
                bundles[-1] = extended
                continue
        bundles.append(extend_bundle(empty_bundle, feature, num_bins))
    return bundles


def totals_by_bin(
    bundles: list[FeatureBundle],
    cells: np.ndarray,
    totals: np.ndarray,
    bins_per_feature: Sequence[int],
) -> np.ndarray:
    """Sum the totals of the given cells by bin and concatenate the results in feature order."""
    bundle_totals = [
        sum_by(bundle.combination.take(cells), totals, bundle.bins.shape[1])
        for bundle in bundles
    ]
    bins_and_totals = [
        (feature_bins, sums)
        for bundle, sums in zip(bundles, bundle_totals)
        for feature_bins in bundle.bins
    ]
    return np.concatenate(
        [
            sum_by(*pair, num_bins)
            for pair, num_bins in zip(bins_and_totals, bins_per_feature)
        ]
    )


def node_histogram(bin_totals: np.ndarray) -> Histogram:
    """Build a single node's sparse histogram from its dense per-bin totals for one feature."""
    nonempty_bins = np.flatnonzero(bin_totals.real > 0)
    return Histogram(
        np.zeros_like(nonempty_bins), nonempty_bins, bin_totals.take(nonempty_bins)
    )


def find_best_splits(
    ids: np.ndarray,
    totals: np.ndarray,
    histograms: Mapping[int, Histogram],
    min_rows: int,
) -> np.ndarray:
    """Return each node with the split that minimizes squared error (the first on ties), or as a leaf if none qualifies."""
    nodes = np.zeros(len(ids), NODE_DTYPE)
    row_counts = totals.real.copy()
    means = totals.imag / totals.real
    nodes["id"], nodes["cut"], nodes["price"] = ids, LEAF, means
    with np.errstate(all="ignore"):
        best_reduction = (_GAIN_TOLERANCE * means) ** 2
        for feature, histogram in histograms.items():
            node, left_totals = histogram.node, _running_totals(histogram, totals)
            left_counts = left_totals.real.copy()
            right_counts = row_counts.take(node) - left_counts
            variance_reduction = (
                left_totals.imag - left_counts * means.take(node)
            ) ** 2 / (left_counts * right_counts)
            has_min_rows = np.minimum(left_counts, right_counts) >= min_rows
            candidates = np.flatnonzero(
                has_min_rows
                & (
                    variance_reduction
                    > (best_reduction * (1 + _GAIN_TOLERANCE)).take(node)
                )
            )
            np.maximum.at(
                best_reduction, node[candidates], variance_reduction[candidates]
            )
            best_candidates = candidates[
                variance_reduction[candidates] == best_reduction[node[candidates]]
            ]
            improved_nodes, first_indices = np.unique(
                node[best_candidates], return_index=True
            )
            nodes["feature"][improved_nodes], nodes["cut"][improved_nodes] = (
                feature,
                histogram.bin[best_candidates[first_indices]],
            )
        nodes["gain"] = np.where(nodes["cut"] == LEAF, 0, best_reduction * row_counts)
    return nodes


def grow_subtree(
    root_id: int,
    bins: np.ndarray,
    totals: np.ndarray,
    bins_per_feature: Sequence[int],
    max_depth: int,
    min_rows: int,
    tree: int = 0,
) -> np.ndarray:
    """Grow the subtree at `root_id` level by level from the cells routed to that node.

    Cells are aggregated by (node, combination), then by (node, bin). Only non-empty pairs are stored, since
    deep nodes are sparse. Leaves are carried to later levels with ID 0, which is cheaper than removing their cells.
    """
    bundles = bundle_features(bins, bins_per_feature)
    feature_indices = feature_order(tree, len(bins_per_feature))
    bundle_sums = [_BundleSums.at_root(bundle, totals) for bundle in bundles]
    ids = np.array([root_id])
    levels = []
    cell_indices = np.arange(len(totals))
    while True:
        histograms = [
            histogram for sums in bundle_sums for histogram in sums.histograms
        ]
        node_totals = sum_by(histograms[0].node, histograms[0].totals, len(ids))
        candidates = (
            {}
            if ids.max() >> max_depth
            else {feature: histograms[feature] for feature in feature_indices}
        )
        level = find_best_splits(ids, node_totals, candidates, min_rows)
        levels.append(level[ids > 0])
        is_split = level["cut"] != LEAF
        if not is_split.any():
            return np.concatenate(levels)
        slot_nodes = histograms[0].node.take(bundle_sums[0].entries[0])
        cell_slots = bundle_sums[0].slot
        feature_offsets = (level["feature"].astype(np.intp) * len(totals)).take(
            slot_nodes
        )
        cuts = level["cut"].take(slot_nodes)
        goes_right = (
            bins.take(feature_offsets.take(cell_slots) + cell_indices)
            > cuts.take(cell_slots)
        ).astype(np.intp)
        ids = np.concatenate([2 * ids * is_split, 2 * ids[is_split] + 1])
        if ids.max() >> max_depth:
            bundle_sums = [
                _BundleSums(cell_slots, bundle_sums[0].entries[:1], histograms[:1])
            ]
        bundle_sums = [
            sums.divided(goes_right, totals, is_split) for sums in bundle_sums
        ]


class _BundleSums(NamedTuple):
    """A bundle's histograms. Each cell maps to a (node, combination) slot, and each slot to one entry per histogram."""

    slot: np.ndarray
    entries: Sequence[np.ndarray]
    histograms: Sequence[Histogram]

    @classmethod
    def at_root(cls, bundle: FeatureBundle, totals: np.ndarray) -> "_BundleSums":
        slot_totals = sum_by(bundle.combination, totals, bundle.bins.shape[1])
        histograms = [
            node_histogram(sum_by(feature_bins, slot_totals, LEAF + 1))
            for feature_bins in bundle.bins
        ]
        entries = [
            histogram.bin.searchsorted(feature_bins)
            for histogram, feature_bins in zip(histograms, bundle.bins)
        ]
        return cls(bundle.combination, entries, histograms)

    def divided(
        self, goes_right: np.ndarray, totals: np.ndarray, split: np.ndarray
    ) -> "_BundleSums":
        """Return the sums for the next level. Left children reuse their parents' indices; right children are appended."""
        cell_slots, parent_slots, slot_sides, slot_totals = _split_groups(
            self.slot, len(self.entries[0]), goes_right, totals
        )
        child_indices = np.concatenate(
            [np.arange(len(split)), len(split) + split.cumsum() - 1]
        )
        entries, histograms = [], []
        for slot_entries, parent_histogram in zip(self.entries, self.histograms):
            slot_entries, parent_entries, entry_sides, entry_totals = _split_groups(
                slot_entries.take(parent_slots),
                len(parent_histogram.bin),
                slot_sides,
                slot_totals,
            )
            entry_nodes = child_indices.take(
                parent_histogram.node.take(parent_entries) + entry_sides * len(split)
            )
            entries.append(slot_entries)
            histograms.append(
                Histogram(
                    entry_nodes, parent_histogram.bin.take(parent_entries), entry_totals
                )
            )
        return _BundleSums(cell_slots, entries, histograms)


def _split_groups(
    group: np.ndarray, num_groups: int, goes_right: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split groups by side. Return each member's subgroup, and each non-empty subgroup's parent, side and total."""
    subgroup = goes_right * num_groups
    subgroup += group
    sums = sum_by(subgroup, totals, 2 * num_groups)
    nonempty = np.flatnonzero(sums.real > 0)
    compact_indices = np.empty(2 * num_groups, np.intp)
    compact_indices[nonempty] = np.arange(len(nonempty))
    side = (nonempty >= num_groups).astype(np.intp)
    return (
        compact_indices.take(subgroup),
        nonempty - side * num_groups,
        side,
        sums.take(nonempty),
    )


def _running_totals(histogram: Histogram, totals: np.ndarray) -> np.ndarray:
    """Return cumulative bin totals per node. The sum resets after each node to preserve precision for small totals."""
    positions = np.arange(len(histogram.node)) + histogram.node + 1
    reset_positions = (np.bincount(histogram.node) + 1).cumsum()
    increments = np.zeros(reset_positions[-1] + 1, complex)
    increments[positions], increments[reset_positions] = histogram.totals, -totals
    cumulative = increments.cumsum()
    return cumulative.take(positions) - cumulative.take(
        np.append(0, reset_positions[:-1])
    ).take(histogram.node)


def iter_leaf_masks(
    bins: np.ndarray, features: np.ndarray, cuts: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each reached leaf's index and a mask of its `bins` columns. Faster than `find_leaves` for small trees."""
    cumulative_splits = (cuts != LEAF).cumsum()
    stack = [(0, np.ones(bins.shape[1], bool))]
    while stack:
        node, node_mask = stack.pop()
        if cuts[node] == LEAF:
            yield node - cumulative_splits[node], node_mask
        else:
            right_mask = node_mask & (bins[features[node]] > cuts[node])
            children = enumerate(
                [node_mask ^ right_mask, right_mask], 2 * cumulative_splits[node] - 1
            )
            stack += [(child, mask) for child, mask in children if mask.any()]


def sum_tree_predictions(
    bins: np.ndarray, trees: Iterable[tuple[bytes, bytes, bytes]]
) -> np.ndarray:
    """Sum the trees' predictions for each column of `bins`. Columns are deduplicated before traversal."""
    sort_order = np.lexsort(bins[::-1])
    sorted_bins = bins.take(sort_order, axis=1)
    is_cell_start = np.append(
        True, (sorted_bins[:, 1:] != sorted_bins[:, :-1]).any(axis=0)
    )
    cell_bins = sorted_bins.compress(is_cell_start, axis=1)
    cell_sums = np.zeros(is_cell_start.sum())
    for features, cuts, prices in trees:
        leaves = find_leaves(
            cell_bins, np.frombuffer(features, np.uint8), np.frombuffer(cuts, np.uint8)
        )
        cell_sums += np.frombuffer(prices, "<f8").take(leaves)
    sums = np.empty(len(sort_order))
    sums[sort_order] = cell_sums.take(is_cell_start.cumsum() - 1)
    return sums


def find_leaves(bins: np.ndarray, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Return the leaf index for each column of `bins`. Input nodes and leaf indices are both ordered by node ID."""
    is_split = cuts != LEAF
    cumulative_splits = is_split.cumsum()
    left_child = np.where(is_split, 2 * cumulative_splits - 1, np.arange(len(cuts)))
    node = np.zeros(bins.shape[1], np.intp)
    level_end = 0
    while level_end < len(cuts) - 1:
        node = left_child.take(node) + _goes_right(
            bins, features.take(node), cuts.take(node)
        )
        level_end = 2 * cumulative_splits[level_end]
    return node - cumulative_splits.take(node)


def _goes_right(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    num_columns = bins.shape[1]
    return (
        bins.take(feature.astype(np.intp) * num_columns + np.arange(num_columns)) > cut
    )
