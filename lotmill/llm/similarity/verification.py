"""Verify candidate sets by exact Jaccard similarity, one tile at a time.

A tile is one cell plus a bounded subset of the sets that probe it, so a large cluster of near duplicates
is spread across many tasks. Rather than emitting pairs, a tile emits one row per set, with its link count
and the leader (smallest `set_no`) of its connected component within the tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lotmill.llm.similarity.candidates import weight
from lotmill.llm.similarity.settings import JoinSettings
from lotmill.llm.support import ragged
from lotmill.operators.lookups import Lookup, join_lookups
from lotmill.sources.scratch import checkpoint

_LINK_COLUMNS = ("set_no", "leader", "links")
_SET_METADATA_FIELDS = ("set_no", "rank", "copies", "probes", "resides")

# Shingles shared by at most this many sets are counted pairwise; the rest use matrix multiplication.
_RARE_SHINGLE_THRESHOLD = 4
_MATRIX_COLUMNS = 4096


def verify_candidates(
    sets: DataFrame, probes: DataFrame, copies: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Compare candidate sets and return rows of `set_no`, `leader` and `links`.

    A set may have several rows; their `links` sum to the number of documents it links to.
    """
    probes = checkpoint(probes)
    salt_counts = probes.groupBy("cell").agg(
        ceil(F.sum(weight()) / settings.cell_shingles).alias("lanes")
    )
    salt_lookup = Lookup.of(salt_counts, ["cell"])
    salted_probes = join_lookups(probes, salt_lookup).withColumn(
        "lane", pmod(xxhash64("set_no", "cell"), "lanes")
    )
    cell_members = join_lookups(sets.select("set_no", "cell"), salt_lookup)
    replicated_members = cell_members.withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )

    assignment_keys = ["set_no", "cell", "lane"]
    roles = salted_probes.select(*assignment_keys, lit(True).alias("visits")).union(
        replicated_members.select(*assignment_keys, lit(False))
    )
    by_set = roles.repartition("set_no").groupBy(*assignment_keys)
    assignments = by_set.agg(
        bool_or("visits").alias("probes"), bool_or(~col("visits")).alias("resides")
    )
    assigned_sets = assignments.join(copies, "set_no").join(
        sets.select("set_no", "rank", "shingles"), "set_no"
    )
    tiles = assigned_sets.repartition("cell", "lane").groupBy("cell", "lane")
    tile_sets = tiles.agg(
        collect_list(struct(*_SET_METADATA_FIELDS, "shingles")).alias("sets")
    ).select("sets")
    schema = ", ".join(f"{name} bigint" for name in _LINK_COLUMNS)
    return tile_sets.mapInArrow(
        lambda batches: _compare_tiles(batches, settings.min_percent), schema
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets, tile_offsets = batch["sets"].flatten(), ragged.lengths_to_offsets(
            batch["sets"].value_lengths().to_numpy()
        )
        metadata = {
            name: sets.field(name).to_numpy(zero_copy_only=False)
            for name in _SET_METADATA_FIELDS
        }
        shingles, offsets = ragged.unpack_lists(sets.field("shingles"))
        links = [np.zeros((len(_LINK_COLUMNS), 0), np.int64)]
        for start, stop in zip(tile_offsets[:-1], tile_offsets[1:]):
            set_offsets = offsets[start : stop + 1]
            overlap = _count_shared_shingles(
                shingles[set_offsets[0] : set_offsets[-1]], set_offsets - set_offsets[0]
            )
            sizes = np.diff(set_offsets)
            is_similar = 100 * overlap >= min_percent * (
                sizes[:, None] + sizes - overlap
            )
            links.append(
                _build_links(
                    is_similar,
                    **{name: values[start:stop] for name, values in metadata.items()},
                )
            )
        yield pa.record_batch(list(np.concatenate(links, axis=1)), names=_LINK_COLUMNS)


def _count_shared_shingles(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the intersection size for every pair of distinct sets in a tile."""
    n_sets = len(offsets) - 1
    order = np.argsort(shingles)
    set_indices = ragged.parent_indices(offsets)[order]
    run_offsets = ragged.run_offsets(shingles[order])
    starts = run_offsets[:-1]
    frequencies = np.diff(run_offsets)

    overlap = np.zeros((n_sets, n_sets), np.int64)
    for count in range(2, min(_RARE_SHINGLE_THRESHOLD, n_sets) + 1):
        postings = set_indices[starts[frequencies == count, None] + np.arange(count)]
        pairs = postings[:, :, None] * n_sets + postings[:, None, :]
        overlap += np.bincount(pairs.ravel(), minlength=overlap.size).reshape(
            overlap.shape
        )

    frequent_indices = np.flatnonzero(frequencies > _RARE_SHINGLE_THRESHOLD)
    for chunk_start in range(0, len(frequent_indices), _MATRIX_COLUMNS):
        columns = frequent_indices[chunk_start : chunk_start + _MATRIX_COLUMNS]
        counts = frequencies[columns]
        incidence = np.zeros((n_sets, len(columns)), np.float32)
        incidence[
            set_indices[ragged.concat_ranges(starts[columns], counts)],
            np.repeat(np.arange(len(columns)), counts),
        ] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap


def _build_links(
    is_similar: np.ndarray,
    set_no: np.ndarray,
    rank: np.ndarray,
    copies: np.ndarray,
    probes: np.ndarray,
    resides: np.ndarray,
) -> np.ndarray:
    """Compute `_LINK_COLUMNS` for the pairs assigned to this tile: a probing set and a lower-ranked cell member."""
    adjacency = is_similar & probes[:, None] & resides & (rank[:, None] > rank)
    adjacency |= adjacency.T
    leader = set_no
    while (
        (min_leader := np.where(adjacency, leader, leader[:, None]).min(axis=1))
        < leader
    ).any():
        leader = min_leader
    return np.stack([set_no, leader, adjacency @ copies])[:, adjacency.any(axis=1)]
