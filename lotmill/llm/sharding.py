"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score derived from a hash of the document ID,
with a rate equal to its weight. The lowest score is selected (CRUSH straw buckets, Weil et al., 2006).
Siblings are scored independently, so reweighting never moves a document between two unchanged subtrees.

Adding shards moves even less data. Shards added together form a generation, which is scored separately from
the region's older generations. Documents that select the new generation are routed only to the new shards.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from lotmill.llm.support.expressions import let, row_struct
from lotmill.llm.support.numbering import add_shuffled_row_number
from lotmill.sources.files import Location

_LEAVES_SCHEMA = "array<struct<label: string, weight: double, below: int>>"
_RACKS_SCHEMA = f"array<struct<label: string, weight: double, below: {_LEAVES_SCHEMA}>>"
_REGIONS_SCHEMA = (
    f"array<struct<label: string, weight: double, below: {_RACKS_SCHEMA}>>"
)


@dataclass(frozen=True)
class Shard:
    """A leaf of the hash tree. Its expected fraction of documents equals its fraction of the total weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0


@dataclass(frozen=True)
class HashTree:
    shards: tuple[Shard, ...]

    def __post_init__(self):
        weights = [shard.weight for shard in self.shards]
        if (
            len({shard.number for shard in self.shards}) < len(weights)
            or sum(weights) <= 0
            or min(weights) < 0
        ):
            raise ValueError(
                "shards need distinct numbers, no negative weight and some positive weight"
            )

    @classmethod
    def regular(cls, regions: int, racks: int, shards: int) -> "HashTree":
        """Build a uniform tree with `racks` racks per region and `shards` shards per rack, numbered from 0."""
        shard_numbers = range(regions * racks * shards)
        return cls(
            tuple(
                Shard(
                    n, f"region-{n // (racks * shards)}", f"rack-{n // shards % racks}"
                )
                for n in shard_numbers
            )
        )

    def grown(self, *new_shards: Shard) -> "HashTree":
        """Return a tree with `new_shards` added. They take their share from all others; no other documents move."""
        generation = 1 + max(shard.generation for shard in self.shards)
        return HashTree(
            self.shards
            + tuple(replace(shard, generation=generation) for shard in new_shards)
        )

    def reweighted(self, shard_number: int, weight: float) -> "HashTree":
        """Return a tree with one shard's weight updated. A weight of 0 drains the shard."""
        return HashTree(
            tuple(
                replace(s, weight=weight) if s.number == shard_number else s
                for s in self.shards
            )
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for `key`. Computes one hash per child along the path, rather than one per shard."""
        active_shards = sorted(
            (shard for shard in self.shards if shard.weight > 0),
            key=lambda shard: shard.number,
        )
        node = from_json(
            lit(json.dumps(_build_subtrees(active_shards, 0))), _REGIONS_SCHEMA
        )
        for _ in range(3):
            node = let(
                node, lambda children: _select_child(children, key.cast("string")).below
            )
        return node


def _build_subtrees(shards: Sequence[Shard], depth: int) -> list[dict] | int:
    """Build the nodes at `depth`, each with `label`, `weight` and `below` (its children, or a leaf's shard number)."""
    if depth == 3:
        return shards[0].number
    shards_by_label = defaultdict(list)
    for shard in shards:
        path = [[shard.generation, shard.region], shard.rack, shard.number]
        shards_by_label[json.dumps(path[: depth + 1])].append(shard)
    return [
        {
            "label": label,
            "weight": sum(shard.weight for shard in group),
            "below": _build_subtrees(group, depth + 1),
        }
        for label, group in shards_by_label.items()
    ]


def _select_child(children: Column, key: Column) -> Column:
    def score_child(child: Column, index: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, child.label), 11) + 1) / float(
            1 << 53
        )
        return struct((-log(uniform) / child.weight).alias("time"), index.alias("at"))

    return children[array_min(transform(children, score_child)).at]


def assign_shards(docs: DataFrame, tree: HashTree) -> DataFrame:
    """Add or replace each row's `shard`, determined only by `doc_id`, and its `slot` within that shard.

    Slots are numbered consecutively from 0 in a deterministic shuffled order. Numbering is distributed across
    tasks, so shards can be any size. Rows with the same ID, including null, share a shard and get adjacent
    slots ordered by `text`. Empty input returns an empty DataFrame.
    """
    with_shard = docs.select(
        row_struct(docs, without=("shard", "slot")).alias("row"),
        tree.shard_of(col("doc_id")).alias("shard"),
    )
    with_slot = add_shuffled_row_number(
        with_shard, "shard", xxhash64("row.doc_id"), col("row.text"), "slot"
    )
    return with_slot.select("row.*", "shard", "slot")


def write_shards(docs: DataFrame, tree: HashTree, output_dir: Location) -> DataFrame:
    """Write `assign_shards` output to a new directory as Parquet partitioned by `shard`, and read it back."""
    assigned = assign_shards(docs, tree)
    assigned.write.partitionBy("shard").parquet(output_dir.path)
    read_schema = StructType([*assigned.drop("shard").schema, assigned.schema["shard"]])
    return docs.sparkSession.read.schema(read_schema).parquet(output_dir.path)
