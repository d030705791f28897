import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from lotmill.llm import jobs
from lotmill.llm.sharding import HashTree, Shard, assign_shards, write_shards
from lotmill.sources.files import Location
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import read_records, rows

TREE = HashTree.regular(2, 3, 4)
NUM_KEYS = 60_000


def count_shard_moves(spark, old_tree, new_tree):
    """Return the key count for each (old shard, new shard) pair, including keys that do not move."""
    assignments_df = spark.range(NUM_KEYS).select(
        old_tree.shard_of(col("id")).alias("old"),
        new_tree.shard_of(col("id")).alias("new"),
    )
    return {
        (old, new): count
        for old, new, count in assignments_df.groupBy("old", "new").count().collect()
    }


def assert_contiguous_slots(assignments):
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_adding_a_shard_moves_only_its_share_of_keys(spark):
    grown_once = TREE.grown(Shard(24, "region-1", "rack-2"))
    grown_twice = grown_once.grown(Shard(25, "region-1", "rack-2", weight=2))
    for old_tree, new_tree, shard_id, share in [
        (TREE, grown_once, 24, 1 / 25),
        (grown_once, grown_twice, 25, 2 / 27),
    ]:
        moves = {
            pair: count
            for pair, count in count_shard_moves(spark, old_tree, new_tree).items()
            if pair[0] != pair[1]
        }
        assert {new for _, new in moves} == {shard_id}
        assert sum(moves.values()) == pytest.approx(NUM_KEYS * share, rel=0.08)


def test_reweighting_rebalances_proportionally_along_the_changed_path_only(spark):
    moves = count_shard_moves(spark, TREE, TREE.reweighted(0, 3))
    for shard in range(24):
        n_assigned = sum(count for (_, new), count in moves.items() if new == shard)
        assert n_assigned == pytest.approx(
            NUM_KEYS * (3 if shard == 0 else 1) / 26, rel=0.08
        )
    for old, new in moves:
        changed_subtree_size = next(
            (size for size in (12, 4, 1) if old // size != new // size), None
        )
        assert changed_subtree_size is None or new // changed_subtree_size == 0


def test_shifting_weight_within_a_rack_does_not_affect_other_racks(spark):
    moves = count_shard_moves(spark, TREE, TREE.reweighted(4, 0).reweighted(5, 2))
    assert all(
        new != 4 and (old == new or {old, new} <= {4, 5, 6, 7}) for old, new in moves
    )


def test_slots_are_contiguous_and_independent_of_partitioning(
    spark, configure, tight_limits
):
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                *EDGE_CASE_TEXTS,
                *map(str, range(300)),
                (None, "a"),
                (None, "b"),
                (3, "one"),
            ],
        )
    )
    assignments_df = assign_shards(docs.withColumn("shard", lit("old")), TREE)
    assert_conflicting_columns_preserved(assignments_df)
    assignments = rows(assignments_df, "shard", "slot", "doc_id", "text")
    assert len(assignments) == 311
    assert_contiguous_slots([assignment[:2] for assignment in assignments])
    configure("spark.sql.shuffle.partitions", 19)
    assert (
        rows(assign_shards(docs, TREE), "shard", "slot", "doc_id", "text")
        == assignments
    )


def test_handles_empty_input(spark, output_dir):
    assert (
        write_shards(
            create_documents_df(spark, []), TREE, Location(spark, output_dir)
        ).count()
        == 0
    )


def test_manifest_describes_written_shards(spark, medium_dir, output_dir):
    manifest = collect_by_id(jobs.shard_documents(spark, medium_dir, output_dir))
    payloads = {
        record["doc_id"]: record["text"].encode()
        for record in read_records(medium_dir, "documents")
    }
    actual = {
        doc_id: (entry["size"], entry["text_crc32"])
        for doc_id, entry in manifest.items()
    }
    assert actual == {
        doc_id: (len(payload) + 8, zlib.crc32(payload))
        for doc_id, payload in payloads.items()
    }
    assert_contiguous_slots(
        [(entry["shard"], entry["slot"]) for entry in manifest.values()]
    )
    assert {entry["shard"] for entry in manifest.values()} == set(range(24))
    assert {
        entry["grown_shard"]
        for entry in manifest.values()
        if entry["grown_shard"] != entry["shard"]
    } == {24}
