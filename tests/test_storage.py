from pathlib import Path
from types import SimpleNamespace

import pytest

from lotmill.errors import MissingInputError
from lotmill.sources import batches, scratch
from lotmill.sources.batches import AppendTable, UpsertTable, last_write_wins
from lotmill.sources.files import Location
from tests.support import rows, create_partitioned_df


def test_uncommitted_batch_is_ignored_and_overwritten(spark, warehouse):
    table = AppendTable(warehouse.table("numbers"))
    with pytest.raises(MissingInputError):
        table.read()
    table.write(spark.range(0, 2), batch=0)
    table.write(spark.range(100, 105), batch=1)
    Path(table.folder(1).path, "_SUCCESS").unlink()
    assert rows(table.read(), "id") == [(0,), (1,)]
    table.write(spark.range(2, 3), table.next_batch())
    assert rows(table.read(), "id") == [(0,), (1,), (2,)]


def test_batch_commits_when_success_markers_are_disabled(spark, warehouse, configure):
    configure("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    table = AppendTable(warehouse.table("numbers"))
    table.write(spark.range(2), batch=0)
    assert list(table.batches()) == [0]


def get_input_dirs(df):
    return {path.rpartition("/")[0] for path in df.inputFiles()}


def test_compaction_reduces_input_dirs_and_replays_are_idempotent(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(batches, "BUNDLE_SIZES", (2, 6))
    monkeypatch.delattr(Location, "child_names")
    table = AppendTable(warehouse.table("numbers"))
    for batch_id in range(15):
        if batch_id in (5, 6):
            table.write(spark.range(100, 103), batch_id)
        table.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert rows(table.read(), "id") == [(row_id,) for row_id in range(15)]
    assert len(get_input_dirs(table.read())) == 4
    for batch_ids in (range(5), range(6, 13), range(3, 9)):
        assert rows(table.read(batch_ids), "id") == [(row_id,) for row_id in batch_ids]
    assert spark.read.parquet(table.location.path).count() == 15


def test_uncommitted_bundle_is_ignored_and_rewritten(spark, warehouse, monkeypatch):
    monkeypatch.setattr(batches, "BUNDLE_SIZES", (3,))
    table = AppendTable(warehouse.table("numbers"))
    for batch_id in range(4):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    next(Path(table.location.path).glob("_bundles/*/*/_SUCCESS")).unlink()
    assert (table.read().count(), len(get_input_dirs(table.read()))) == (4, 4)
    table.write(spark.range(4, 5), 4)
    assert (table.read().count(), len(get_input_dirs(table.read()))) == (5, 3)


def test_out_of_order_batch_is_rejected(spark, warehouse):
    table = AppendTable(warehouse.table("numbers"))
    for batch_id in range(2):
        table.write(spark.range(1), batch_id)
    for batch_id in (0, 3):
        with pytest.raises(ValueError, match="where 2 is next"):
            table.write(spark.range(1), batch_id)


def test_upserts_are_read_from_latest_committed_snapshot(spark, warehouse, monkeypatch):
    monkeypatch.delattr(Location, "child_names")
    table = UpsertTable(
        warehouse.table("versions"), last_write_wins("key"), compact_every=2
    )
    for batch_id in range(7):
        table.write(
            create_partitioned_df(
                spark, key=["always", f"only {batch_id}"], version=[batch_id] * 2
            ),
            batch_id,
        )
    expected = {"always": 6} | {f"only {batch_id}": batch_id for batch_id in range(7)}
    assert (
        dict(rows(table.read(), "key", "version")),
        len(get_input_dirs(table.read())),
    ) == (expected, 2)
    max(Path(warehouse.table("versions").path).glob("compacted/*/_SUCCESS")).unlink()
    assert (
        dict(rows(table.read(), "key", "version")),
        len(get_input_dirs(table.read())),
    ) == (expected, 4)


def test_upserts_survive_replays_and_compaction(spark, warehouse):
    table = UpsertTable(
        warehouse.table("versions"), last_write_wins("key"), compact_every=2
    )
    expected = {}
    for batch_id in (0, 1, 2, 2, 3, 4):
        keys = [None, "always", f"only {batch_id}"]
        table.write(
            create_partitioned_df(spark, key=keys, version=[batch_id] * 3), batch_id
        )
        expected |= dict.fromkeys(keys, batch_id)
    assert dict(rows(table.read(), "key", "version")) == expected
    assert len(table.read().inputFiles()) < len(
        list(Path(warehouse.table("versions").path).glob("changes/*/part*"))
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )
    assert scratch.checkpoint_and_measure(spark.range(3)).rows == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
