"""Read streaming sources and write them to tables with exactly-once semantics."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotmill.schemas import Schema, to_ddl
from lotmill.session import run_concurrently
from lotmill.sources.batches import AppendTable, MergeFunction, UpsertTable
from lotmill.sources.files import Location
from lotmill.sources.tables import table_location, nan_to_null
from lotmill.sources.warehouse import Warehouse

# State grows with the input, so it is kept on the executors' disks and checkpointed incrementally.
_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# State store options are set on the shared session during query startup, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()

# By default Spark skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval for a streaming query.

    If `interval` is set, e.g. "1 minute", the query runs until stopped. Otherwise it processes all
    available files and terminates.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class LiveTable:
    """A streaming target table. Rows are upserted if `merge` is set and appended otherwise."""

    name: str
    merge: MergeFunction | None = None

    def open(self, warehouse: Warehouse) -> AppendTable | UpsertTable:
        location = warehouse.table(self.name)
        return (
            AppendTable(location)
            if self.merge is None
            else UpsertTable(location, self.merge)
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the table as of its last committed micro-batch. Safe to call while the stream runs."""
        return self.open(warehouse).read()


@dataclass(frozen=True)
class Sink:
    """A target table and the transformation applied to each micro-batch before it is written."""

    table: LiveTable
    rows_of: Callable[[DataFrame], DataFrame] = lambda batch: batch

    def write(self, warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
        self.table.open(warehouse).write(self.rows_of(batch), batch_id)


def read_stream(
    spark: SparkSession, data_dir: str, name: str, schema: Schema, pace: Pace
) -> DataFrame:
    """Read a table as a stream with an explicit schema, converting NaN to null."""
    location = table_location(spark, data_dir, name).require(f"table {name}")
    reader = spark.readStream.options(
        maxFilesPerTrigger=pace.files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return nan_to_null(
        reader.schema(to_ddl(schema)).parquet(_to_glob_pattern(location))
    )


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream on a non-null ID column.

    IDs stay in state indefinitely because a message may be redelivered at any time; no other
    columns are stored. Streaming `dropDuplicates` shuffles every row, so each Arrow batch is
    deduplicated before the shuffle to limit skew from a heavily duplicated message.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )


def run_stream(
    stream: DataFrame, warehouse: Warehouse, sinks: Sequence[Sink], pace: Pace
) -> DataFrame:
    """Write each micro-batch to all sinks and return the first sink's table when the query terminates.

    The checkpoint is stored under that table's name. On restart, Spark replays an interrupted batch
    with the same batch ID and the tables overwrite its output, so writes are idempotent.
    """
    spark = stream.sparkSession
    primary_sink = sinks[0]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Sinks may read the batch several times, so persist it to run its stateful operators only once.
        batch.persist()
        try:
            run_concurrently(
                spark,
                *(partial(sink.write, warehouse, batch, batch_id) for sink in sinks),
            )
        finally:
            batch.unpersist()

    trigger = (
        {"availableNow": True}
        if pace.interval is None
        else {"processingTime": pace.interval}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _QUERY_START_LOCK, _state_store_defaults(spark):
        query = writer.option(
            "checkpointLocation",
            warehouse.stream_progress(primary_sink.table.name).path,
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    table = primary_sink.table.open(warehouse)
    return (
        table.read()
        if table.exists()
        else primary_sink.rows_of(spark.createDataFrame([], stream.schema))
    )


def _to_glob_pattern(location: Location) -> str:
    """Convert a single-file path to a glob, since the file source only accepts directories and globs."""
    if not location.is_file():
        return location.path
    parent_dir, _, name = location.path.rpartition("/")
    return f"{parent_dir}/{{{name}}}"


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store options so a query can copy them at startup."""
    options = dict(_STATE_STORE_OPTIONS)
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and Spark's default of 200 is far too many for one machine.
        options["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_options = {
        key: value
        for key, value in options.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in unset_options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in unset_options:
            spark.conf.unset(key)
