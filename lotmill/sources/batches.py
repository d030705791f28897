"""Incrementally updated tables with idempotent batch writes.

Each batch is one Parquet directory, `batch=<number>`, numbered from 0. A batch is committed once Spark writes
its `_SUCCESS` marker, and replaying it overwrites it. Concurrent writers are not supported.

Readers never list a table's directories, and open at most a few hundred regardless of the number of batches.
"""

from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from lotmill.errors import MissingInputError
from lotmill.sources.files import Location, overwrite_writer

BATCH_COLUMN = "batch"

# Reading more change batches than this is too slow, regardless of their size.
_MAX_CHANGES = 256

# Number of appended batches per bundle at each compaction level. Each size divides the next.
BUNDLE_SIZES = (256, 65_536)

MergeFunction = Callable[[DataFrame], DataFrame]


class BatchLog:
    """A log of batch directories, written sequentially so that only the last can be uncommitted."""

    def __init__(self, location: Location):
        self.location = location

    def folder(self, batch: int) -> Location:
        return self.location / f"{BATCH_COLUMN}={batch}"

    def exists(self) -> bool:
        return self.folder(0).is_complete()

    def next_batch(self) -> int:
        """Return the number of the first missing or uncommitted batch, using exponential search."""
        low, high = 0, 0
        while self.folder(high).is_complete():
            low, high = high + 1, 2 * high + 1
        return bisect_left(
            range(high),
            True,
            low,
            key=lambda batch: not self.folder(batch).is_complete(),
        )

    def batches(self) -> range:
        """Return the committed batch numbers."""
        return range(self.next_batch())

    def write(self, rows: DataFrame, batch: int) -> None:
        """Append the next batch or overwrite the last. Raise `ValueError` otherwise, as readers could miss the rows."""
        if (batch and not self.folder(batch - 1).is_complete()) or self.folder(
            batch + 1
        ).is_complete():
            raise ValueError(
                f"batch {batch} is out of turn at {self.location}, where {self.next_batch()} is next"
            )
        overwrite_writer(rows).parquet(self.folder(batch).path)

    def read_numbered(self, batches: range) -> DataFrame:
        """Read the given batches, including the `batch` partition column."""
        reader = self.location.spark.read.option("basePath", self.location.path)
        return reader.parquet(*(self.folder(batch).path for batch in batches))


class AppendTable(BatchLog):
    """A table to which each batch appends rows atomically.

    Consecutive earlier batches are compacted into bundles, which are read in their place. Each row is
    copied once per level in `BUNDLE_SIZES`.
    """

    def write(self, rows: DataFrame, batch: int) -> None:
        super().write(rows, batch)
        for size in BUNDLE_SIZES:
            if batch >= size:
                self._bundle_before(batch, size)

    def read(self, only: range | None = None) -> DataFrame:
        """Read all committed batches, or those in `only`. Raise `MissingInputError` if there are none."""
        batches = self.batches() if only is None else only
        if not batches:
            raise MissingInputError(f"no complete batch found at {self.location}")
        return self.location.spark.read.parquet(*self._paths(batches))

    def _bundles(self, size: int) -> BatchLog:
        return BatchLog(self.location / f"_bundles/of-{size}")

    def _bundle_before(self, batch: int, size: int) -> None:
        """Compact earlier batches into bundles. The current batch is excluded because it may be replayed."""
        bundles = self._bundles(size)
        reader = self.location.spark.read.option("mergeSchema", True)
        for bundle_id in range(bundles.next_batch(), batch // size):
            bundles.write(
                reader.parquet(
                    *self._paths(range(bundle_id * size, (bundle_id + 1) * size))
                ),
                bundle_id,
            )

    def _paths(self, batches: range) -> list[str]:
        """Return the paths that cover exactly these batches, preferring the largest committed bundles."""
        directories = []
        for size in reversed(BUNDLE_SIZES):
            if len(batches) >= size and batches.start % size == 0:
                bundles = self._bundles(size)
                bundle_ids = bundles.batches()[
                    batches.start // size : batches.stop // size
                ]
                directories += map(bundles.folder, bundle_ids)
                batches = batches[len(bundle_ids) * size :]
        return [
            directory.path for directory in (*directories, *map(self.folder, batches))
        ]


class UpsertTable:
    """A merge-on-read table in which each batch upserts rows by key.

    A batch writes only its own rows, regardless of the table's size. Reads apply `merge`, which
    reduces the rows of several batches to one per key. Once the changes are larger than the latest
    snapshot they are compacted into a new one, which keeps both read cost and total rewrite cost
    proportional to the data size.
    """

    def __init__(
        self, location: Location, merge: MergeFunction, compact_every: int = 16
    ):
        self._changes = BatchLog(location / "changes")
        self._snapshots = BatchLog(location / "compacted")
        self._merge = merge
        self._compact_every = compact_every

    def exists(self) -> bool:
        return self._changes.exists()

    def write(self, rows: DataFrame, batch: int) -> None:
        self._changes.write(rows, batch)
        if batch and batch % self._compact_every == 0:
            self._compact_before(batch)

    def read(self) -> DataFrame:
        """Return one merged row per key. Raise `MissingInputError` if no batch is committed."""
        batches_by_log = self._live_parts(self._changes.next_batch())
        if not batches_by_log:
            raise MissingInputError(
                f"no complete batch found at {self._changes.location}"
            )
        return self._merged(batches_by_log)

    def _coverage(self, snapshot_id: int) -> Location:
        """Return the metadata file with a snapshot's batch count. It is written first, so every committed snapshot has one."""
        return self._snapshots.location / f"coverage-{snapshot_id}.json"

    def _live_parts(self, end_batch: int) -> dict[BatchLog, range]:
        """Return the latest snapshot, if any, and any later changes up to `end_batch` (exclusive)."""
        snapshot_range = self._snapshots.batches()[-1:]
        num_compacted = (
            self._coverage(snapshot_range[0]).read_json()["batches"]
            if snapshot_range
            else 0
        )
        batches_by_log = {
            self._snapshots: snapshot_range,
            self._changes: range(num_compacted, end_batch),
        }
        return {log: batches for log, batches in batches_by_log.items() if batches}

    def _merged(self, batches_by_log: dict[BatchLog, range]) -> DataFrame:
        """Merge the snapshot and changes. Each snapshot adds at least one batch, so its number sorts before later changes."""
        df, *other_dfs = (
            log.read_numbered(batches) for log, batches in batches_by_log.items()
        )
        return self._merge(df.unionByName(*other_dfs) if other_dfs else df).drop(
            BATCH_COLUMN
        )

    def _compact_before(self, batch: int) -> None:
        """Compact earlier batches into a snapshot if needed. The current batch is excluded because it may be replayed."""
        batches_by_log = self._live_parts(batch)
        change_batches = batches_by_log.get(self._changes, ())
        sizes = {
            log: sum(
                log.folder(batch_id).size_bytes() for batch_id in batches_by_log[log]
            )
            for log in batches_by_log
        }
        if (
            sizes.get(self._changes, 0) > sizes.get(self._snapshots, 0)
            or len(change_batches) > _MAX_CHANGES
        ):
            snapshot_id = self._snapshots.next_batch()
            self._coverage(snapshot_id).write_json({"batches": batch})
            self._snapshots.write(self._merged(batches_by_log), snapshot_id)


def last_write_wins(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the row from the latest batch for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*keys)
            .agg(max_by(struct("*"), BATCH_COLUMN).alias("latest"))
            .select("latest.*")
        )

    return merge
