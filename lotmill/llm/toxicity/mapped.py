"""Character model for large n-gram tables: Spark aggregates and sorts the counts, and tasks memory-map the files.

There is one file per n-gram order: a zero record followed by (key, cumulative count) records sorted by key.
N-grams with the same history are contiguous, so two binary searches give their distinct count and total count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotmill.llm.support.tasks import share_file
from lotmill.llm.toxicity.characters import ORDER, SYMBOL_BITS, CharacterModel
from lotmill.sources.scratch import SizedFrame

_INTEGER = np.dtype("<i8")
_NGRAMS_PER_PART = 1 << 19


class MappedCharacterModel(CharacterModel):
    """Memory-mapped `CharacterModel` that returns the same costs without loading all n-grams into any process."""

    def __init__(self, ngram_counts: SizedFrame):
        """Write the model files from (`gram`, `count`) rows, one partition at a time."""
        spark = ngram_counts.frame.sparkSession
        self._files = []
        for order in range(1, ORDER + 1):
            uri = share_file(
                spark, "grams", ".bin", _iter_file_parts(ngram_counts, order)
            )
            spark.sparkContext.addFile(uri)
            self._files.append(uri.rpartition("/")[2])

    def costs(self, keys: np.ndarray) -> np.ndarray:
        unique_keys, inverse = np.unique(keys.view(np.int64), return_inverse=True)
        probability = np.full(len(unique_keys), 0.5**SYMBOL_BITS)
        for order, filename in enumerate(self._files, 1):
            records = np.asarray(
                np.memmap(SparkFiles.get(filename), _INTEGER, mode="r")
            ).reshape(-1, 2)
            ngrams = unique_keys & _suffix_mask(order)
            _, counts = _range_totals(records, ngrams, ngrams)
            n_successors, total = _range_totals(
                records, ngrams & ~_suffix_mask(1), ngrams | _suffix_mask(1)
            )
            np.divide(
                counts + n_successors * probability,
                total + n_successors,
                out=probability,
                where=n_successors > 0,
            )
        return -np.log(probability)[inverse]


def _suffix_mask(order: int) -> int:
    """Return the bitmask for an n-gram's last `order` symbols, signed to match Spark's bigint."""
    return -1 if order == ORDER else (1 << SYMBOL_BITS * order) - 1


def _range_totals(
    records: np.ndarray, min_keys: np.ndarray, max_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of n-grams and the sum of their counts for each inclusive key range."""
    keys = records[1:, 0]
    cumulative_counts = records[:, 1]
    start = np.searchsorted(keys, min_keys)
    stop = np.searchsorted(keys, max_keys, "right")
    return stop - start, cumulative_counts[stop] - cumulative_counts[start]


def _iter_file_parts(ngram_counts: SizedFrame, order: int) -> Iterator[bytes]:
    counts = ngram_counts.frame.groupBy(
        col("gram").bitwiseAND(_suffix_mask(order)).alias("key")
    ).sum("count")
    sorted_df = counts.repartitionByRange(
        ngram_counts.rows // _NGRAMS_PER_PART + 1, "key"
    ).sortWithinPartitions("key")
    running_total = 0
    yield np.zeros(2, _INTEGER).tobytes()
    for (packed,) in sorted_df.mapInArrow(
        _pack_records, "records binary"
    ).toLocalIterator():
        records = np.frombuffer(packed, _INTEGER).reshape(-1, 2).copy()
        records[:, 1] = running_total + np.cumsum(records[:, 1])
        running_total = records[-1, 1]
        yield records.tobytes()


def _pack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        records = np.column_stack([column.to_numpy() for column in batch.columns])
        yield pa.record_batch({"records": [records.astype(_INTEGER).tobytes()]})
