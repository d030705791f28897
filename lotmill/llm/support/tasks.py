"""Helpers for running Python in Spark tasks: shipping code to executors and bounding memory usage."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from lotmill.llm.support import ragged
from lotmill.llm.support.expressions import or_empty
from lotmill.sources.scratch import new_scratch_location

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def share_file(
    spark: SparkSession, label: str, suffix: str, content: bytes | Iterable[bytes]
) -> str:
    """Write a uniquely named file to shared storage, where any new executor can fetch it, and return its URI."""
    folder = new_scratch_location(spark, label).make_temporary_folder()
    file = folder / (folder.path.rpartition("/")[2] + suffix)
    file.write_bytes(content)
    return file.uri()


def ship_package(spark: SparkSession) -> None:
    """Make lotmill importable on the executors, once per application."""
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts:
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                _add_sources(archive, resources.files("lotmill"), "lotmill")
            spark.sparkContext.addPyFile(
                share_file(spark, "code", ".zip", buffer.getvalue())
            )
            _shipped_contexts.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, path: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python workers: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(or_empty(text))


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield `(row_slice, chunk)` pairs of whole texts, bounded by byte size. Spark sizes its batches by row count."""
    for row_slice in ragged.chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    ):
        chunk = texts[row_slice]
        yield row_slice, (
            chunk.combine_chunks() if isinstance(chunk, pa.ChunkedArray) else chunk
        )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int
) -> Callable[[Column], Column]:
    """Wrap `func` as an Arrow UDF. It receives chunks from `iter_text_chunks` and must return one value per text."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_chunks(batch, max_bytes):
                yield func(texts)

    udf = arrow_udf(apply_in_chunks, return_type)
    return lambda text: udf(sanitize_text(text))
