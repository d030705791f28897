"""Inputs for the corpus jobs: tables at `<data_dir>/<name>.parquet` and a tokenizer file."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lotmill.errors import MissingInputError
from lotmill.sources.tables import table_location

DOCUMENTS = "documents"
LABELS = "labels"
PAGES = "pages"
CONVERSATIONS = "conversations"

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
TOKENIZER_FILE = "byte_bpe_50k.json"

# A single file in this size range is one row group, and so one task, but holds enough text to keep several cores busy.
_REPARTITION_SIZE_RANGE = range(4 << 20, 128 << 20)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table for CPU-intensive processing, repartitioning it if it is a single mid-sized file."""
    location = table_location(spark, data_dir, DOCUMENTS).require(f"table {DOCUMENTS}")
    docs = spark.read.parquet(location.path)
    if location.is_file() and location.size_bytes() in _REPARTITION_SIZE_RANGE:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def default_tokenizer() -> str:
    """Return the URI of the byte-level tokenizer in the local directory given by `$TOKENIZER_DIR`."""
    if TOKENIZER_FOLDER_VARIABLE not in os.environ:
        raise MissingInputError(
            f"give a tokenizer file, or set {TOKENIZER_FOLDER_VARIABLE} to the folder of {TOKENIZER_FILE}"
        )
    return f"file://{Path(os.environ[TOKENIZER_FOLDER_VARIABLE], TOKENIZER_FILE).resolve()}"
