"""Persist intermediate results in the shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, lit, octet_length, zeroifnull

from lotmill.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 16


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lotmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir)


def new_scratch_location(spark: SparkSession, label: str) -> Location:
    """Return a unique path inside the checkpoint directory."""
    return get_checkpoint_dir(spark) / f"lotmill-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a large DataFrame to Parquet and read it back, so it is computed once and later scans can prune columns."""
    spark = df.sparkSession
    scratch_dir = new_scratch_location(spark, "scratch").make_temporary_folder()
    df.write.mode("append").parquet(scratch_dir.path)
    return spark.read.schema(df.schema).parquet(scratch_dir.path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitioning."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with upper bounds on its size, which operators use to choose an execution strategy."""

    frame: DataFrame
    rows: int
    size_bytes: int


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an upper bound on a row's size in a join hash table, for numeric, string and numeric array columns."""
    fixed_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)).cast(
        "bigint"
    )
    string_bytes = [
        octet_length(name) for name, sql_type in df.dtypes if sql_type == "string"
    ]
    array_bytes = [
        array_size(name) * _BYTES_PER_FIELD
        for name, sql_type in df.dtypes
        if sql_type.startswith("array")
    ]
    return sum(map(zeroifnull, string_bytes + array_bytes), fixed_bytes)


def checkpoint_and_measure(df: DataFrame) -> SizedFrame:
    """Checkpoint a DataFrame of numeric and string columns, counting rows and estimating bytes in the same job."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation,
            count("*").alias("rows"),
            F.sum(estimate_row_bytes(df)).alias("size_bytes"),
        )
    )
    metrics = observation.get
    return SizedFrame(checkpointed_df, metrics["rows"], metrics["size_bytes"] or 0)
