"""Helpers for creating a Spark session and submitting jobs."""

import gc
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The JVM never JIT-compiles larger methods, so Spark should split such code rather than leave it interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Master, memory and shuffle partitions come from `options` or spark-submit."""
    return (
        SparkSession.builder.appName("lotmill")
        .config(map={**_SESSION_OPTIONS, **(options or {})})
        .getOrCreate()
    )


def heap_mb(spark: SparkSession) -> int:
    """Return the driver JVM's maximum heap size in megabytes."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory() >> 20


def release_unused_resources(spark: SparkSession) -> None:
    """Trigger Python and JVM garbage collection so that memory usage does not accumulate across jobs.

    Spark cleans up broadcasts and shuffles only after Python and then the JVM have garbage-collected the DataFrames
    that used them. Without an explicit GC the JVM grows its heap instead, and only a full GC releases that memory.
    Py4J notifies the JVM asynchronously, so objects that Python has just released are freed on the next call.
    """
    gc.collect()
    spark._jvm.java.lang.System.gc()


def executor_size(spark: SparkSession) -> tuple[int, int]:
    """Return an executor's heap size in megabytes and its number of task slots."""
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local":
        return heap_mb(spark), sc.defaultParallelism
    num_executors = max(sc._jsc.sc().getExecutorMemoryStatus().size() - 1, 1)
    cores = spark.conf.get("spark.executor.cores", None) or -(
        -sc.defaultParallelism // num_executors
    )
    return sc._jsc.sc().executorMemory(), int(cores)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Results are returned in the order of `actions`. All actions finish before any error is raised.
    """
    with ThreadPoolExecutor(max_workers=max_workers or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )
