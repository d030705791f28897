"""Size thresholds for broadcasts and single-task processing. Above them, operators use a distributed strategy.

Both are Spark config options, so they can be tuned to the cluster's executor size. They affect
query plans, never results.
"""

from pyspark.sql import SparkSession

BROADCAST_MAX_BYTES_KEY = "spark.lotmill.broadcastMaxBytes"
TASK_MAX_ROWS_KEY = "spark.lotmill.taskMaxRows"

_BROADCAST_MAX_BYTES = 64 * 1024 * 1024
_TASK_MAX_ROWS = 500_000


def broadcast_max_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_MAX_BYTES_KEY, str(_BROADCAST_MAX_BYTES)))


def task_max_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may sort."""
    return int(spark.conf.get(TASK_MAX_ROWS_KEY, str(_TASK_MAX_ROWS)))
