"""Top-k row selection for arbitrarily large tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotmill.operators.quantiles import order_statistics
from lotmill.sources.scratch import checkpoint


def highest(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return up to `limit` rows with the highest values in an integer column. Ties spanning the cutoff are all dropped.

    The cutoff is found with histograms, because a sort and limit would send `limit` rows from every partition
    to a single task.
    """
    df = checkpoint(df)
    cutoff_stats = order_statistics(
        df, [column], lambda n_rows: [n_rows - limit - 1] if n_rows > limit else []
    )[column]
    return (
        df.filter(col(column) > max(cutoff_stats.values.values()))
        if cutoff_stats.values
        else df
    )
