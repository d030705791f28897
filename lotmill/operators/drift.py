"""Measure feature distribution drift between two tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)

from lotmill.operators.ranking import running_totals
from lotmill.session import create_small_dataframe
from lotmill.sources.scratch import checkpoint_and_measure


def feature_drift(
    listings: DataFrame, requests: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return both tables' row counts and means, and the exact Kolmogorov-Smirnov `distance`, for each feature.

    Each table is scanned once for value counts. The difference between the empirical CDFs is then a single running
    total over the distinct values, distributed across tasks regardless of cardinality. Features must not be null.
    """

    def unpivot_features(df: DataFrame, is_listing: bool) -> DataFrame:
        feature_values = array(*(col(name).cast("double") for name in features))
        return df.select(
            posexplode(feature_values).alias("number", "value"),
            lit(is_listing).alias("is_listing"),
        )

    grouped = (
        unpivot_features(listings, True)
        .union(unpivot_features(requests, False))
        .groupBy("number", "value")
    )
    counts = checkpoint_and_measure(
        grouped.agg(
            count_if("is_listing").alias("listing"),
            count_if(~col("is_listing")).alias("request"),
        )
    )
    sources = ("listing", "request")
    totals = (
        counts.frame.filter("number = 0")
        .agg(*(zeroifnull(F.sum(source)).alias(source) for source in sources))
        .first()
    )

    # Scaling by the common denominator makes the CDF difference an exact integer.
    scaled_diff = (
        col("listing").cast("decimal(19)") * totals.request
        - col("request").cast("decimal(19)") * totals.listing
    )
    max_cdf_diff = F.max(F.abs(col("weight_before") + scaled_diff)).cast("double")
    metrics_df = (
        running_totals(counts, ["number"], ["value"], scaled_diff)
        .groupBy("number")
        .agg(
            *(
                try_divide(
                    F.sum(col("value") * col(source)), lit(totals[source])
                ).alias(f"{source}_mean")
                for source in sources
            ),
            try_divide(max_cdf_diff, lit(float(totals.listing * totals.request))).alias(
                "distance"
            ),
        )
    )
    row_counts = {f"{source}_count": totals[source] for source in sources}
    records = [
        {"number": index, "feature": name, **row_counts}
        for index, name in enumerate(features)
    ]
    schema = "number int, feature string, listing_count bigint, request_count bigint"
    return (
        create_small_dataframe(listings.sparkSession, records, schema)
        .join(metrics_df, "number", "left")
        .drop("number")
    )
