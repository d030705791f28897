"""Deduplicate listings that a seller has reposted unchanged under a new message ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from lotmill.schemas import RAW_LISTING


def collapse_reposts(messages: DataFrame) -> DataFrame:
    """Aggregate distinct messages to one row per listing: first message ID, first/last seen time and message count."""
    sightings = messages.select(
        col("message_id").alias("first_message_id"),
        *RAW_LISTING,
        col("received_at").alias("first_seen"),
        col("received_at").alias("last_seen"),
        lit(1).alias("messages"),
    )
    return combine_sightings(sightings)


def combine_sightings(sightings: DataFrame) -> DataFrame:
    """Merge partial `collapse_reposts` results from multiple message batches into one row per listing."""
    merged_df = sightings.groupBy(*RAW_LISTING).agg(
        F.min(struct("first_seen", "first_message_id")).alias("first"),
        F.max("last_seen").alias("last_seen"),
        F.sum("messages").alias("messages"),
    )
    return merged_df.select(
        "first.first_message_id",
        *RAW_LISTING,
        "first.first_seen",
        "last_seen",
        "messages",
    )
