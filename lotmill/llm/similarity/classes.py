"""Jaccard similarity self-join that groups documents into near-duplicate clusters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lotmill.llm.similarity.candidates import find_probes, assign_cells
from lotmill.llm.similarity.components import connected_components
from lotmill.llm.similarity.prefixes import DIGEST_COLUMNS, profile_sets
from lotmill.llm.similarity.settings import JoinSettings
from lotmill.llm.similarity.verification import verify_candidates
from lotmill.llm.support.expressions import row_struct
from lotmill.llm.support.tasks import sanitize_text
from lotmill.operators.lookups import Lookup, join_lookups
from lotmill.sources.scratch import checkpoint


def link_documents(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Link documents with near-duplicate `text`, returning one row per input row.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the row's connected component) and
    `n_links` (the number of other rows it links to directly). There are no false negatives, and no false
    positives unless two 64-bit shingle hashes collide.

    Texts that are null or contain no words have no links. Duplicate rows link to each other. Rows with a
    null `doc_id` are matched but never supply the component id. Other columns are ignored. Empty input
    produces an empty result.
    """
    return _assign_components(docs, settings).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `link_documents` component, preserving all columns.

    Null ids sort last. Rows with the same id and text are deduplicated to a single row.
    """
    is_representative = col("row_key") == col("keeper_key")
    key_stats = (
        _assign_components(docs, settings)
        .groupBy("row_key")
        .agg(count("*").alias("rows"), bool_or(is_representative).alias("stays"))
    )
    duplicate_lookup = Lookup.of(
        key_stats.filter(~col("stays") | (col("rows") > 1)).drop("rows"), ["row_key"]
    )
    flagged = join_lookups(
        docs.select(row_struct(docs).alias("row"), _row_key().alias("row_key")),
        duplicate_lookup,
    )
    deduplicated = flagged.filter(isnull("stays")).select("row")
    if not duplicate_lookup.frame.filter("stays").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("stays").dropDuplicates(["row_key"]).select("row")
        )
    return deduplicated.select("row.*")


def _row_key() -> Column:
    return xxhash64(isnull("doc_id"), "doc_id", "text")


def _assign_components(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the `link_documents` result plus `row_key` and the component representative's key, `keeper_key`."""
    keyed = docs.select(
        col("doc_id").cast("bigint"),
        _row_key().alias("row_key"),
        sanitize_text("text").alias("text"),
    )
    profiles = profile_sets(keyed, settings)
    members = profiles.filter(isnotnull("row_key")).select(
        *DIGEST_COLUMNS, "doc_id", "row_key", "n_shingles"
    )
    with_components = join_lookups(
        members, Lookup.of(_linked_sets(profiles, settings), DIGEST_COLUMNS)
    )
    is_singleton = isnull("keeper_key")
    return with_components.withColumns(
        {
            "component_id": when(is_singleton, col("doc_id")).otherwise(
                col("component_id")
            ),
            "keeper_key": coalesce("keeper_key", "row_key"),
            "n_links": zeroifnull("n_links"),
        }
    )


def _linked_sets(profiles: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return `component_id`, `keeper_key` and `n_links` for each set with duplicates or links, keyed by digest."""
    sort_key = when(
        isnotnull("row_key"),
        struct(isnull("doc_id").alias("no_id"), "doc_id", "row_key"),
    )
    set_stats = (
        profiles.filter(col("n_shingles") > 0)
        .groupBy(*DIGEST_COLUMNS)
        .agg(
            F.max("set_no").alias("set_no"),
            count("anchor").alias("anchors"),
            count("row_key").alias("copies"),
            F.min(sort_key).alias("first"),
        )
    )
    candidate_stats = checkpoint(set_stats.filter(col("copies") + col("anchors") > 1))

    sets = assign_cells(profiles.filter(isnotnull("anchor")), settings)
    links = checkpoint(
        verify_candidates(
            sets,
            find_probes(sets, settings),
            candidate_stats.select("set_no", "copies"),
            settings,
        )
    )
    labels = connected_components(links.select("set_no", "leader"))

    labelled = join_lookups(candidate_stats.withColumn("node", col("set_no")), labels)
    labelled = labelled.withColumn("label", coalesce("label", "node"))
    first_rows = labelled.groupBy("label").agg(F.min("first").alias("first"))
    representatives = first_rows.select(
        "label",
        col("first.doc_id").alias("component_id"),
        col("first.row_key").alias("keeper_key"),
    )
    link_counts = links.groupBy("set_no").agg(F.sum("links").alias("links"))
    with_link_counts = join_lookups(
        labelled, Lookup.of(representatives, ["label"])
    ).join(link_counts, "set_no", "left")
    n_links = col("copies") - 1 + zeroifnull("links")
    return with_link_counts.select(
        *DIGEST_COLUMNS, "component_id", "keeper_key", n_links.alias("n_links")
    ).filter(col("n_links") > 0)
