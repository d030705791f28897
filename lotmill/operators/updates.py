"""Applying dealers' new versions of listings to the stored table and to the series built from it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, max_by, struct, when

from lotmill.config import DEFAULTS, Settings
from lotmill.functions.dates import month_label
from lotmill.functions.rules import update_violations
from lotmill.operators import routing, series
from lotmill.operators.lookups import Lookup, semi_join_lookup
from lotmill.schemas import LISTING
from lotmill.sources.scratch import materialize


def latest_versions(updates: DataFrame) -> DataFrame:
    """Each listing's update with the latest `changed_at`, null being earliest; ties go to the highest id.

    As an aggregate it reduces a listing with very many updates before the shuffle, and it can be
    applied again to the union of its own results.
    """
    version = struct(*LISTING, "update_id", "changed_at")
    latest = max_by(version, struct("changed_at", "update_id"))
    return updates.groupBy("listing_id").agg(latest.alias("latest")).select("latest.*")


def get_latest_valid_updates(
    updates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """The latest usable version of each updated listing."""
    return latest_versions(
        routing.filter_accepted(updates, update_violations(settings))
    )


def unusable_updates(updates: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each update that cannot be stored, once, with its `reasons`."""
    return routing.filter_rejected(updates, update_violations(settings)).distinct()


def merge(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """The stored listings with the winning updates upserted, and the `action` and `update_id` of each.

    While the updated ids fit a broadcast, the stored table is not shuffled at all.
    """
    winners, updated = _materialize_with_ids(winners)
    kept = stored.join(updated.join_side(), "listing_id", "left_anti").withColumn(
        "action", lit("kept")
    )
    replaced = stored.join(updated.join_side(), "listing_id", "left_semi")
    marks = updated.reduced_to(
        replaced.select("listing_id", lit(True).alias("was_stored")), updated.keys
    )
    action = when(col("was_stored"), "updated").otherwise("inserted")
    changed = winners.join(marks.join_side(), "listing_id", "left").withColumn(
        "action", action
    )
    return kept.unionByName(changed, allowMissingColumns=True).select(
        *LISTING, "action", "update_id"
    )


def recompute_affected_series_rows(
    stored: DataFrame, winners: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """New figures for just the brand-months that the winning updates enter or leave; an emptied one counts 0.

    `earlier` has the `brand` and `month` that former winners touched. Those are recomputed too, and are
    the rows for which `is_touched` may be false.
    """
    used = ["listing_id", "brand", "listing_date", "selling_price", "km_driven"]
    brand_month = ["brand", "month"]
    old, (new, updated) = stored.select(used), _materialize_with_ids(
        winners.select(used)
    )
    moved = old.join(updated.join_side(), "listing_id", "left_semi").unionByName(new)
    keys = series.with_month(moved).select(*brand_month, lit(True).alias("is_touched"))
    if earlier is not None:
        keys = keys.union(earlier.select(*brand_month, lit(False)))
    touched = Lookup.of(
        keys.groupBy(brand_month).agg(bool_or("is_touched").alias("is_touched")),
        brand_month,
    )
    merged = old.join(updated.join_side(), "listing_id", "left_anti").unionByName(new)
    affected = semi_join_lookup(series.with_month(merged), touched).drop(
        "listing_id", "month"
    )
    labelled = touched.frame.withColumn("year_month", month_label(col("month")))
    rebuilt = labelled.join(
        series.build_brand_monthly_series(materialize(affected)),
        series.BRAND_MONTH,
        "left",
    )
    return rebuilt.fillna({"listing_count": 0})


def series_changes(brand_series: DataFrame, touched_rows: DataFrame) -> DataFrame:
    """The touched rows with their `previous_count` and the `action` that brings the series up to date."""
    previous = brand_series.select(
        *series.BRAND_MONTH, col("listing_count").alias("previous_count")
    )
    compared = touched_rows.join(previous, series.BRAND_MONTH, "left").fillna(
        {"previous_count": 0}
    )
    action = (
        when(col("listing_count") == 0, "deleted")
        .when(col("previous_count") == 0, "inserted")
        .otherwise("updated")
    )
    figures = [
        "previous_count",
        "listing_count",
        "avg_price",
        "median_price",
        "avg_mileage",
    ]
    return compared.select(*series.BRAND_MONTH, action.alias("action"), *figures)


def apply_series_changes(brand_series: DataFrame, changes: DataFrame) -> DataFrame:
    """The series with the changed rows upserted and the emptied ones removed."""
    untouched = brand_series.join(changes, series.BRAND_MONTH, "left_anti")
    return untouched.unionByName(
        changes.filter(col("action") != "deleted").select(brand_series.columns)
    )


def _materialize_with_ids(winners: DataFrame) -> tuple[DataFrame, Lookup]:
    """The winners, computed once, and their ids. Ids are unique on both sides, so no join on them is skewed."""
    computed = Lookup.of(winners, ["listing_id"])
    return computed.frame, computed.reduced_to(
        computed.frame.select("listing_id"), computed.keys
    )
