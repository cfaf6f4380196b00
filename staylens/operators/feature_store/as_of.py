"""The as-of join between impressions and the catalogue's change history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.catalog.records import current_records, ranking_columns
from staylens.operators.index.live import VERSION_COLUMNS, change_rejection_reason
from staylens.plans.joins import lookup_join
from staylens.plans.ordering import with_running_aggregates
from staylens.sources.logs import distinct_impressions


def _features_from_changes(impressions: DataFrame, changes: DataFrame) -> DataFrame:
    """Union changes and impressions into a per-hotel timeline and forward-fill the latest version."""
    is_upsert = F.col("change_kind") == "upsert"
    version = F.struct(
        *VERSION_COLUMNS,
        F.when(is_upsert, "changed").otherwise("deleted").alias("record_state"),
        F.when(is_upsert, F.struct(*ranking_columns())).alias("record"),
    )
    versions = changes.select(
        "hotel_id", F.col("changed_at").alias("at"), version.alias("version")
    )
    timeline = impressions.unionByName(versions.distinct(), allowMissingColumns=True)
    order_by = ["at", F.asc_nulls_first("impression_id"), F.col("version.change_id")]
    resolved = with_running_aggregates(
        timeline, "hotel_id", order_by, {"version": F.max}
    )
    return resolved.filter("impression_id IS NOT NULL").select(
        "impression_id", "hotel_id", "version.*"
    )


def _features_from_catalog(impressions: DataFrame, catalog: DataFrame) -> DataFrame:
    records = current_records(catalog, F.struct(*ranking_columns()).alias("record"))
    record_state = F.when(F.col("record").isNull(), "unknown").otherwise("catalog")
    return lookup_join(impressions, records, "hotel_id", "left").withColumn(
        "record_state", record_state
    )


def features_as_of(
    impressions: DataFrame, catalog: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the hotel's stars, rating and amenities as of each impression's timestamp.

    Only impressions at or after their hotel's first change need the as-of join; the rest use a catalogue lookup.
    """
    valid_changes = changes.filter(
        change_rejection_reason().isNull()
    ).withColumnRenamed("hotel_code", "hotel_id")
    first_changes = valid_changes.groupBy("hotel_id").agg(
        F.min("changed_at").alias("first_change")
    )
    events = impressions.select(
        "impression_id", "hotel_id", F.col("shown_at").alias("at")
    )
    events = lookup_join(events, first_changes, "hotel_id", "left")
    has_changed = (F.col("first_change") <= F.col("at")).eqNullSafe(True)
    changed_df = _features_from_changes(
        distinct_impressions(events.filter(has_changed), "hotel_id", "at"),
        valid_changes,
    )
    unchanged_df = _features_from_catalog(
        distinct_impressions(events.filter(~has_changed), "hotel_id"), catalog
    )
    resolved = changed_df.unionByName(unchanged_df, allowMissingColumns=True)
    return resolved.select(
        "impression_id", "hotel_id", "record_state", "change_id", "record.*"
    )
