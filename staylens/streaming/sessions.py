"""Incremental sessionization of user searches that handles arbitrarily late data.

Spark finalizes session windows at the watermark, so sessions are stored in a table instead. Each
micro-batch is appended to an activity log, and only the affected sessions are recomputed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.text import normalized
from staylens.functions.times import MICROS_PER_MINUTE, periods_since_epoch
from staylens.plans.joins import lookup_join
from staylens.plans.scratch import materialize
from staylens.sources.upserts import UpsertTable, build_pushdown_filter
from staylens.streaming.batches import deduplicate_stream, for_each_batch

SESSION_GAP = 30 * MICROS_PER_MINUTE

# Times are in microseconds. A session merged into another leaves a tombstone row with zero searches.
ACTIVITY_SCHEMA = "user_id bigint, period bigint, text string, first bigint, last bigint, searches bigint"
SESSION_SCHEMA = (
    "user_id bigint, first bigint, last bigint, searches bigint, distinct_texts bigint"
)


def aggregate_activity(searches: DataFrame) -> DataFrame:
    """Aggregate deduplicated searches by user, normalized text and period of length `SESSION_GAP`.

    No session boundary can fall within a period, so a user's searches in it always share a session.
    """
    event_micros = F.unix_micros("searched_at")
    period = periods_since_epoch("searched_at", SESSION_GAP)
    text = normalized("query_text")
    return searches.groupBy("user_id", period.alias("period"), text.alias("text")).agg(
        F.min(event_micros).alias("first"),
        F.max(event_micros).alias("last"),
        F.count("*").alias("searches"),
    )


def sessionize(activity: DataFrame) -> DataFrame:
    """Group `aggregate_activity` rows into sessions. The window sees at most 48 rows per user per day."""
    user_window = Window.partitionBy("user_id").orderBy("period")
    continues_session = F.col("first") - F.lag("last").over(user_window) <= SESSION_GAP
    periods = (
        activity.groupBy("user_id", "period")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opens", F.when(continues_session, None).otherwise(F.col("first")))
        .select("user_id", "period", F.max("opens").over(user_window).alias("first"))
    )
    return (
        lookup_join(activity.drop("first"), periods, ["user_id", "period"])
        .groupBy("user_id", "first")
        .agg(
            F.max("last").alias("last"),
            F.sum("searches").alias("searches"),
            F.count_distinct(F.nullif(F.col("text"), F.lit(""))).alias(
                "distinct_texts"
            ),
        )
    )


def _get_user_time_ranges(df: DataFrame, margin: int) -> DataFrame:
    """Return the time range covered by each user's rows, padded by `margin` at both ends."""
    return df.groupBy("user_id").agg(
        (F.min("first") - margin).alias("since"),
        (F.max("last") + margin).alias("until"),
    )


def _filter_overlapping(df: DataFrame, time_ranges: DataFrame) -> DataFrame:
    overlapping = lookup_join(df, time_ranges, "user_id").filter(
        "last >= since AND first <= until"
    )
    return overlapping.select(*df.columns)


class SessionStore:
    """The activity log and session table stored under one directory."""

    def __init__(self, spark: SparkSession, location: str):
        self.log = UpsertTable(
            spark, f"{location}/activity", ACTIVITY_SCHEMA, clustered_by=["last"]
        )
        self.table = UpsertTable(
            spark, f"{location}/sessions", SESSION_SCHEMA, ["user_id", "first"]
        )

    def add(self, searches: DataFrame, batch_id: int) -> None:
        """Log a micro-batch of new, deduplicated, signed-in searches and upsert the affected sessions."""
        new_activity = materialize(aggregate_activity(searches))
        self.log.upsert(new_activity, batch_id)
        candidates = self.table.read().filter(
            build_pushdown_filter(new_activity, "user_id") & (F.col("searches") > 0)
        )
        affected = materialize(
            _filter_overlapping(
                candidates, _get_user_time_ranges(new_activity, SESSION_GAP)
            )
        )
        time_ranges = materialize(
            _get_user_time_ranges(
                new_activity.unionByName(affected, allowMissingColumns=True), 0
            )
        )
        # A literal lower bound can be pushed down, so the scan skips older log files.
        recent_activity = self.log.read().filter(
            F.col("last") >= time_ranges.agg(F.min("since")).first()[0]
        )
        sessions = sessionize(_filter_overlapping(recent_activity, time_ranges))
        updates = sessions.join(
            affected.select(*self.table.key), list(self.table.key), "full"
        )
        self.table.upsert(updates.fillna(0), batch_id)

    def sessions(self) -> DataFrame:
        """Return one row per session, including each user's latest session."""
        return (
            self.table.read()
            .filter("searches > 0")
            .select(
                "user_id",
                F.timestamp_micros("first").alias("session_start"),
                F.timestamp_micros("last").alias("session_end"),
                "searches",
                "distinct_texts",
            )
        )


def start_sessions(
    searches: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Group each signed-in user's searches into sessions that end after 30 minutes of inactivity."""
    signed_in = searches.filter("user_id IS NOT NULL")
    unique_searches = deduplicate_stream(
        signed_in, "search_id", "user_id", "searched_at", "query_text"
    )
    store = SessionStore(searches.sparkSession, location)
    return for_each_batch(unique_searches, location, store.add, interval)
