"""Streaming jobs on the search log: search results, hourly demand and per-search outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.dates import date_entities, grain_score
from staylens.functions.literals import null_to_zero
from staylens.functions.searches import cue_score, date_flexibility_label
from staylens.functions.times import truncate_to_utc_hour
from staylens.operators.search.rules import RESULT_COUNT, SearchEngine
from staylens.operators.understanding.cleaning import normalize_searches
from staylens.operators.understanding.destination import Gazetteer
from staylens.operators.understanding.spelling import Speller
from staylens.sources.upserts import UpsertTable
from staylens.streaming.batches import (
    deduplicate_stream,
    for_each_batch,
    deduplicate_within_partitions,
)

ANSWER_SCHEMA = (
    "search_id bigint, place int, line_no bigint, hotel_id bigint, score double"
)
DEMAND_SCHEMA = "hour_start timestamp, destination string, searches bigint, flexible_searches bigint"
OUTCOME_SCHEMA = """
    search_id bigint, test_arm string, shown bigint, click_count bigint, booking_count bigint,
    revenue_cents bigint, first_click_slot int
"""


def open_answer_table(spark: SparkSession, location: str) -> UpsertTable:
    """Open the table of search results that `start_answers` writes under `location`."""
    return UpsertTable(
        spark, f"{location}/answers", ANSWER_SCHEMA, clustered_by=["search_id"]
    )


def start_answers(
    searches: DataFrame,
    listings: DataFrame,
    lexicon: DataFrame,
    location: str,
    interval: str | None = None,
    k: int = RESULT_COUNT,
) -> StreamingQuery:
    """Compute results for each deduplicated search. The catalogue and lexicon are prepared only once."""
    engine = SearchEngine.of(listings, Speller.of(lexicon).stored(), k)
    table = open_answer_table(searches.sparkSession, location)

    def upsert_answers(batch: DataFrame, batch_id: int) -> None:
        table.upsert(engine.answer(batch), batch_id)

    unique_searches = deduplicate_stream(searches, "search_id", "query_text")
    return for_each_batch(unique_searches, location, upsert_answers, interval)


def open_demand_table(spark: SparkSession, location: str) -> UpsertTable:
    """Open the table of hourly counts that `start_demand` writes under `location`."""
    return UpsertTable(
        spark, f"{location}/demand", DEMAND_SCHEMA, ["hour_start", "destination"]
    )


def start_demand(
    searches: DataFrame, listings: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Count total and flexible-date searches per UTC hour and destination ('' for none)."""
    gazetteer = Gazetteer.of(listings)
    table = open_demand_table(searches.sparkSession, location)
    is_flexible = (
        date_flexibility_label(cue_score("normalized") + grain_score("entities"))
        == "YES"
    )
    count_columns = ("searches", "flexible_searches")

    def upsert_counts(batch: DataFrame, batch_id: int) -> None:
        cleaned = normalize_searches(batch, "searched_at", "date_entities")
        with_destination = gazetteer.with_destination(cleaned, "normalized").fillna(
            "", ["destination"]
        )
        increments = with_destination.withColumn(
            "entities", date_entities("date_entities")
        ).select(
            truncate_to_utc_hour("searched_at").alias("hour_start"),
            "destination",
            F.lit(1).alias("searches"),
            is_flexible.cast("long").alias("flexible_searches"),
            F.lit(True).alias("touched"),
        )
        batch_hours = batch.select(
            truncate_to_utc_hour("searched_at").alias("hour_start")
        ).distinct()
        existing = table.read().join(batch_hours, "hour_start", "left_semi")
        totals = (
            increments.unionByName(existing, allowMissingColumns=True)
            .groupBy(*table.key)
            .agg(
                *(F.sum(name).alias(name) for name in count_columns),
                F.max("touched").alias("touched"),
            )
        )
        table.upsert(totals.filter("touched").drop("touched"), batch_id)

    unique_searches = deduplicate_stream(
        searches, "search_id", "searched_at", "query_text", "date_entities"
    )
    return for_each_batch(unique_searches, location, upsert_counts, interval)


def open_outcome_table(spark: SparkSession, location: str) -> UpsertTable:
    """Open the table of per-search outcomes that `start_outcomes` writes under `location`."""
    return UpsertTable(spark, f"{location}/outcomes", OUTCOME_SCHEMA, ["search_id"])


def start_outcomes(
    searches: DataFrame,
    impressions: DataFrame,
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate impressions, clicks, bookings and revenue per search, regardless of arrival order.

    The two streams are unioned and aggregated by search. Unlike a stream-stream outer join, this needs
    no time bound, and it keeps a few totals per search instead of every impression's row.
    """
    search_events = deduplicate_within_partitions(
        searches.select("search_id", "test_arm"), "search_id"
    )
    impression_events = impressions.select(
        "search_id", "impression_id", "slot", "clicked", "booked", "booking_cents"
    )
    events = search_events.unionByName(
        deduplicate_within_partitions(impression_events, "impression_id"),
        allowMissingColumns=True,
    )
    totals = (
        events.dropDuplicates(["search_id", "impression_id"])
        .groupBy("search_id")
        .agg(
            F.max("test_arm").alias("test_arm"),
            F.count("impression_id").alias("shown"),
            F.count_if("clicked").alias("click_count"),
            F.count_if("booked").alias("booking_count"),
            null_to_zero(F.sum(F.when(F.col("booked"), F.col("booking_cents")))).alias(
                "revenue_cents"
            ),
            F.min(F.when(F.col("clicked"), F.col("slot"))).alias("first_click_slot"),
            F.max(F.col("impression_id").isNull()).alias("logged"),
        )
    )
    outcomes = totals.filter("logged").drop("logged")
    table = open_outcome_table(searches.sparkSession, location)
    return for_each_batch(outcomes, location, table.upsert, interval, "update")
