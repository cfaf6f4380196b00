"""Point-in-time user history features for each search, computed by event time with no look-ahead."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.literals import null_to_zero
from staylens.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND
from staylens.plans.ordering import with_running_aggregates
from staylens.sources.logs import distinct_impressions, distinct_searches

RECENT_WINDOW = 7 * MICROS_PER_DAY


def to_user_events(
    rows: DataFrame, id_col: str, event_time: Column, **values: Column
) -> DataFrame:
    """Convert rows to user events, with `event_time` given in microseconds."""
    value_cols = (value.alias(name) for name, value in values.items())
    return rows.select(
        "user_id", event_time.alias("at"), F.col(id_col).alias("event_id"), *value_cols
    )


def engagement_events(impressions: DataFrame) -> DataFrame:
    """Return an event with `clicks` and `bookings` for each clicked or booked impression."""
    engaged_df = impressions.filter("user_id IS NOT NULL AND (clicked OR booked)")
    return to_user_events(
        distinct_impressions(engaged_df, "user_id", "shown_at", "clicked", "booked"),
        "impression_id",
        F.unix_micros("shown_at"),
        clicks=F.col("clicked").cast("long"),
        bookings=F.col("booked").cast("long"),
    )


def aggregate_prior_events(
    searches: DataFrame,
    event_dfs: list[DataFrame],
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """For each signed-in search, aggregate the user's strictly earlier events.

    Searches and events are unioned into one timeline, where a search sorts before events with the same
    timestamp. A high-volume user's timeline is split across as many tasks as needed.
    """
    timeline = searches.select(
        "search_id", "user_id", F.unix_micros("searched_at").alias("at")
    )
    for event_df in event_dfs:
        timeline = timeline.unionByName(event_df, allowMissingColumns=True)
    order_by = ["at", F.asc_nulls_last("search_id"), "event_id"]
    running_df = with_running_aggregates(
        timeline.filter("user_id IS NOT NULL"), "user_id", order_by, aggregates
    )
    return running_df.filter("search_id IS NOT NULL").drop("event_id")


def compute_context_features(
    search_log: DataFrame, impressions: DataFrame
) -> DataFrame:
    """For each signed-in search, summarise the user's prior searches, clicks and bookings."""
    searches = distinct_searches(
        search_log.filter("user_id IS NOT NULL"), "user_id", "searched_at"
    )
    event_time = F.unix_micros("searched_at")
    one = F.lit(1).cast("long")
    event_dfs = [
        to_user_events(
            searches, "search_id", event_time, searches=one, last_at=event_time
        ),
        # Emit an expiry event a week after each search, so the sliding window reduces to running sums.
        to_user_events(searches, "search_id", event_time + RECENT_WINDOW, expired=one),
        engagement_events(impressions),
    ]
    sum_aggregates = dict.fromkeys(("searches", "expired", "clicks", "bookings"), F.sum)
    return aggregate_prior_events(
        searches, event_dfs, sum_aggregates | {"last_at": F.max}
    ).select(
        "search_id",
        "user_id",
        null_to_zero("searches").alias("prior_searches"),
        (null_to_zero("searches") - null_to_zero("expired")).alias("searches_7d"),
        F.expr(f"(at - last_at) div {MICROS_PER_SECOND}").alias("seconds_since_last"),
        null_to_zero("clicks").alias("prior_clicks"),
        null_to_zero("bookings").alias("prior_bookings"),
    )
