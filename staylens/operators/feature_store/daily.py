"""Daily and trailing 28-day engagement features per hotel, partitioned by date."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.literals import null_to_zero
from staylens.functions.times import utc_date
from staylens.plans.sizing import repartition_if_small
from staylens.sources.logs import distinct_impressions
from staylens.sources.tables import write_table

TRAILING_DAYS = 28
# Maps each daily count column to the column that holds its trailing sum.
TRAILING_COLUMNS = {
    "shown": "shown_28d",
    "click_count": "clicks_28d",
    "booking_count": "bookings_28d",
}


def compute_daily_features(impressions: DataFrame) -> DataFrame:
    """Return one row per hotel and UTC day with impressions. The window spans days, not events."""
    dated_df = impressions.filter("hotel_id IS NOT NULL").withColumn(
        "feature_date", utc_date("shown_at")
    )
    deduped_df = distinct_impressions(
        dated_df, "hotel_id", "feature_date", "clicked", "booked"
    )
    daily_df = deduped_df.groupBy("hotel_id", "feature_date").agg(
        F.count("*").alias("shown"),
        F.count_if("clicked").alias("click_count"),
        F.count_if("booked").alias("booking_count"),
    )
    hotel_window = Window.partitionBy("hotel_id").orderBy(F.unix_date("feature_date"))
    trailing_window = hotel_window.rangeBetween(-TRAILING_DAYS, -1)
    trailing_sums = {
        total: null_to_zero(F.sum(daily).over(trailing_window))
        for daily, total in TRAILING_COLUMNS.items()
    }
    return daily_df.withColumns(trailing_sums).withColumn(
        "click_rate_28d", F.try_divide("clicks_28d", "shown_28d")
    )


def write_all_partitions(impressions: DataFrame, path: str) -> DataFrame:
    """Rebuild the whole feature table, partitioned by date, and return it."""
    features = compute_daily_features(impressions).hint("rebalance", "feature_date")
    return write_table(
        repartition_if_small(features, "feature_date"), path, ["feature_date"]
    )


def overwrite_date_partition(impressions: DataFrame, path: str, day: date) -> None:
    """Overwrite one date partition, reading only the impressions of that day and its trailing window."""
    day_start = datetime.combine(day, time(), UTC)
    window_start = day_start - timedelta(TRAILING_DAYS)
    window_end = day_start + timedelta(1)
    recent_df = impressions.filter(
        (F.col("shown_at") >= window_start) & (F.col("shown_at") < window_end)
    )
    features = compute_daily_features(recent_df).filter(F.col("feature_date") == day)
    write_table(features.drop("feature_date"), f"{path}/feature_date={day}")
