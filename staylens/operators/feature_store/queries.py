"""Feature store jobs that run on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.feature_store.as_of import features_as_of
from staylens.operators.feature_store.daily import (
    write_all_partitions,
    overwrite_date_partition,
)
from staylens.plans.scratch import output_path
from staylens.sources.tables import read_table, read_tables


def hotel_daily_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Write each hotel's daily and trailing engagement features, for all dates or one day (YYYY-MM-DD)."""
    impressions = read_table(spark, data_dir, "impressions")
    path = output_path(spark, out_dir, "hotel_daily_features")
    if day is None:
        return write_all_partitions(impressions, path)
    overwrite_date_partition(impressions, path, date.fromisoformat(day))
    return spark.read.parquet(path)


def impression_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up point-in-time hotel features for each impression."""
    tables = read_tables(
        spark, data_dir, "impressions", "hotel_catalog", "catalog_changes"
    )
    return features_as_of(*tables)
