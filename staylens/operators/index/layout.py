"""Assign listings to the buckets of the stored index.

Listings are bucketed by a case-insensitive hash of the city name. A skewed city, with more than one bucket's
share of all listings, is salted evenly across that bucket and the following ones, so that no file or write
task is overloaded.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.chance import random_int_below
from staylens.functions.literals import null_to_zero
from staylens.functions.text import normalize_match_key, null_to_empty_string
from staylens.plans.sizing import limit
from staylens.vocabulary import SEED

MIN_BUCKETS = 16


def repartition_by_city_bucket(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add `bucket` to `df`, which has one row per listing, and repartition to one partition per bucket."""
    listing_count = listings.count()
    num_buckets = max(
        math.ceil(listing_count / limit(listings, "bucketRows")), MIN_BUCKETS
    )
    city_key = null_to_empty_string(normalize_match_key("city_name")).alias("town")
    num_salts = F.ceil(F.col("count") * num_buckets / max(listing_count, 1)).alias(
        "parts"
    )
    # Safe to broadcast: there are always fewer skewed cities than buckets.
    skewed_cities = F.broadcast(
        listings.groupBy(city_key).count().select("town", num_salts).filter("parts > 1")
    )
    salt = null_to_zero(random_int_below(F.col("parts"), "part", SEED, "line_no"))
    bucket = (
        (random_int_below(num_buckets, "bucket", SEED, "town") + salt) % num_buckets
    ).cast("int")
    bucketed_df = (
        df.select("*", city_key)
        .join(skewed_cities, "town", "left")
        .select(*df.columns, bucket.alias("bucket"))
    )
    return bucketed_df.repartitionById(num_buckets, "bucket")
