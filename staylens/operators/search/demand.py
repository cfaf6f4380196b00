"""Demand metrics from the search log, by destination, price and query text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import amenity_list_mask
from staylens.functions.masks import has_all_bits
from staylens.functions.searches import price_cap
from staylens.functions.text import normalize_match_key, null_to_empty_string

# 2**14 registers give a standard error of 0.8%; small sets are counted almost exactly.
HLL_PRECISION = 14
PRICE_PERCENTILES = (25, 50, 75, 95)
QUANTILE_ACCURACY = 10_000
MIN_QUERY_FREQUENCY = 0.001


def compute_demand_and_supply(intents: DataFrame, listings: DataFrame) -> DataFrame:
    """Count listings, searches, distinct users and searches that no single listing satisfies, per city.

    Both sides of the join are pre-aggregated by amenity bitmask, of which a city has at most 1,024.
    """
    listing_counts = listings.groupBy(
        normalize_match_key("city_name").alias("city"),
        amenity_list_mask("hotel_facilities").alias("offered"),
    ).count()
    supply = (
        listing_counts.filter("city IS NOT NULL")
        .groupBy("city")
        .agg(
            F.sum("count").alias("listings"), F.collect_list("offered").alias("offers")
        )
    )
    searches = intents.withColumn("city", F.lower("scope"))
    user_counts = searches.groupBy("city").agg(
        F.count_distinct("user_id").alias("users")
    )
    has_match = F.exists(
        "offers", lambda amenity_mask: has_all_bits(amenity_mask, F.col("wanted"))
    )
    demand = (
        supply.join(searches.groupBy("city", "wanted").count(), "city", "left")
        .groupBy("city", "listings")
        .agg(
            F.sum("count").alias("searches"),
            F.sum(F.when(~has_match, F.col("count"))).alias("unmet_searches"),
        )
    )
    totals = demand.join(user_counts, "city", "left").fillna(0)
    searches_per_listing = (F.col("searches") / F.col("listings")).alias(
        "searches_per_listing"
    )
    return totals.select(
        "city", "listings", "searches", "users", "unmet_searches", searches_per_listing
    )


def estimate_destination_reach(searches: DataFrame) -> DataFrame:
    """Count searches per destination and estimate distinct users and query texts with HyperLogLog."""

    def approx_distinct(column: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_PRECISION))

    return searches.groupBy(
        null_to_empty_string("destination").alias("destination")
    ).agg(
        F.count("*").alias("searches"),
        approx_distinct(F.col("user_id")).alias("approx_users"),
        approx_distinct(F.nullif(F.col("normalized"), F.lit(""))).alias("approx_texts"),
    )


def estimate_price_quantiles(searches: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the price caps in query text, per destination."""
    priced_searches = searches.withColumn("max_price", price_cap("corrected")).filter(
        "max_price IS NOT NULL"
    )
    probabilities = [percentile / 100 for percentile in PRICE_PERCENTILES]
    price_stats = priced_searches.groupBy(
        null_to_empty_string("destination").alias("destination")
    ).agg(
        F.count("*").alias("searches"),
        F.percentile_approx("max_price", probabilities, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = (
        F.col("quantiles")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(PRICE_PERCENTILES)
    )
    return price_stats.select("destination", "searches", *quantile_cols)


def find_frequent_queries(
    searches: DataFrame, min_frequency: float = MIN_QUERY_FREQUENCY
) -> DataFrame:
    """Return the normalized queries that account for at least `min_frequency` of non-empty searches.

    The counts are exact. Deduplicating the log has already shuffled every query once, so a sketch
    would save little over a count with map-side partial aggregation.
    """
    counts = searches.groupBy("normalized").agg(
        F.count_if(F.col("normalized") != "").alias("approx_searches")
    )
    total = counts.agg(F.sum("approx_searches")).scalar()
    return counts.filter(F.try_divide("approx_searches", total) >= min_frequency)
