"""Per-user amenity affinity, derived from clicks on hotel impressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import amenity_conditions
from staylens.functions.masks import pack_bits
from staylens.operators.catalog.records import current_records
from staylens.plans.joins import lookup_join
from staylens.plans.sizing import repartition_if_small
from staylens.sources.logs import distinct_impressions
from staylens.vocabulary import FLAG_NAMES


def compute_amenity_affinity(impressions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute lift per user and clicked amenity: the click rate on hotels with it over the user's baseline.

    All twenty amenities are summed in one wide aggregation to avoid exploding the log before the shuffle.
    """
    amenity_mask = pack_bits(amenity_conditions("hotel_facilities").values())
    hotels = current_records(
        repartition_if_small(catalog, "line_no"), amenity_mask.alias("flags")
    )
    signed_in_df = impressions.filter("user_id IS NOT NULL")
    joined_df = lookup_join(
        distinct_impressions(signed_in_df, "user_id", "hotel_id", "clicked"),
        hotels,
        "hotel_id",
    )
    amenity_counts = (
        F.struct(
            F.lit(name).alias("amenity"),
            F.sum(F.bit_get("flags", F.lit(bit))).alias("shown_with"),
            F.sum(F.bit_get("liked", F.lit(bit))).alias("clicked_with"),
        )
        for bit, name in enumerate(FLAG_NAMES)
    )
    user_stats = (
        joined_df.withColumn("liked", F.when(F.col("clicked"), F.col("flags")))
        .groupBy("user_id")
        .agg(
            (F.count("liked") / F.count("*")).alias("usual"),
            F.array(*amenity_counts).alias("tallies"),
        )
    )
    affinity_df = user_stats.select("user_id", "usual", F.inline("tallies")).filter(
        "clicked_with > 0"
    )
    lift = F.col("clicked_with") / F.col("shown_with") / F.col("usual")
    return affinity_df.withColumn("lift", lift).drop("usual")
