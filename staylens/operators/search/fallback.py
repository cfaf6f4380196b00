"""Default result lists to serve when retrieval or the models are unavailable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import rating_score
from staylens.functions.text import normalize_match_key
from staylens.operators.catalog.records import current_records, is_in_country
from staylens.plans.ordering import top_per_group
from staylens.sources.logs import distinct_impressions
from staylens.vocabulary import HOME_COUNTRY

FALLBACK_LIST_SIZE = 50


def fallback_lists(
    catalog: DataFrame,
    impressions: DataFrame,
    k: int = FALLBACK_LIST_SIZE,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return the top `k` hotels per city, ordered by rating and then booking count.

    Rows are sorted by city within each partition, so a city filter on the written table can skip
    the row groups of other cities.
    """
    hotels = current_records(
        catalog,
        F.when(is_in_country(country), normalize_match_key("city_name")).alias("city"),
        rating_score("hotel_rating").alias("rating"),
    ).filter("city IS NOT NULL")
    bookings = distinct_impressions(impressions.filter("booked"), "hotel_id")
    booking_counts = bookings.groupBy("hotel_id").agg(F.count("*").alias("bookings"))
    hotels = hotels.join(booking_counts, "hotel_id", "left").fillna(0, ["bookings"])
    top_k = top_per_group(
        hotels, ["city"], [F.desc("rating"), F.desc("bookings"), "hotel_id"], k
    )
    return top_k.select(
        "city", "place", "hotel_id", "rating", "bookings"
    ).sortWithinPartitions("city")
