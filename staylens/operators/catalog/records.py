"""Shared views of the catalogue: listings filtered by country, and the latest record per hotel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import amenity_list, rating_score, stars
from staylens.functions.text import trim_whitespace
from staylens.plans.ordering import latest_per_key
from staylens.vocabulary import HOME_COUNTRY


def is_in_country(country: str = HOME_COUNTRY) -> Column:
    """Return a predicate that is true when a listing's trimmed country name equals `country`."""
    # The substring check is redundant, but unlike the trim it can be pushed down to the Parquet scan.
    return F.col("county_name").contains(country) & (
        trim_whitespace("county_name") == country
    )


def filter_by_country(catalog: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Return the listings in `country` without deduplicating hotels."""
    return catalog.filter(is_in_country(country))


def ranking_columns() -> list[Column]:
    """Return the stars, rating score and amenity list columns used for search display and ranking."""
    return [
        stars("hotel_rating").alias("stars"),
        rating_score("hotel_rating").alias("rating"),
        amenity_list("hotel_facilities").alias("amenities"),
    ]


def current_records(catalog: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `hotel_id` and the given columns from each hotel's latest listing by line number."""
    keyed_df = catalog.filter("hotel_code IS NOT NULL")
    listings = keyed_df.select(
        F.col("hotel_code").alias("hotel_id"), "line_no", *columns
    )
    return latest_per_key(listings, ["hotel_id"], ["line_no"]).drop("line_no")
