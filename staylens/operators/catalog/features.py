"""Build the item feature table used for pair generation and by the item tower."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import (
    amenity_flag_columns,
    parse_coordinate,
    rating_number,
)
from staylens.functions.literals import null_to_zero
from staylens.functions.text import placeholder_to_null
from staylens.plans.sizing import repartition_if_small
from staylens.sources.tables import write_table
from staylens.vocabulary import FLAG_NAMES

logger = logging.getLogger(__name__)

FLAG_COLUMNS = tuple(f"amenity_{name}" for name in FLAG_NAMES)
FEATURE_COLUMNS = (
    "rating_num",
    "lat",
    "lon",
    "has_description",
    "description_length",
    "has_attractions",
    *FLAG_COLUMNS,
)


def feature_columns() -> list[Column]:
    """Return expressions for the 26 model features of a raw listing, in `FEATURE_COLUMNS` order."""
    description = placeholder_to_null(F.col("description"))
    attractions = placeholder_to_null(F.col("attractions"))
    return [
        rating_number("hotel_rating").alias("rating_num"),
        parse_coordinate("map_coords", 0).alias("lat"),
        parse_coordinate("map_coords", 1).alias("lon"),
        description.isNotNull().cast("int").alias("has_description"),
        null_to_zero(F.length(description)).alias("description_length"),
        attractions.isNotNull().cast("int").alias("has_attractions"),
        *amenity_flag_columns("hotel_facilities"),
    ]


def item_features(listings: DataFrame) -> DataFrame:
    """Return one row per listing with its identifying columns and 26 features."""
    return repartition_if_small(listings, "line_no").select(
        "line_no",
        F.col("hotel_code").alias("hotel_id"),
        placeholder_to_null(F.col("hotel_name")).alias("hotel_name"),
        placeholder_to_null(F.col("city_name")).alias("city"),
        "city_code",
        placeholder_to_null(F.col("county_code")).alias("country_code"),
        *feature_columns(),
    )


def write_item_features(listings: DataFrame, path: str) -> DataFrame:
    """Write `item_features` to `path`, overwriting any existing table, and log the row count."""
    written_df = write_table(item_features(listings), path)
    logger.info("Kept %d hotels", written_df.count())
    return written_df


def feature_vector(prefix: str = "") -> Column:
    """Assemble the 26 feature columns into an array of doubles, replacing nulls with 0."""
    return F.array(*(F.coalesce(prefix + name, F.lit(0.0)) for name in FEATURE_COLUMNS))
