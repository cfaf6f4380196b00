"""Data quality reports on the completeness and consistency of the raw catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import amenity_conditions, amenity_keyword_conditions
from staylens.functions.literals import nested_literal, null_to_zero
from staylens.functions.text import has_text, null_to_empty_string, trim_whitespace
from staylens.operators.catalog.features import FLAG_COLUMNS, feature_columns
from staylens.plans.sizing import repartition_if_small

# Values longer than their SHA-256 digest are grouped by the digest to reduce shuffle size.
DIGEST_LENGTH = 64


def profile(df: DataFrame) -> DataFrame:
    """Compute each column's row, null, blank and exact distinct counts and max string length in one scan."""
    cells = df.select(
        F.posexplode(F.array(*(F.col(name).cast("string") for name in df.columns)))
    ).select(
        "pos", "col", F.length("col").alias("length"), (~has_text("col")).alias("blank")
    )
    value_key = F.when(F.col("length") > DIGEST_LENGTH, F.sha2("col", 256)).otherwise(
        F.col("col")
    )
    value_counts = cells.groupBy("pos", "length", "blank", value_key).count()
    column_stats = value_counts.groupBy("pos").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.col("length").isNull(), F.col("count"))).alias("null_count"),
        F.sum(
            F.when(F.col("length").isNotNull() & F.col("blank"), F.col("count"))
        ).alias("blank_count"),
        F.count("length").alias("distinct_count"),
        F.max("length").alias("max_length"),
    )
    column_metadata = [
        {"name": name, "is_text": dtype == "string"} for name, dtype in df.dtypes
    ]
    metadata_df = df.sparkSession.tvf.posexplode(
        nested_literal(column_metadata, "array<struct<name:string, is_text:boolean>>")
    )
    count_columns = ("row_count", "null_count", "blank_count", "distinct_count")
    return metadata_df.join(column_stats, "pos", "left").select(
        F.col("col.name").alias("column_name"),
        *(null_to_zero(name).alias(name) for name in count_columns),
        F.when(F.col("col.is_text"), F.col("max_length")).alias("max_length"),
    )


def count_missing_features(catalog: DataFrame) -> DataFrame:
    """Count the listings per country with no rating, no coordinates, no description or no amenities."""
    country = null_to_empty_string(trim_whitespace("county_name")).alias("country")
    features = repartition_if_small(catalog, "line_no").select(
        country, "hotel_code", *feature_columns()
    )
    return features.groupBy("country").agg(
        F.count("*").alias("listings"),
        F.count_distinct("hotel_code").alias("hotels"),
        F.count_if(F.col("rating_num") == 0).alias("unrated"),
        F.count_if(F.col("lat").isNull() | F.col("lon").isNull()).alias("no_coords"),
        F.count_if(F.col("has_description") == 0).alias("no_description"),
        F.count_if(F.greatest(*FLAG_COLUMNS) == 0).alias("no_amenity"),
    )


def compare_amenity_matchers(catalog: DataFrame) -> DataFrame:
    """Cross-tabulate the index's keyword matcher against the models' flag matcher for each amenity."""
    keyword_matches = amenity_keyword_conditions("hotel_facilities")
    flag_matches = amenity_conditions("hotel_facilities")
    match_codes = repartition_if_small(catalog, "line_no").select(
        *(
            (
                keyword_match.cast("int") * 2
                + flag_matches[name.replace(" ", "_")].cast("int")
            ).alias(name)
            for name, keyword_match in keyword_matches.items()
        )
    )
    outcome_codes = {"in_both": 3, "list_only": 2, "flag_only": 1, "in_neither": 0}
    outcome_counts = (
        F.struct(
            F.lit(name).alias("amenity"),
            *(
                F.count_if(F.col(name) == code).alias(outcome)
                for outcome, code in outcome_codes.items()
            ),
        )
        for name in keyword_matches
    )
    return match_codes.agg(F.array(*outcome_counts).alias("tallies")).select(
        F.inline("tallies")
    )
