"""Catalogue jobs that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from staylens.functions.listings import amenity_flag_columns, clean_description
from staylens.operators.catalog import dictionaries, quality
from staylens.operators.catalog.features import write_item_features
from staylens.operators.catalog.identity import build_identity_groups
from staylens.operators.catalog.records import ranking_columns
from staylens.operators.catalog.word_vectors import train_word_vectors
from staylens.operators.inputs import load_domestic_features, load_domestic_listings
from staylens.plans.scratch import output_path
from staylens.plans.sizing import repartition_if_small
from staylens.sources.registry import open_registry
from staylens.sources.tables import read_table, read_tables, write_table


def item_features_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the item feature table used for pair generation and by the item tower."""
    path = output_path(spark, out_dir, "item_features")
    return write_item_features(load_domestic_listings(spark, data_dir), path)


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls, blanks and distinct values in every column of the raw catalogue."""
    return quality.profile(
        repartition_if_small(read_table(spark, data_dir, "hotel_catalog"), "line_no")
    )


def catalog_feature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings with missing features in each country."""
    return quality.count_missing_features(read_table(spark, data_dir, "hotel_catalog"))


def amenity_matcher_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between the index's amenity lists and the models' amenity flags."""
    return quality.compare_amenity_matchers(
        read_table(spark, data_dir, "hotel_catalog")
    )


def amenity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract twenty 0/1 amenity flags from each listing's free-text facilities."""
    catalog = repartition_if_small(
        read_table(spark, data_dir, "hotel_catalog"), "line_no"
    )
    return catalog.select("line_no", *amenity_flag_columns("hotel_facilities"))


def listing_rating_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each listing's stars, rating score and amenity list for search ranking."""
    return read_table(spark, data_dir, "hotel_catalog").select(
        "line_no", *ranking_columns()
    )


def description_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip supplier boilerplate and mis-encoded punctuation from the descriptions."""
    catalog = repartition_if_small(
        read_table(spark, data_dir, "hotel_catalog"), "line_no"
    )
    return catalog.select(
        "line_no", clean_description("description").alias("description")
    )


def city_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the searchable cities with the number of listings that match each one exactly."""
    return dictionaries.build_city_dictionary(load_domestic_listings(spark, data_dir))


def catalog_word_frequencies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write word frequencies across all descriptions, used to extend the spelling dictionary."""
    frequencies = dictionaries.word_frequencies(
        *read_tables(spark, data_dir, "hotel_catalog", "lexicon")
    )
    return write_table(frequencies, output_path(spark, out_dir, "word_frequencies"))


def lexicon_extend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the lexicon extended with the catalogue's city names and frequent description words."""
    lexicon = dictionaries.extended_lexicon(
        *read_tables(spark, data_dir, "lexicon", "hotel_catalog")
    )
    return write_table(lexicon, output_path(spark, out_dir, "extended_lexicon"))


def listing_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings linked by hotel code or by name and city to identify ambiguous hotels."""
    return build_identity_groups(load_domestic_features(spark, data_dir))


def word_vectors_train(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and register 384-dimensional word embeddings and the description embeddings derived from them."""
    return train_word_vectors(
        read_table(spark, data_dir, "hotel_catalog"), open_registry(spark, out_dir)
    ).words
