"""Personalization jobs that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.catalog.records import filter_by_country
from staylens.operators.personalization.affinity import compute_amenity_affinity
from staylens.operators.personalization.highlights import select_hotel_highlights
from staylens.operators.personalization.history import compute_context_features
from staylens.operators.personalization.preferences import train_preferences
from staylens.operators.personalization.reordering import SHORTLIST_SIZE, personalize
from staylens.operators.personalization.trip_kind import train_trip_kind_classifier
from staylens.operators.search.rules import RESULT_COUNT, SearchEngine
from staylens.operators.understanding.spelling import Speller
from staylens.sources import files
from staylens.sources.registry import open_registry
from staylens.sources.tables import read_table, read_tables, table_path


def traveller_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time features for each signed-in search from the user's prior activity."""
    return compute_context_features(
        *read_tables(spark, data_dir, "search_log", "impressions")
    )


def traveller_context_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier that predicts each search's trip type from query text and user history."""
    search_log, impressions = read_tables(spark, data_dir, "search_log", "impressions")
    has_labels = files.exists(spark, table_path(data_dir, "trip_labels"))
    trip_labels = read_table(spark, data_dir, "trip_labels") if has_labels else None
    return train_trip_kind_classifier(
        search_log, impressions, open_registry(spark, out_dir), trip_labels
    )


def personalized_search(
    spark: SparkSession, data_dir: str, k: int = RESULT_COUNT
) -> DataFrame:
    """Rerank each search's top 50 hotels using the user's prior clicks and return the top `k`."""
    search_log, impressions, catalog = read_tables(
        spark, data_dir, "search_log", "impressions", "hotel_catalog"
    )
    speller = Speller.of(read_table(spark, data_dir, "lexicon"))
    intents, shortlists = SearchEngine.of(
        filter_by_country(catalog), speller, SHORTLIST_SIZE
    ).shared_lists(search_log)
    return personalize(shortlists, search_log, impressions, catalog, k, intents)


def traveller_amenity_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the amenities that lift each user's click-through rate above their baseline."""
    return compute_amenity_affinity(
        *read_tables(spark, data_dir, "impressions", "hotel_catalog")
    )


def traveller_preference_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a preference model on clicks and recommend ten unclicked hotels per user."""
    impressions, catalog = read_tables(spark, data_dir, "impressions", "hotel_catalog")
    return train_preferences(impressions, catalog, open_registry(spark, out_dir))


def content_augmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select highlights from each hotel's text for family, business and other traveller segments."""
    return select_hotel_highlights(
        *read_tables(spark, data_dir, "hotel_catalog", "impressions")
    )
