"""Jobs that take an explicit path for each input instead of a data directory."""

import json

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.catalog import quality
from staylens.operators.catalog.features import write_item_features
from staylens.operators.catalog.records import filter_by_country
from staylens.operators.catalog.word_vectors import find_similar_descriptions
from staylens.operators.index import serving
from staylens.operators.index.cities import retrieve_city_documents
from staylens.operators.index.stored import Vocabulary, build_index
from staylens.operators.ranking import boosted, funnel
from staylens.operators.search import rules
from staylens.operators.tagging.matching import match_by_rules, search_by_rules
from staylens.operators.tagging.pairs import write_pairs_by_rules
from staylens.operators.tagging.rules import built_in_rules, read_rules
from staylens.operators.towers.pairs import store_pairs
from staylens.operators.towers.requests import DEFAULT_REQUESTS, generate_requests
from staylens.operators.understanding import budget, selection
from staylens.sources import files
from staylens.sources.delimited import ingest_catalog, read_catalog, read_labelled_texts
from staylens.sources.registry import open_registry
from staylens.sources.tables import read_parquet, write_table
from staylens.vocabulary import HOME_COUNTRY, SEED, TIER_RATING_RANGES

PREVIEW_ROWS = 5


def ingest(spark: SparkSession, csv: str, table: str) -> DataFrame:
    """Convert the supplier's Latin-1 CSV files to a typed Parquet catalogue."""
    return ingest_catalog(spark, csv, table)


def profile(
    spark: SparkSession, catalog: str, file_format: str = "parquet"
) -> DataFrame:
    """Preview a catalogue's first rows in file order and profile its columns."""
    catalog_df = read_catalog(spark, catalog, file_format)
    catalog_df.orderBy("line_no").show(PREVIEW_ROWS)
    return quality.profile(catalog_df)


def features(
    spark: SparkSession,
    catalog: str,
    out_dir: str,
    country: str = HOME_COUNTRY,
    file_format: str = "parquet",
) -> DataFrame:
    """Write item features for one country from a Parquet catalogue or the supplier's CSV."""
    listings_df = filter_by_country(read_catalog(spark, catalog, file_format), country)
    return write_item_features(listings_df, f"{out_dir}/item_features")


def generate(
    spark: SparkSession, out_dir: str, count: int = DEFAULT_REQUESTS, seed: int = SEED
) -> DataFrame:
    """Generate and write the given number of synthetic structured requests from a seed."""
    return write_table(
        generate_requests(spark, count, seed), f"{out_dir}/synthetic_requests"
    )


def pairs(
    spark: SparkSession, requests: str, items: str, out_dir: str, seed: int = SEED
) -> DataFrame:
    """Write training pairs built from a request table and an item feature table."""
    requests_df = read_parquet(spark, requests, "trip_requests")
    items_df = spark.read.parquet(items)
    return store_pairs(requests_df, items_df, f"{out_dir}/training_pairs", seed)


def index(
    spark: SparkSession,
    catalog: str,
    location: str,
    vectors: str | None = None,
    country: str = HOME_COUNTRY,
    rule_table: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Rebuild the search index at the given location, including vectors if the vector table exists.

    A Parquet or CSV rule table overrides the built-in amenities for indexing and all subsequent searches.
    """
    vocabulary = (
        Vocabulary(read_rules(spark, rule_table, file_format)) if rule_table else None
    )
    has_vectors = vectors is not None and files.exists(spark, vectors)
    vectors_df = read_parquet(spark, vectors, "hotel_vectors") if has_vectors else None
    return build_index(
        filter_by_country(read_catalog(spark, catalog), country),
        vectors_df,
        location,
        vocabulary,
    )


def train_tiers(
    spark: SparkSession, texts: str, out_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Train and register the budget classifier on labelled texts in Parquet or CSV."""
    labelled_df = read_labelled_texts(spark, texts, file_format)
    return budget.train_budget_classifier(labelled_df, open_registry(spark, out_dir))


def label_tiers(
    spark: SparkSession, searches: str, lexicon: str, out_dir: str
) -> DataFrame:
    """Predict each search's budget tier with the saved classifier; tiers are null if no model is saved."""
    searches_df = read_parquet(spark, searches, "search_log")
    lexicon_df = read_parquet(spark, lexicon, "lexicon")
    return budget.search_tiers(searches_df, lexicon_df, open_registry(spark, out_dir))


def search(
    spark: SparkSession,
    searches: str,
    catalog: str,
    lexicon: str,
    k: int = rules.RESULT_COUNT,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return the top-k hotels for each search in a table."""
    searches_df = read_parquet(spark, searches, "search_log")
    lexicon_df = read_parquet(spark, lexicon, "lexicon")
    return rules.search(
        searches_df,
        filter_by_country(read_catalog(spark, catalog), country),
        lexicon_df,
        k,
    )


def ask(
    spark: SparkSession,
    text: str,
    catalog: str,
    lexicon: str,
    k: int = rules.RESULT_COUNT,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return the top-k hotels, with their details, for a single search query."""
    query_df = spark.createDataFrame([(1, text)], "search_id bigint, query_text string")
    listings_df = filter_by_country(read_catalog(spark, catalog), country)
    results_df = rules.search(
        query_df, listings_df, read_parquet(spark, lexicon, "lexicon"), k
    )
    return (
        rules.with_hotel_details(results_df, listings_df)
        .drop("search_id")
        .orderBy("place")
    )


def respond(
    spark: SparkSession,
    searches: str,
    location: str,
    lexicon: str,
    out_dir: str,
    k: int = rules.RESULT_COUNT,
    catalog: str | None = None,
) -> DataFrame:
    """Build full search responses from a stored index, falling back to the catalogue if the index is missing."""
    searches_df = read_parquet(spark, searches, "search_log")
    lexicon_df = read_parquet(spark, lexicon, "lexicon")
    listings_df = filter_by_country(read_catalog(spark, catalog)) if catalog else None
    return serving.build_search_responses(
        searches_df, location, lexicon_df, open_registry(spark, out_dir), k, listings_df
    )


def nearest(spark: SparkSession, probes: str, location: str) -> DataFrame:
    """Retrieve the nearest documents from a stored index for each query vector in a table."""
    return serving.retrieve_nearest_documents(
        read_parquet(spark, probes, "vector_requests"), location
    )


def in_city(spark: SparkSession, lookups: str, location: str) -> DataFrame:
    """Retrieve documents from a stored index for each destination in a table."""
    return retrieve_city_documents(
        read_parquet(spark, lookups, "vector_requests"), location
    )


def rank(
    spark: SparkSession,
    searches: str,
    catalog: str,
    lexicon: str,
    out_dir: str,
    retrieved: int = funnel.RETRIEVED,
    k: int = funnel.RANKED,
) -> DataFrame:
    """Retrieve and rank hotels for each search using the ranking model saved in the output directory."""
    searches_df = read_parquet(spark, searches, "search_log")
    lexicon_df = read_parquet(spark, lexicon, "lexicon")
    model = boosted.load_ranker(open_registry(spark, out_dir))
    return funnel.ranked_search(
        searches_df, read_catalog(spark, catalog), lexicon_df, model, retrieved, k
    )


def describe(
    spark: SparkSession,
    text: str,
    catalog: str,
    out_dir: str,
    k: int = rules.RESULT_COUNT,
) -> DataFrame:
    """Find the descriptions most similar to a text using the word vectors saved in the output directory."""
    query_df = spark.createDataFrame([(1, text)], "text_id bigint, text string")
    hits_df = find_similar_descriptions(query_df, open_registry(spark, out_dir), k)
    results_df = hits_df.join(read_catalog(spark, catalog), "line_no")
    return results_df.select(
        "place", "cosine", "line_no", "hotel_name", "description"
    ).orderBy("place")


def starter_rules(spark: SparkSession, vocabulary: str = "index") -> DataFrame:
    """Export the built-in index, model or search amenity vocabulary as an editable rule table."""
    return built_in_rules(spark, vocabulary)


def match_rules(
    spark: SparkSession,
    rule_table: str,
    searches: str,
    catalog: str,
    out_dir: str,
    file_format: str = "parquet",
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Tag listings and searches using a Parquet or CSV rule table, and count the matches per search."""
    listings_df = filter_by_country(read_catalog(spark, catalog), country)
    amenity_rules = read_rules(spark, rule_table, file_format)
    searches_df = read_parquet(spark, searches, "search_log")
    return match_by_rules(
        amenity_rules, listings_df, searches_df, f"{out_dir}/listing_tags"
    )


def search_rules(
    spark: SparkSession,
    rule_table: str,
    searches: str,
    catalog: str,
    lexicon: str,
    k: int = rules.RESULT_COUNT,
    file_format: str = "parquet",
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return the top-k hotels for each search using the amenities in a Parquet or CSV rule table."""
    listings_df = filter_by_country(read_catalog(spark, catalog), country)
    searches_df = read_parquet(spark, searches, "search_log")
    lexicon_df = read_parquet(spark, lexicon, "lexicon")
    return search_by_rules(
        read_rules(spark, rule_table, file_format),
        listings_df,
        searches_df,
        lexicon_df,
        k,
    )


def pair_rules(
    spark: SparkSession,
    rule_table: str,
    requests: str,
    catalog: str,
    out_dir: str,
    bands: str | None = None,
    seed: int = SEED,
    file_format: str = "parquet",
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Write training pairs using a rule table's amenities and JSON tier ranges such as {"TOP": [4, 5]}."""
    listings_df = filter_by_country(read_catalog(spark, catalog), country)
    amenity_rules = read_rules(spark, rule_table, file_format)
    requests_df = read_parquet(spark, requests, "trip_requests")
    tier_ranges = json.loads(bands) if bands else TIER_RATING_RANGES
    return write_pairs_by_rules(
        amenity_rules,
        requests_df,
        listings_df,
        f"{out_dir}/tagged_pairs",
        tier_ranges,
        seed,
    )


def select_tiers(
    spark: SparkSession,
    texts: str,
    settings: str,
    out_dir: str,
    parts: int = selection.CV_FOLDS,
) -> DataFrame:
    """Cross-validate classifier hyperparameters given as JSON, such as [{"penalty": 0.01, "l1_share": 0.5}]."""
    param_grid = [selection.Setting(**params) for params in json.loads(settings)]
    labelled_df = read_parquet(spark, texts, "budget_texts")
    return selection.select_budget_model(
        labelled_df, open_registry(spark, out_dir), param_grid, parts
    )


def runs(spark: SparkSession, out_dir: str) -> DataFrame:
    """List the parameters and metrics of every model version saved in the output directory."""
    return (
        open_registry(spark, out_dir)
        .log()
        .orderBy("model_name", "version", "kind", "entry")
    )
