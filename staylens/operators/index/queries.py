"""Index jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.index import cities, serving, stored
from staylens.operators.index.live import LiveIndex
from staylens.operators.inputs import load_domestic_listings, ensure_budget_classifier
from staylens.operators.search.rules import RESULT_COUNT
from staylens.operators.tagging.rules import lexicon_rules, read_rules
from staylens.plans.scratch import output_path, create_scratch_dir
from staylens.sources import files
from staylens.sources.registry import open_registry
from staylens.sources.tables import read_table, read_tables, table_path


def _read_optional_vectors(spark: SparkSession, data_dir: str) -> DataFrame | None:
    has_vectors = files.exists(spark, table_path(data_dir, "hotel_vectors"))
    return read_table(spark, data_dir, "hotel_vectors") if has_vectors else None


def search_index_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the search index, joining vectors by hotel name and quarantining invalid documents."""
    location = output_path(spark, out_dir, "search_index")
    return stored.build_index(
        load_domestic_listings(spark, data_dir),
        _read_optional_vectors(spark, data_dir),
        location,
    )


def _ensure_index(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    out_dir = out_dir or create_scratch_dir(spark)
    location = output_path(spark, out_dir, "search_index")
    try:
        stored.SearchIndex.open(spark, location)
    except stored.IndexNotFound:
        search_index_build(spark, data_dir, out_dir)
    return location


def index_search_response(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = RESULT_COUNT,
) -> DataFrame:
    """Return full search responses from the stored index and classifier, creating them if missing."""
    search_log, lexicon = read_tables(spark, data_dir, "search_log", "lexicon")
    location = _ensure_index(spark, data_dir, out_dir)
    registry = ensure_budget_classifier(spark, data_dir, out_dir)
    return serving.build_search_responses(
        search_log,
        location,
        lexicon,
        registry,
        k,
        load_domestic_listings(spark, data_dir),
    )


def vocabulary_index_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = RESULT_COUNT,
) -> DataFrame:
    """Build an index that uses the lexicon's synonym groups as amenities, and run every search against it."""
    search_log, lexicon = read_tables(spark, data_dir, "search_log", "lexicon")
    location = output_path(spark, out_dir, "vocabulary_index")
    vectors = _read_optional_vectors(spark, data_dir)
    vocabulary = stored.Vocabulary(lexicon_rules(lexicon))
    stored.build_index(
        load_domestic_listings(spark, data_dir), vectors, location, vocabulary
    )
    return serving.build_search_responses(
        search_log, location, lexicon, open_registry(spark, out_dir), k
    )


def index_vector_retrieve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each probe's nearest documents from the stored index, which is built first if missing."""
    probes = read_table(spark, data_dir, "vector_requests")
    return serving.retrieve_nearest_documents(
        probes, _ensure_index(spark, data_dir, out_dir)
    )


def index_city_retrieve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fetch each destination's documents from its buckets of the index, which is built first if missing."""
    lookups = read_table(spark, data_dir, "vector_requests")
    return cities.retrieve_city_documents(
        lookups, _ensure_index(spark, data_dir, out_dir)
    )


def index_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule_table: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Merge the catalogue changes into the stored per-hotel index, creating it if it is missing.

    A Parquet or CSV rule table defines the amenities of a new index. It does not affect an existing index.
    """
    rules = read_rules(spark, rule_table, file_format) if rule_table else None
    index = LiveIndex(spark, output_path(spark, out_dir, "live_index"))
    index.start(read_table(spark, data_dir, "hotel_catalog"), rules)
    index.merge(read_table(spark, data_dir, "catalog_changes"))
    return index.documents()
