"""Tagging jobs that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.inputs import load_domestic_listings
from staylens.operators.search.rules import RESULT_COUNT
from staylens.operators.tagging.matching import match_by_rules, search_by_rules
from staylens.operators.tagging.pairs import write_pairs_by_rules
from staylens.operators.tagging.rules import built_in_rules, lexicon_rules
from staylens.plans.scratch import output_path
from staylens.sources.tables import read_table, read_tables


def vocabulary_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tag listings and searches by the lexicon's synonyms, and count each search's matching listings."""
    lexicon, log = read_tables(spark, data_dir, "lexicon", "search_log")
    path = output_path(spark, out_dir, "listing_tags")
    return match_by_rules(
        lexicon_rules(lexicon), load_domestic_listings(spark, data_dir), log, path
    )


def vocabulary_search(
    spark: SparkSession, data_dir: str, k: int = RESULT_COUNT
) -> DataFrame:
    """Rank listings per search with each lexicon synonym group as an amenity, and report the matched tags."""
    lexicon, log = read_tables(spark, data_dir, "lexicon", "search_log")
    return search_by_rules(
        lexicon_rules(lexicon), load_domestic_listings(spark, data_dir), log, lexicon, k
    )


def vocabulary_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build labelled request-listing pairs from the built-in rule table for the models' amenities."""
    rules = built_in_rules(spark, "models")
    requests = read_table(spark, data_dir, "trip_requests")
    path = output_path(spark, out_dir, "tagged_pairs")
    return write_pairs_by_rules(
        rules, requests, load_domestic_listings(spark, data_dir), path
    )
