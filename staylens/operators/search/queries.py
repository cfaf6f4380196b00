"""Search and demand jobs that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from staylens.operators.inputs import (
    load_uncorrected_searches,
    load_domestic_listings,
    load_corrected_searches,
)
from staylens.operators.search import demand, rules
from staylens.operators.search.fallback import fallback_lists
from staylens.operators.understanding.cleaning import with_terms
from staylens.operators.understanding.queries import query_normalize
from staylens.plans.scratch import output_path
from staylens.sources.tables import read_table, read_tables, write_table


def search_topk(
    spark: SparkSession, data_dir: str, k: int = rules.RESULT_COUNT
) -> DataFrame:
    """Run every logged search: normalize, parse, retrieve by city, score and return the top `k` hotels."""
    search_log, lexicon = read_tables(spark, data_dir, "search_log", "lexicon")
    return rules.search(search_log, load_domestic_listings(spark, data_dir), lexicon, k)


def search_result_pages(
    spark: SparkSession, data_dir: str, k: int = rules.RESULT_COUNT
) -> DataFrame:
    """Return each logged search's results with display fields: name, location, star rating and amenities."""
    return rules.with_hotel_details(
        search_topk(spark, data_dir, k), load_domestic_listings(spark, data_dir)
    )


def search_exact_capped(
    spark: SparkSession, data_dir: str, candidate_cap: int = rules.CANDIDATE_CAP
) -> DataFrame:
    """Simulate keyword index retrieval: match the city exactly, cap the candidates, then score and sort."""
    intents = rules.build_search_intents(load_corrected_searches(spark, data_dir))
    return rules.exact_capped_results(
        intents, load_domestic_listings(spark, data_dir), candidate_cap
    )


def retrieval_cap_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many top results are lost to exact city matching and the candidate cap."""
    intents = rules.build_search_intents(load_corrected_searches(spark, data_dir))
    return rules.compute_cap_loss(intents, load_domestic_listings(spark, data_dir))


def fallback_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each city's default top 50 hotels, to serve when retrieval or models are unavailable."""
    rankings = fallback_lists(
        *read_tables(spark, data_dir, "hotel_catalog", "impressions")
    )
    return write_table(rankings, output_path(spark, out_dir, "fallback_lists"))


def destination_demand_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare searches with listings per city, and count the searches that no hotel satisfies."""
    intents = rules.build_search_intents(
        load_corrected_searches(spark, data_dir, "user_id"), "user_id"
    )
    return demand.compute_demand_and_supply(
        intents, load_domestic_listings(spark, data_dir)
    )


def destination_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and query texts per destination."""
    return demand.estimate_destination_reach(
        load_uncorrected_searches(spark, data_dir, "user_id")
    )


def price_cap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate willingness to pay per destination as quantiles of the price caps in queries."""
    return demand.estimate_price_quantiles(load_corrected_searches(spark, data_dir))


def frequent_queries_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent queries, whose results are worth precomputing."""
    return demand.find_frequent_queries(query_normalize(spark, data_dir))
