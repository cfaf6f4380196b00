"""Learning-to-rank jobs that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from staylens.operators.ranking.clicks import train_click_ranker
from staylens.operators.ranking.neural import train_reranker
from staylens.operators.understanding.queries import query_parse
from staylens.plans.scratch import output_path
from staylens.sources.registry import open_registry
from staylens.sources.tables import read_table, read_tables, write_table


def click_ranker_train(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a ranker on clicks with position bias correction and evaluate it against relevance judgments."""
    tables = read_tables(
        spark, data_dir, "impressions", "judgments", "search_log", "hotel_catalog"
    )
    return train_click_ranker(*tables, open_registry(spark, out_dir))


def neural_reranker_train(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a neural model that reranks each search's top 50 candidates using query and hotel text."""
    tables = read_tables(
        spark, data_dir, "ranker_runs", "judgments", "search_log", "hotel_catalog"
    )
    return train_reranker(*tables, open_registry(spark, out_dir))
