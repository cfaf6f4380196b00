"""Path-based entry points for the streaming jobs. Each processes its inbox and returns the stored result.

With a trigger `interval`, such as '1 minute', a job keeps polling its inbox until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.index.live import LiveIndex
from staylens.operators.inputs import load_domestic_listings
from staylens.operators.towers.item_tower import load_item_tower
from staylens.operators.vectors.growing import IncrementalIndex
from staylens.sources.registry import open_registry
from staylens.sources.tables import read_table
from staylens.streaming import changes, searches, sessions, vectors
from staylens.streaming.batches import read_stream


def watch_searches(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    location: str,
    interval: str | None = None,
) -> DataFrame:
    """Compute results for incoming searches, using the catalogue and lexicon in `data_dir`."""
    stream = read_stream(spark, inbox, "search_log")
    lexicon = read_table(spark, data_dir, "lexicon")
    listings = load_domestic_listings(spark, data_dir)
    searches.start_answers(
        stream, listings, lexicon, location, interval
    ).awaitTermination()
    return searches.open_answer_table(spark, location).read()


def watch_demand(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    location: str,
    interval: str | None = None,
) -> DataFrame:
    """Update hourly search counts per destination as searches arrive."""
    stream = read_stream(spark, inbox, "search_log")
    listings = load_domestic_listings(spark, data_dir)
    searches.start_demand(stream, listings, location, interval).awaitTermination()
    return searches.open_demand_table(spark, location).read()


def watch_outcomes(
    spark: SparkSession,
    inbox: str,
    impression_inbox: str,
    location: str,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate clicks, bookings and revenue per search as searches and impressions arrive."""
    search_stream = read_stream(spark, inbox, "search_log")
    impression_stream = read_stream(spark, impression_inbox, "impressions")
    searches.start_outcomes(
        search_stream, impression_stream, location, interval
    ).awaitTermination()
    return searches.open_outcome_table(spark, location).read()


def watch_sessions(
    spark: SparkSession, inbox: str, location: str, interval: str | None = None
) -> DataFrame:
    """Update each user's search sessions as searches arrive."""
    stream = read_stream(spark, inbox, "search_log")
    sessions.start_sessions(stream, location, interval).awaitTermination()
    return sessions.SessionStore(spark, location).sessions()


def watch_index(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    location: str,
    interval: str | None = None,
) -> DataFrame:
    """Update the per-hotel index as catalogue changes arrive."""
    stream = read_stream(spark, inbox, "catalog_changes")
    catalog = read_table(spark, data_dir, "hotel_catalog")
    changes.start_index_updates(stream, catalog, location, interval).awaitTermination()
    return LiveIndex(spark, location).documents()


def watch_embeddings(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    location: str,
    interval: str | None = None,
) -> DataFrame:
    """Embed changed listings as they arrive, using the item tower saved under `out_dir`."""
    stream = read_stream(spark, inbox, "catalog_changes")
    tower = load_item_tower(open_registry(spark, out_dir))
    changes.start_embeddings(stream, tower, location, interval).awaitTermination()
    return changes.read_embeddings(spark, location)


def watch_vectors(
    spark: SparkSession, inbox: str, location: str, interval: str | None = None
) -> DataFrame:
    """Index each hotel's latest vector as vectors arrive."""
    stream = read_stream(spark, inbox, "hotel_vectors")
    vectors.start_vector_index_updates(stream, location, interval).awaitTermination()
    return IncrementalIndex(spark, location).entries.read()
