"""Streaming jobs that update the search index and embeddings from catalogue changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.operators.catalog.features import feature_columns
from staylens.operators.catalog.records import filter_by_country
from staylens.operators.index.live import LiveIndex
from staylens.operators.towers.item_tower import ItemTower
from staylens.streaming.batches import (
    build_checkpointed_writer,
    deduplicate_stream,
    for_each_batch,
)
from staylens.vocabulary import HOME_COUNTRY

EMBEDDING_SCHEMA = (
    "change_id bigint, hotel_id bigint, embedding array<float>, norm double"
)


def start_index_updates(
    changes_df: DataFrame,
    catalog_df: DataFrame,
    location: str,
    interval: str | None = None,
    country: str = HOME_COUNTRY,
) -> StreamingQuery:
    """Initialize the `LiveIndex` at `location` from the catalogue and merge each micro-batch into it.

    The index compares versions, so late, duplicate and replayed changes need no streaming state.
    """
    index = LiveIndex(changes_df.sparkSession, location, country)
    index.start(catalog_df)
    return for_each_batch(
        changes_df, location, lambda batch_df, _: index.merge(batch_df), interval
    )


def start_embeddings(
    changes_df: DataFrame,
    tower: ItemTower,
    location: str,
    interval: str | None = None,
    country: str = HOME_COUNTRY,
) -> StreamingQuery:
    """Embed each new or updated listing in `country` once per change, using a frozen item tower."""
    upserts_df = filter_by_country(changes_df, country).filter(
        "change_kind = 'upsert' AND hotel_code IS NOT NULL"
    )
    features_df = upserts_df.select(
        "change_id", F.col("hotel_code").alias("hotel_id"), *feature_columns()
    )
    embedded_df = tower.with_embedding(
        deduplicate_stream(features_df, *features_df.columns)
    )
    output_df = embedded_df.select("change_id", "hotel_id", "embedding", "norm")
    return build_checkpointed_writer(output_df, location, interval).start(
        f"{location}/embeddings", "parquet"
    )


def read_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Read the embeddings that `start_embeddings` has committed under `location`."""
    return spark.read.schema(EMBEDDING_SCHEMA).parquet(f"{location}/embeddings")
