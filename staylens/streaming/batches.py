"""Read a directory as a stream and process its micro-batches with batch code."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staylens.plans.scratch import create_scratch_dir, scratch_scope
from staylens.session import ROCKSDB_PROVIDER_CLASS, STATE_STORE_PROVIDER_KEY
from staylens.sources.schemas import TABLE_SCHEMAS

# A backlog is processed in micro-batches of about this size.
BATCH_BYTES = 4 << 30


def read_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory with the declared schema of the named table."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(source_dir)


def deduplicate_within_partitions(stream_df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a duplicate key within each Arrow batch of a partition.

    Unlike the batch version, streaming `dropDuplicates` has no map-side partial aggregation, so
    without this step a heavily duplicated key would skew the shuffle onto one task.
    """

    def keep_first_per_key(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(
        lambda batches: map(keep_first_per_key, batches), stream_df.schema
    )


def deduplicate_stream(stream_df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select `key` and the given columns, keeping only the first occurrence of each key."""
    return deduplicate_within_partitions(
        stream_df.select(key, *columns), key
    ).dropDuplicates([key])


def build_checkpointed_writer(
    stream_df: DataFrame, location: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that triggers every `interval` (e.g. '1 minute'), or uses `availableNow` if it is None.

    Sets the session's state store provider to RocksDB unless one is already configured.
    """
    conf = stream_df.sparkSession.conf
    conf.set(
        STATE_STORE_PROVIDER_KEY,
        conf.get(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER_CLASS),
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream_df.writeStream.option(
        "checkpointLocation", f"{location}/checkpoint"
    ).trigger(**trigger)


def for_each_batch(
    stream_df: DataFrame,
    location: str,
    handler: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler(batch_df, batch_id)` for each micro-batch. A batch is replayed after a failure.

    Each batch is materialized first. This commits the streaming state exactly once and lets `handler`
    read the batch any number of times, or not at all, with adaptive query execution enabled.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            path = f"{create_scratch_dir(spark)}/batch"
            batch_df.write.parquet(path)
            handler(spark.read.schema(batch_df.schema).parquet(path), batch_id)

    return (
        build_checkpointed_writer(stream_df, location, interval)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )
