"""Incremental vector index updates from a stream of hotel vectors."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from staylens.operators.vectors.growing import IncrementalIndex
from staylens.streaming.batches import for_each_batch


def start_vector_index_updates(
    vectors: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Add each micro-batch to the `IncrementalIndex` at `location`, which is searchable after every batch.

    The index compares delivery sequence numbers, so late, duplicate and replayed rows need no stream state.
    """
    index = IncrementalIndex(vectors.sparkSession, location)
    return for_each_batch(
        vectors, location, lambda batch, _: index.add(batch), interval
    )
