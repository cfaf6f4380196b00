"""Pack many small records into few rows for shuffling: one binary `parcel` value per block and bucket.

Each value is byte-transposed (every record's first byte, then every second byte, and so on) to compress well.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.blocks import to_ragged_bytes, lengths_to_offsets, concat_ranges

PACKED_RECORDS_SCHEMA = "bucket bigint, parcel binary"


def _iter_byte_positions(offsets: np.ndarray, record_size: int) -> Iterator[np.ndarray]:
    record_counts = np.diff(offsets) // record_size
    positions = concat_ranges(offsets[:-1], record_counts)
    strides = np.repeat(record_counts, record_counts)
    for _ in range(record_size):
        yield positions
        positions += strides


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array with byte offsets to an Arrow binary array with one value per row."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_records(
    columns: list[np.ndarray], record_dtype: np.dtype, num_buckets: int
) -> dict:
    """Pack records into the columns of `PACKED_RECORDS_SCHEMA`. The first field is the bucketing key."""
    bucket_ids = (columns[0] % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    records = np.empty(len(order), record_dtype)
    for name, column in zip(record_dtype.names, columns, strict=True):
        records[name] = column[order]
    bucket_sizes = np.bincount(bucket_ids)
    offsets = lengths_to_offsets(bucket_sizes[bucket_sizes > 0]) * record_dtype.itemsize
    record_bytes = records.view(np.uint8)
    packed_bytes = np.empty(offsets[-1], np.uint8)
    for byte_index, positions in enumerate(
        _iter_byte_positions(offsets, record_dtype.itemsize)
    ):
        packed_bytes[positions] = record_bytes[byte_index :: record_dtype.itemsize]
    return {
        "bucket": np.flatnonzero(bucket_sizes),
        "parcel": to_binary_array(packed_bytes, offsets),
    }


def opened(packed: pa.Array, record_dtype: np.dtype) -> np.ndarray:
    """Unpack binary values produced by `pack_records` into a single structured array."""
    packed_bytes, offsets = to_ragged_bytes(packed)
    record_bytes = np.empty_like(packed_bytes)
    for byte_index, positions in enumerate(
        _iter_byte_positions(offsets, record_dtype.itemsize)
    ):
        record_bytes[byte_index :: record_dtype.itemsize] = packed_bytes[positions]
    return record_bytes.view(record_dtype)


def _iter_bucket_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.Array]]:
    for batch in filter(len, batches):
        bucket = batch["bucket"].to_numpy()
        side = batch["side"].to_numpy()
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(bucket) | np.diff(side)) + 1),
            len(batch),
        ]
        for start, end in pairwise(boundaries):
            yield (bucket[start], side[start]), batch["parcel"].slice(
                start, end - start
            )


def join_packed_records(
    facts: DataFrame,
    fact_dtype: np.dtype,
    lookup: DataFrame,
    lookup_dtype: np.dtype,
    combine: Callable[[np.ndarray, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Inner join facts to a lookup table with unique keys. `combine` builds output columns from matched records.

    Both sides must have the same number of buckets. Each task holds one bucket of the lookup table in memory
    at a time, and streams the facts against it.
    """

    def join_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_bucket = None
        for (bucket, is_fact), runs in groupby(
            _iter_bucket_runs(batches), itemgetter(0)
        ):
            if not is_fact:
                lookup_records = np.concatenate(
                    [opened(packed, lookup_dtype) for _, packed in runs]
                )
                loaded_bucket = bucket
                key_index = pd.Index(lookup_records[lookup_dtype.names[0]].copy())
            elif bucket == loaded_bucket:
                for _, packed in runs:
                    fact_records = opened(packed, fact_dtype)
                    indices = key_index.get_indexer(
                        fact_records[fact_dtype.names[0]].copy()
                    )
                    yield pa.record_batch(
                        combine(
                            fact_records[indices >= 0],
                            lookup_records[indices[indices >= 0]],
                        )
                    )

    both_sides = lookup.withColumn("side", F.lit(0)).union(
        facts.withColumn("side", F.lit(1))
    )
    return (
        both_sides.repartition("bucket")
        .sortWithinPartitions("bucket", "side")
        .mapInArrow(join_partition, schema)
    )
