"""NumPy helpers for Spark tasks: vector columns as matrices, and fixed-size aggregates of a whole table."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.plans.sizing import BYTES_PER_CORE, get_total_cores, estimate_input_bytes

# Maximum number of partial summaries collected to the driver.
MERGE_TASKS = 64

# Maximum values per block of a matrix product, chosen so that a block fits in the CPU cache.
MAX_VALUES_PER_BLOCK = 1 << 19


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(len(vectors), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def as_sparse_vectors(
    size: int, offsets: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> pa.StructArray:
    """Convert CSR arrays to Spark ML sparse vectors in Arrow format. Indices must ascend within each row."""
    offsets, num_rows = np.asarray(offsets, np.int32), len(offsets) - 1
    fields = {
        "type": np.zeros(num_rows, np.int8),
        "size": np.full(num_rows, size, np.int32),
        "indices": pa.ListArray.from_arrays(
            offsets, indices.astype(np.int32, copy=False)
        ),
        "values": pa.ListArray.from_arrays(
            offsets, values.astype(np.float64, copy=False)
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def map_vectors(
    transform: Callable[[np.ndarray], np.ndarray], vectors: Column
) -> Column:
    """Apply a matrix-to-matrix function to a column of non-null vectors, a batch at a time."""

    @F.arrow_udf("array<float>")
    def apply(batch: pa.Array) -> pa.Array:
        return as_lists(transform(as_matrix(batch)).astype(np.float32))

    return apply(vectors)


def add_summaries(one: Iterable, other: Iterable) -> tuple:
    """Add two summaries element-wise."""
    return tuple(a + b for a, b in zip(one, other, strict=True))


def summarize_tasks(
    df: DataFrame,
    summarize_partition: Callable[[Iterator[pa.RecordBatch]], Iterable],
    merge: Callable = add_summaries,
):
    """Reduce a DataFrame to one summary (a fixed-size tuple), or return None if it is empty.

    `summarize_partition` maps a partition's batches to any number of summaries. These are merged within
    the task, then in `MERGE_TASKS` intermediate tasks if there may be many. Merging always follows
    partition order, so floating-point sums are reproducible across runs.
    """

    def merge_and_serialize(summaries: Iterable) -> Iterator[pa.RecordBatch]:
        summaries = iter(summaries)
        if (first := next(summaries, None)) is not None:
            partition_id = TaskContext.get().partitionId()
            serialized = pickle.dumps(tuple(reduce(merge, summaries, first)))
            yield pa.record_batch({"task": [partition_id], "summary": [serialized]})

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator:
        return (
            pickle.loads(value.as_py())
            for batch in batches
            for value in batch["summary"]
        )

    schema = "task long, summary binary"
    partials = df.mapInArrow(
        lambda batches: merge_and_serialize(summarize_partition(filter(len, batches))),
        schema,
    )
    if (
        get_total_cores(df) > MERGE_TASKS
        or estimate_input_bytes(df) > MERGE_TASKS * BYTES_PER_CORE
    ):
        partials = partials.repartition(MERGE_TASKS, "task").sortWithinPartitions(
            "task"
        )
        partials = partials.mapInArrow(
            lambda batches: merge_and_serialize(deserialize(batches)), schema
        )
    collected = [pickle.loads(row.summary) for row in sorted(partials.collect())]
    return reduce(merge, collected) if collected else None


def summarize(
    df: DataFrame,
    summarize_batch: Callable[[pa.RecordBatch], object],
    merge=add_summaries,
):
    """Run `summarize_tasks` for the common case of one summary per batch."""
    return summarize_tasks(df, partial(map, summarize_batch), merge)


def rebatch_by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch rows so that no key spans two batches. Assumes each key has a few contiguous rows."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if last_key_start := int((keys == keys[-1]).argmax()):
            yield pa.Table.from_batches([*pending, batch[:last_key_start]])
            pending = []
        pending.append(batch[last_key_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def row_blocks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Split rows into slices sized so that a block of `num_columns` columns fits in `MAX_VALUES_PER_BLOCK`."""
    block_size = max(MAX_VALUES_PER_BLOCK // max(num_columns, 1), 1)
    return (
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    )
