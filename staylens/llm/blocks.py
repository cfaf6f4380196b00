"""Executor-side text processing: size-bounded Arrow blocks, and their bytes and words as flat arrays.

A ragged array is a pair of flat values and offsets, where row `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.llm.columns import null_to_empty_string

BLOCK_BYTES = 2 << 20
BATCH_BYTES = 4 * BLOCK_BYTES
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to `BATCH_BYTES`, unless the session already sets a limit.

    Several copies of a batch are held in memory during transfer, and a default batch has thousands of documents.
    """
    spark.conf.set(
        ARROW_BATCH_BYTES_CONF, spark.conf.get(ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES))
    )


def select_sanitized_text(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the given columns plus a `text` column guaranteed to be non-null, valid UTF-8."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        *extra_columns, F.make_valid_utf8(null_to_empty_string("text")).alias("text")
    )


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty blocks of about `block_bytes` bytes of text."""
    for batch in filter(len, batches):
        block_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // block_bytes
        )
        boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1), len(batch)]
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(boundaries)
        )
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def map_blocks(
    texts_df: DataFrame,
    block_fn: Callable[[pa.RecordBatch], Mapping],
    schema: StructType | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `block_fn` to each block of `select_sanitized_text` rows, producing columns that match `schema`."""
    return texts_df.mapInArrow(
        lambda batches: (
            pa.record_batch(block_fn(block))
            for block in split_into_blocks(batches, block_bytes)
        ),
        schema,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array of integers or booleans. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy ragged view of the bytes in a string or binary array, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words_ragged(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's ASCII-lowercased words as a ragged array."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    dict_encoded = tokens.cast(pa.large_binary()).dictionary_encode()
    unique_tokens = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_tokens), np.uint64, len(unique_tokens)
    )
    return (
        hashes[dict_encoded.indices.to_numpy()[is_word]],
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )
