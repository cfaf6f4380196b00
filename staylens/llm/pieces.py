"""Encode and decode SentencePiece token ids with a compiled transducer. No shuffle is required.

The shortest path through a text passes through every boundary that no piece can span. Each block of texts
is therefore split at those boundaries, roughly into words, and each distinct word is encoded only once.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.llm.blocks import (
    split_into_blocks,
    to_ragged_bytes,
    lengths_to_offsets,
    select_sanitized_text,
)
from staylens.llm.transducer import (
    SPACE_MARKER,
    Transducer,
    make_arc_weight_fn,
    compile_model,
    shortest_path,
    shortest_paths,
)
from staylens.sources import files

DEFAULT_MODEL = "piece_bpe_32k.model"
# Longer words are too rare to benefit from the batched search. Both code paths produce the same ids.
LONG_WORD_BYTES = 64
ENCODED_SCHEMA = "token_ids array<int>, n_tokens bigint, round_trip boolean"


def load_transducer(spark: SparkSession, model_path: str | None = None) -> Transducer:
    """Load and compile a model from a Spark-readable path. Defaults to `DEFAULT_MODEL` in $TOKENIZER_DIR."""
    if not model_path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a model's path, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}."
        )
    path = (
        model_path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    return compile_model(files.read_bytes(spark, path))


def _normalize_texts(transducer: Transducer, texts: pa.Array) -> pa.Array:
    if transducer.squeezes_blanks:
        texts = pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        texts = pc.utf8_rtrim(texts, f" {SPACE_MARKER}")
    texts = pc.replace_substring(texts, SPACE_MARKER, " ")
    if transducer.adds_prefix:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    return texts


def encode_texts(
    transducer: Transducer, texts: pa.Array, weight_fn: Callable[[int], float]
) -> pa.ListArray:
    """Return the token ids for each text. Texts must be non-null."""
    data, offsets = to_ragged_bytes(_normalize_texts(transducer, texts))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = transducer.breaks[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    words = words.dictionary_encode()

    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    is_long = pc.binary_length(words.dictionary).to_numpy() > LONG_WORD_BYTES
    ids, id_offsets = shortest_paths(
        transducer, distinct_words[~is_long].tolist(), weight_fn
    )
    short_ids = pa.ListArray.from_arrays(id_offsets, ids)
    long_ids = pa.array(
        [
            shortest_path(transducer, word, weight_fn)
            for word in distinct_words[is_long]
        ],
        short_ids.type,
    )
    positions = np.argsort(np.argsort(is_long, kind="stable"))
    ids_by_word = pa.concat_arrays([short_ids, long_ids]).take(
        positions[words.indices.to_numpy()]
    )
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(np.searchsorted(boundaries, offsets)),
        ids_by_word.values,
    )


def decode_ids(transducer: Transducer, ids: pa.ListArray) -> pa.Array:
    """Decode non-null lists of valid token ids to bytes, stripping the prefix space added during encoding."""
    surfaces = pa.array(transducer.surfaces, pa.binary()).take(ids.flatten())
    joined = pc.binary_join(
        pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), surfaces),
        b"",
    )
    if not transducer.adds_prefix:
        return joined
    return pc.if_else(
        pc.starts_with(joined, " "), pc.binary_replace_slice(joined, 0, 1, b""), joined
    )


def _broadcast_transducer(df: DataFrame, transducer: Transducer) -> Broadcast:
    """Broadcast the transducer's fields as a dict, so executors can deserialize them without this package."""
    return df.sparkSession.sparkContext.broadcast(vars(transducer))


def encode(
    documents: DataFrame, transducer: Transducer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row's full `text`, returning the `keep` columns, then token_ids, n_tokens and round_trip.

    The ids match the SentencePiece library. Control pieces such as </s> are never emitted, even if they
    appear literally in the text. round_trip indicates whether decoding reproduces the text; it is false only
    where the model itself is lossy, e.g. for a literal U+2581. Null text is treated as empty and produces
    no ids. Duplicate rows get identical results, and empty input yields no rows. A `keep` column with the
    same name as an output column is overwritten, and columns not in `keep` are dropped.
    """
    broadcast = _broadcast_transducer(documents, transducer)
    texts = select_sanitized_text(documents, F.struct(*keep).alias("kept"))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_transducer = Transducer(**broadcast.value)
        weight_fn = make_arc_weight_fn(local_transducer)
        for block in split_into_blocks(batches):
            ids = encode_texts(local_transducer, block["text"], weight_fn)
            round_trip = pc.equal(
                decode_ids(local_transducer, ids), block["text"].cast(pa.binary())
            )
            token_counts = pc.list_value_length(ids).cast(pa.int64())
            yield pa.record_batch(
                {
                    "kept": block["kept"],
                    "token_ids": ids,
                    "n_tokens": token_counts,
                    "round_trip": round_trip,
                }
            )

    encoded_schema = StructType.fromDDL(ENCODED_SCHEMA)
    encoded = texts.mapInArrow(
        encode_partition, StructType([texts.schema["kept"], *encoded_schema])
    )
    passthrough_cols = (
        F.col("kept")[name].alias(name)
        for name in keep
        if name not in encoded_schema.names
    )
    return encoded.select(*passthrough_cols, *encoded_schema.names)


def decode(df: DataFrame, transducer: Transducer) -> DataFrame:
    """Decode `token_ids` into the `text` column. All other columns pass through.

    A null array decodes to an empty string, and control pieces produce no output. Null or out-of-vocabulary
    ids decode as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast = _broadcast_transducer(df, replace(transducer, merge_ranks=None))

    @F.arrow_udf("binary")
    def decode_batch(ids: pa.Array) -> pa.Array:
        local_transducer = Transducer(**broadcast.value)
        values = ids.flatten().fill_null(local_transducer.unknown_id).to_numpy()
        values = np.where(
            (values >= 0) & (values < len(local_transducer.surfaces)),
            values,
            local_transducer.unknown_id,
        )
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        return decode_ids(
            local_transducer,
            pa.ListArray.from_arrays(lengths_to_offsets(lengths), values),
        )

    return df.withColumn(
        "text", F.make_valid_utf8(decode_batch("token_ids").cast("string"))
    )
