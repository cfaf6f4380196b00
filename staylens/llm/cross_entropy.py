"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models of the same form share one vocabulary: the target model is fitted on the trusted documents
and the background model on all documents. Both discount each count by one and interpolate with unigrams,

    P(w | v) = (max(c(v w) - 1, 0) + successors(v) P(w)) / c(v),

so a bigram seen once, possibly in the document being scored, has no gain. A token's loss is therefore
a back-off loss, which needs only per-word statistics, minus a gain if its bigram was seen at least twice.

The vocabulary and the table of gains both grow with the corpus and stay distributed. Their few frequent
entries are broadcast and looked up map-side. The rest are joined, which gives the same scores.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.literals import null_to_zero
from staylens.llm.blocks import (
    to_ragged_bytes,
    hash_words_ragged,
    map_blocks,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    select_sanitized_text,
)
from staylens.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    to_binary_array,
    join_packed_records,
    opened,
    pack_records,
)
from staylens.plans.ordering import with_global_row_number
from staylens.plans.scratch import materialize, create_scratch_dir, scratch_scope
from staylens.plans.sizing import get_shuffle_partitions

MODEL_NAMES = ("target", "background")
UNIGRAM_COUNT_COLUMNS = tuple(f"{model}_uses" for model in MODEL_NAMES)
SUCCESSOR_COUNT_COLUMNS = tuple(f"{model}_followers" for model in MODEL_NAMES)
# Losses are fixed-point integers (millionths of a bit), so totals do not depend on summation order.
UNITS_PER_BIT = 1_000_000
# Token IDs for an out-of-vocabulary word, a text boundary, and the first vocabulary word.
UNKNOWN, BOUNDARY, FIRST_WORD = range(3)
TOKENS_PER_BUCKET = 500_000
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

COUNT_DTYPE = np.dtype([("bigram", "<i8"), *((model, "<i4") for model in MODEL_NAMES)])
LOSS_DTYPE = np.dtype([("term", "<i8"), *((model, "<i8") for model in MODEL_NAMES)])
OCCURRENCE_DTYPE = np.dtype([("term", "<i8"), ("doc_id", "<i8"), ("lacks_id", "?")])


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from word hashes to contiguous token IDs.

    The `common` words are broadcast and assigned IDs in array order. The `rare` words are stored in a
    (word, token) DataFrame, with IDs starting at `first_rare`. `tokens` is the vocabulary size, including
    the special tokens.
    """

    common: np.ndarray
    rare: DataFrame
    first_rare: int
    tokens: int


@dataclass(frozen=True)
class BigramModels:
    """The target and background models. Two-row arrays have one row per entry in `MODEL_NAMES`.

    A text's loss is the sum of the `common_losses` of its non-rare tokens and the losses of its terms.
    A term is either a bigram, whose loss is its negated gain, or a rare token with its back-off loss.
    Rare-token term IDs are offset by the square of the vocabulary size, where the bigram IDs end.
    """

    vocabulary: Vocabulary
    common_losses: np.ndarray
    frequent_terms: np.ndarray
    frequent_losses: np.ndarray
    rare_losses: DataFrame


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files once its result is stored, instead of waiting for GC."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def _fixed_point_log2(ratios: np.ndarray) -> np.ndarray:
    return np.rint(np.log2(ratios) * UNITS_PER_BIT).astype(np.int64)


def _pack_tokens(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged token array into one binary value per row, using four bytes per token."""
    return to_binary_array(tokens.astype("<i4"), 4 * offsets)


def _unpack_tokens(packed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_ragged_bytes(packed_texts)
    return data.view("<i4").astype(np.int64), offsets // 4


def _extract_bigrams(
    packed_texts: pa.Array, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's bigrams, including boundary tokens, as a ragged array of context * vocab_size + word."""
    tokens, offsets = _unpack_tokens(packed_texts)
    lengths = np.diff(offsets)
    bigram_offsets = lengths_to_offsets(lengths + (lengths > 0))
    padded_tokens = np.full(bigram_offsets[-1], BOUNDARY)
    padded_tokens[concat_ranges(bigram_offsets[:-1], lengths)] = tokens
    return np.roll(padded_tokens, 1) * vocab_size + padded_tokens, bigram_offsets


def _build_vocabulary(target_df: DataFrame, common_share: float) -> Vocabulary:
    def count_words(block: pa.RecordBatch) -> dict:
        hashes, counts = np.unique(
            hash_words_ragged(block["text"])[0], return_counts=True
        )
        return {"word": hashes.view(np.int64), "uses": counts}

    counts_df = map_blocks(target_df, count_words, "word bigint, uses bigint")
    counts_df = materialize(counts_df.groupBy("word").agg(F.sum("uses").alias("uses")))
    in_vocabulary = F.col("uses") > 1
    total_count, num_words = counts_df.agg(
        null_to_zero(F.sum("uses")), F.count_if(in_vocabulary)
    ).first()
    is_common = F.col("uses") >= common_share * total_count
    common_words = np.sort(
        counts_df.where(in_vocabulary & is_common)
        .select("word")
        .toArrow()["word"]
        .to_numpy()
    )
    first_rare = FIRST_WORD + len(common_words)
    rare_df = with_global_row_number(
        counts_df.where(in_vocabulary & ~is_common).select("word"),
        ["word"],
        "token",
        first_rare,
    )
    if FIRST_WORD + num_words > np.iinfo(np.int32).max:
        raise ValueError(
            f"A vocabulary of {num_words} words does not fit tokens of four bytes"
        )
    return Vocabulary(common_words, rare_df, first_rare, FIRST_WORD + num_words)


def _tokenize(texts_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return a scratch table of the same rows, with `text` replaced by its packed token IDs.

    Each block deduplicates its non-common words before looking them up in the rare-word table, so the
    join receives at most one row per word and block, however often the word occurs.
    """
    spark = texts_df.sparkSession
    passthrough_schema = texts_df.drop("text").schema
    passthrough_cols = passthrough_schema.names
    schema = f"{passthrough_schema.toDDL()}, text binary"
    common_words_bc = spark.sparkContext.broadcast(pd.Index(vocabulary.common))

    def encode_common_words(block: pa.RecordBatch) -> dict:
        hashes, offsets = hash_words_ragged(block["text"])
        common_indices = common_words_bc.value.get_indexer(hashes.view(np.int64))
        slots, lookup_words = pd.factorize(hashes.view(np.int64)[common_indices < 0])
        # A negative token is a placeholder that indexes `lookup_words`, stored in the block's first row.
        tokens = FIRST_WORD + common_indices
        tokens[common_indices < 0] = ~slots
        return {name: block[name] for name in passthrough_cols} | {
            "text": _pack_tokens(tokens, offsets),
            "place": np.arange(len(block)),
            "asked": pa.ListArray.from_arrays(
                [0, *[len(lookup_words)] * len(block)], lookup_words
            ),
        }

    def resolve_placeholders(block: pa.Table, matches: pa.Table) -> pa.Table:
        tokens, offsets = _unpack_tokens(block["text"].combine_chunks())
        token_by_slot = np.full(-tokens.min(initial=0), UNKNOWN)
        token_by_slot[matches["slot"].to_numpy()] = matches["token"].to_numpy()
        tokens[tokens < 0] = token_by_slot[~tokens[tokens < 0]]
        return block.select(passthrough_cols).append_column(
            "text", _pack_tokens(tokens, offsets)
        )

    path = f"{create_scratch_dir(spark)}/rows"
    with scratch_scope(spark):
        encoded_df = map_blocks(
            texts_df,
            encode_common_words,
            f"{schema}, place bigint, asked array<bigint>",
        )
        # Materialize so both sides of the cogroup see the same blocks; recomputing could move their boundaries.
        encoded_df = materialize(
            encoded_df.withColumn(
                "block", F.monotonically_increasing_id() - F.col("place")
            )
        )
        lookups_df = encoded_df.select(
            F.col("block").alias("asker"), F.posexplode("asked").alias("slot", "word")
        )
        matches_by_block = (
            lookups_df.join(vocabulary.rare, "word").drop("word").groupBy("asker")
        )
        rows_by_block = encoded_df.select("block", *passthrough_cols, "text").groupBy(
            "block"
        )
        rows_by_block.cogroup(matches_by_block).applyInArrow(
            resolve_placeholders, schema
        ).write.parquet(path, compression="zstd")
    return spark.read.schema(schema).parquet(path)


def _choose_num_buckets(tokenized_df: DataFrame, vocab_size: int) -> int:
    num_tokens = (
        tokenized_df.agg(null_to_zero(F.sum(F.octet_length("text")))).first()[0] // 4
    )
    num_buckets = max(
        get_shuffle_partitions(tokenized_df), num_tokens // TOKENS_PER_BUCKET
    )
    # Keep the two coprime to avoid skew: otherwise bigrams ending in the same word map to only some buckets.
    while math.gcd(num_buckets, vocab_size) > 1:
        num_buckets += 1
    return num_buckets


def _count_bigrams(tokenized_df: DataFrame, vocab_size: int) -> DataFrame:
    num_buckets = _choose_num_buckets(tokenized_df, vocab_size)

    def compute_partial_counts(block: pa.RecordBatch) -> dict:
        bigrams, offsets = _extract_bigrams(block["text"], vocab_size)
        is_trusted = np.repeat(
            block["trusted"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        distinct, background_counts = np.unique(bigrams, return_counts=True)
        target_counts = np.bincount(
            np.searchsorted(distinct, np.sort(bigrams[is_trusted])),
            minlength=len(distinct),
        )
        return pack_records(
            [distinct, target_counts, background_counts], COUNT_DTYPE, num_buckets
        )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        counts = opened(bucket["parcel"].combine_chunks(), COUNT_DTYPE)
        order = np.argsort(counts["bigram"])
        distinct, group_sizes = np.unique(counts["bigram"][order], return_counts=True)
        sums = {
            model: row_sums(counts[model][order], lengths_to_offsets(group_sizes))
            for model in MODEL_NAMES
        }
        return pa.table({"bigram": distinct, **sums})

    by_bucket = map_blocks(
        tokenized_df, compute_partial_counts, PACKED_RECORDS_SCHEMA
    ).groupBy("bucket")
    return materialize(
        by_bucket.applyInArrow(
            merge_counts, "bigram bigint, target bigint, background bigint"
        )
    )


def _stack_columns(table: pa.Table | pa.RecordBatch, names=MODEL_NAMES) -> np.ndarray:
    return np.stack([table[name].to_numpy() for name in names])


def _with_rare_token_stats(
    bigrams_df: DataFrame, token: Column, first_rare: int, stats_df: DataFrame
) -> DataFrame:
    """Add the `stats_df` columns for the given token of each bigram, or zeros if that token is not rare."""
    rare_df = (
        bigrams_df.where(token >= first_rare)
        .withColumn("token", token)
        .join(stats_df, "token")
    )
    common_df = bigrams_df.where(token < first_rare)
    return (
        rare_df.drop("token").unionByName(common_df, allowMissingColumns=True).fillna(0)
    )


def _fit_tokenized(
    tokenized_df: DataFrame, vocabulary: Vocabulary, frequent_share: float
) -> BigramModels:
    vocab_size = vocabulary.tokens
    first_rare = vocabulary.first_rare
    counts_df = _count_bigrams(tokenized_df, vocab_size)
    context = F.expr(f"bigram div {vocab_size}")
    word = F.col("bigram") % vocab_size

    # Every token occurs equally often as a context and as a word, so one aggregate and one loss cover both.
    token_stats_df = counts_df.groupBy(context.alias("token")).agg(
        *(F.sum(model).alias(f"{model}_uses") for model in MODEL_NAMES),
        *(
            F.count_if(F.col(model) > 0).alias(f"{model}_followers")
            for model in MODEL_NAMES
        ),
    )
    token_stats_df = materialize(token_stats_df)
    target_total, background_total = token_stats_df.agg(
        *(null_to_zero(F.sum(name)) for name in UNIGRAM_COUNT_COLUMNS)
    ).first()
    common_stats = token_stats_df.where(F.col("token") < first_rare).toArrow()
    # The last column stays zero. Rare token IDs are clipped to it and get their statistics from a join instead.
    stats = np.zeros((2 * len(MODEL_NAMES), first_rare + 1))
    stats[:, common_stats["token"].to_numpy()] = _stack_columns(
        common_stats, UNIGRAM_COUNT_COLUMNS + SUCCESSOR_COUNT_COLUMNS
    )
    stats_bc = tokenized_df.sparkSession.sparkContext.broadcast(np.split(stats, 2))

    def compute_unigram_probs(unigram_counts: np.ndarray) -> np.ndarray:
        return (unigram_counts + 1) / (
            np.array([[target_total], [background_total]]) + vocab_size
        )

    def compute_backoff_losses(
        unigram_counts: np.ndarray, successor_counts: np.ndarray
    ) -> np.ndarray:
        return _fixed_point_log2(
            np.maximum(unigram_counts, 1) / np.maximum(successor_counts, 1)
        ) + _fixed_point_log2(1 / compute_unigram_probs(unigram_counts))

    def build_word_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        losses = compute_backoff_losses(
            _stack_columns(batch, UNIGRAM_COUNT_COLUMNS),
            _stack_columns(batch, SUCCESSOR_COUNT_COLUMNS),
        )
        columns = [
            vocab_size**2 + batch["token"].to_numpy(),
            *losses,
            batch["background_uses"],
        ]
        return pa.record_batch(columns, ["term", *MODEL_NAMES, "uses"])

    def build_bigram_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        context_ids, word_ids = np.divmod(batch["bigram"].to_numpy(), vocab_size)
        unigram_counts = _stack_columns(batch, UNIGRAM_COUNT_COLUMNS) + stats_bc.value[
            0
        ].take(word_ids, axis=1, mode="clip")
        successor_counts = _stack_columns(
            batch, SUCCESSOR_COUNT_COLUMNS
        ) + stats_bc.value[1].take(context_ids, axis=1, mode="clip")
        backoff_mass = np.maximum(successor_counts, 1) * compute_unigram_probs(
            unigram_counts
        )
        gains = _fixed_point_log2(
            1 + np.maximum(_stack_columns(batch) - 1, 0) / backoff_mass
        )
        return pa.record_batch(
            [batch["bigram"], *-gains, batch["background"]],
            ["term", *MODEL_NAMES, "uses"],
        )

    rare_stats_df = token_stats_df.where(F.col("token") >= first_rare)
    repeated_df = counts_df.where("background > 1")
    repeated_df = _with_rare_token_stats(
        repeated_df,
        context,
        first_rare,
        rare_stats_df.select("token", *SUCCESSOR_COUNT_COLUMNS),
    )
    repeated_df = _with_rare_token_stats(
        repeated_df,
        word,
        first_rare,
        rare_stats_df.select("token", *UNIGRAM_COUNT_COLUMNS),
    )
    schema = "term bigint, target bigint, background bigint, uses bigint"
    word_terms_df = rare_stats_df.mapInArrow(
        lambda batches: map(build_word_terms, batches), schema
    )
    bigram_terms_df = repeated_df.mapInArrow(
        lambda batches: map(build_bigram_terms, batches), schema
    )
    terms_df = materialize(word_terms_df.union(bigram_terms_df))
    is_frequent = F.col("uses") >= frequent_share * background_total
    frequent_table = terms_df.where(is_frequent).toArrow()
    return BigramModels(
        vocabulary=vocabulary,
        common_losses=compute_backoff_losses(*np.split(stats[:, :first_rare], 2)),
        frequent_terms=frequent_table["term"].to_numpy(),
        frequent_losses=_stack_columns(frequent_table),
        rare_losses=terms_df.where(~is_frequent).drop("uses"),
    )


def _score_tokenized(tokenized_df: DataFrame, models: BigramModels) -> DataFrame:
    vocab_size = models.vocabulary.tokens
    first_rare = models.vocabulary.first_rare
    sc = tokenized_df.sparkSession.sparkContext
    num_buckets = _choose_num_buckets(tokenized_df, vocab_size)
    frequent_terms_bc = sc.broadcast(pd.Index(models.frequent_terms))
    # Pad with a zero column, which is read by rare tokens (clipped) and infrequent terms (index -1).
    loss_tables_bc = sc.broadcast(
        [
            np.pad(losses, ((0, 0), (0, 1)))
            for losses in (models.common_losses, models.frequent_losses)
        ]
    )

    def extract_terms(
        bigrams: np.ndarray, bigram_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        word_ids = bigrams % vocab_size
        rare_indices = np.flatnonzero(word_ids >= first_rare)
        return np.insert(
            bigrams, rare_indices, vocab_size**2 + word_ids[rare_indices]
        ), bigram_offsets + np.searchsorted(rare_indices, bigram_offsets)

    def compute_map_side_losses(block: pa.RecordBatch) -> dict:
        bigrams, bigram_offsets = _extract_bigrams(block["text"], vocab_size)
        terms, term_offsets = extract_terms(bigrams, bigram_offsets)
        word_ids = bigrams % vocab_size
        term_indices = frequent_terms_bc.value.get_indexer(terms)
        losses = {
            model: row_sums(word_losses.take(word_ids, mode="clip"), bigram_offsets)
            + row_sums(term_losses[term_indices], term_offsets)
            for model, word_losses, term_losses in zip(
                MODEL_NAMES, *loss_tables_bc.value, strict=True
            )
        }
        return {
            "doc_id": block["doc_id"],
            "n_tokens": np.diff(bigram_offsets),
            **losses,
        }

    def pack_rare_occurrences(block: pa.RecordBatch) -> dict:
        terms, term_offsets = extract_terms(
            *_extract_bigrams(block["text"], vocab_size)
        )
        is_rare = frequent_terms_bc.value.get_indexer(terms) < 0
        row_indices = offsets_to_row_indices(term_offsets)[is_rare]
        doc_ids = block["doc_id"]
        doc_id_fields = (
            array.to_numpy(zero_copy_only=False)[row_indices]
            for array in (doc_ids.fill_null(0), doc_ids.is_null())
        )
        return pack_records(
            [terms[is_rare], *doc_id_fields], OCCURRENCE_DTYPE, num_buckets
        )

    def pack_rare_losses(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            pack_records(
                list(_stack_columns(batch, LOSS_DTYPE.names)), LOSS_DTYPE, num_buckets
            )
        )

    def select_doc_losses(occurrences: np.ndarray, loss_records: np.ndarray) -> dict:
        doc_ids = pa.array(
            occurrences["doc_id"].copy(), mask=occurrences["lacks_id"].copy()
        )
        return {"doc_id": doc_ids} | {
            model: loss_records[model].copy() for model in MODEL_NAMES
        }

    loss_schema = "doc_id bigint, n_tokens bigint, target bigint, background bigint"
    map_side_losses_df = map_blocks(tokenized_df, compute_map_side_losses, loss_schema)
    occurrences_df = map_blocks(
        tokenized_df, pack_rare_occurrences, PACKED_RECORDS_SCHEMA
    )
    rare_losses_df = models.rare_losses.mapInArrow(
        lambda batches: map(pack_rare_losses, batches), PACKED_RECORDS_SCHEMA
    )
    joined_schema = "doc_id bigint, target bigint, background bigint"
    joined_df = join_packed_records(
        occurrences_df,
        OCCURRENCE_DTYPE,
        rare_losses_df,
        LOSS_DTYPE,
        select_doc_losses,
        joined_schema,
    )
    sums = (F.sum(name).alias(name) for name in ("n_tokens", *MODEL_NAMES))
    totals_df = (
        map_side_losses_df.unionByName(joined_df, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*sums)
    )

    def to_bits_per_token(total_loss: Column) -> Column:
        return F.try_divide(total_loss, F.col("n_tokens") * UNITS_PER_BIT)

    return totals_df.select(
        "doc_id",
        "n_tokens",
        *(
            to_bits_per_token(F.col(model)).alias(f"{model}_bits")
            for model in MODEL_NAMES
        ),
        to_bits_per_token(F.col("target") - F.col("background")).alias("score"),
    )


def _trusted_column(is_trusted: Column) -> Column:
    return F.coalesce(is_trusted, F.lit(False)).alias("trusted")


def _doc_id_column() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def fit_models(
    documents: DataFrame,
    is_trusted: Column,
    min_word_share: float = 1e-6,
    frequent_share: float = 1e-6,
) -> BigramModels:
    """Fit the target and background models on the full `text` of each row. ASCII letters are lowercased.

    The vocabulary contains every word that occurs at least twice in the trusted texts. With no trusted
    rows it is empty and the target model is uniform. A word is common if it makes up at least
    `min_word_share` of the trusted texts, and a term is frequent if it makes up at least `frequent_share`
    of the corpus. These thresholds bound how much data is collected and broadcast, and neither affects
    the scores. Null in `is_trusted` is treated as false, and duplicate rows are counted each time.
    """
    texts_df = select_sanitized_text(documents, _trusted_column(is_trusted))
    with _eager_shuffle_cleanup(documents.sparkSession):
        vocabulary = _build_vocabulary(texts_df.where("trusted"), min_word_share)
        return _fit_tokenized(
            _tokenize(texts_df, vocabulary), vocabulary, frequent_share
        )


def score_documents(documents: DataFrame, models: BigramModels) -> DataFrame:
    """Return doc_id, n_tokens, target_bits and background_bits (per token), and their difference as score.

    A lower score means the document is more similar to the target. Tokens are the words plus one closing
    boundary token. A text that is null or has no words gets zero tokens and null metrics. Rows with the
    same doc_id are scored as one document, as are all rows with a null doc_id.
    """
    with _eager_shuffle_cleanup(documents.sparkSession):
        return _score_tokenized(
            _tokenize(
                select_sanitized_text(documents, _doc_id_column()), models.vocabulary
            ),
            models,
        )


def fit_and_score(
    documents: DataFrame,
    is_trusted: Column,
    min_word_share: float = 1e-6,
    frequent_share: float = 1e-6,
) -> DataFrame:
    """Run the equivalent of `fit_models` and `score_documents` on the same documents, tokenizing only once.

    Extra columns are ignored unless `is_trusted` references them, and empty input returns no rows.
    """
    texts_df = select_sanitized_text(
        documents, _doc_id_column(), _trusted_column(is_trusted)
    )
    with _eager_shuffle_cleanup(documents.sparkSession):
        vocabulary = _build_vocabulary(texts_df.where("trusted"), min_word_share)
        tokenized_df = _tokenize(texts_df, vocabulary)
        return _score_tokenized(
            tokenized_df, _fit_tokenized(tokenized_df, vocabulary, frequent_share)
        )
