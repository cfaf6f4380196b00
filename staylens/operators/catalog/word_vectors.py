"""Word embeddings trained on listing descriptions, and description embeddings derived from them.

Words that occur in similar contexts have similar meanings. Co-occurrence counts are weighted by positive
pointwise mutual information (PPMI), the matrix that skip-gram training factorises (Levy and Goldberg, 2014).
Its columns are feature-hashed to a fixed width, and its rows are projected onto the top singular vectors,
computed from one aggregated Gram matrix. Nothing that grows with the vocabulary is collected or broadcast,
and training is deterministic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from staylens.functions.chance import random_int_below
from staylens.functions.listings import clean_description
from staylens.functions.literals import null_to_empty_array
from staylens.functions.text import find_all
from staylens.operators.vectors.neighbours import nearest
from staylens.plans.arrays import (
    as_lists,
    as_matrix,
    row_blocks,
    summarize_tasks,
    normalize_rows,
)
from staylens.plans.joins import lookup_join
from staylens.plans.ordering import explode_ranked
from staylens.plans.scratch import materialize
from staylens.plans.sizing import repartition_if_small, choose_partition_count
from staylens.sources.registry import ModelRegistry
from staylens.vocabulary import SEED

MODEL_NAME = "word-vectors"
DIMENSIONS = 384
MIN_OCCURRENCES = 5
# Context window size in tokens on each side. A narrow window would capture syntax rather than topics.
WINDOW = 20
# Number of tokens a task processes per chunk when counting co-occurrences.
WORDS_PER_COUNT = 200_000
CONTEXT_HASH_BUCKETS = 1024
# Exponent applied to context frequencies to reduce PMI's bias towards rare contexts.
CONTEXT_SMOOTHING = 0.75
# Smooth inverse frequency (SIF): a word with this relative frequency gets weight 0.5 (Arora et al., 2017).
SIF_SMOOTHING = 1e-3
TEXTS_PER_BLOCK = 3_000

WORD_SCHEMA = "word string, occurrences bigint, embedding array<float>"
TEXT_SCHEMA = "text_id bigint, embedding array<float>"


def tokenize_words(text: Column | str) -> Column:
    """Split the cleaned, lower-cased text into alphabetic tokens; null yields an empty array."""
    return null_to_empty_array(
        find_all(F.lower(clean_description(text)), r"\p{L}+")
    ).alias("words")


def count_cooccurrences(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return (word, context, together): the number of co-occurrences within `window` tokens."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch["words"].flatten().dictionary_encode()
            text_idx = batch["words"].value_parent_indices()
            words, codes, text_idx = (
                encoded.dictionary,
                encoded.indices.to_numpy().astype(np.int64),
                text_idx.to_numpy(),
            )
            for start in range(0, len(codes), WORDS_PER_COUNT):
                positions = np.arange(start, min(start + WORDS_PER_COUNT, len(codes)))
                remaining = (
                    np.searchsorted(text_idx, text_idx[positions], "right") - positions
                )
                pair_keys = []
                for distance in range(1, window + 1):
                    left, right = (
                        codes[positions[remaining > distance] + offset]
                        for offset in (0, distance)
                    )
                    pair_keys.append(
                        np.minimum(left, right) * len(words) + np.maximum(left, right)
                    )
                pair_keys, pair_counts = np.unique(
                    np.concatenate(pair_keys), return_counts=True
                )
                word, context = map(words.take, np.divmod(pair_keys, len(words)))
                yield pa.record_batch(
                    {"word": word, "context": context, "together": pair_counts}
                )

    partial_counts = texts.select("words").mapInArrow(
        count_pairs, "word string, context string, together bigint"
    )
    low = F.least("word", "context").alias("low")
    high = F.greatest("word", "context").alias("high")
    counts = partial_counts.groupBy(low, high).agg(F.sum("together").alias("together"))
    is_self_pair = F.col("low") == F.col("high")
    return counts.withColumn(
        "word", F.explode(F.array_distinct(F.array("low", "high")))
    ).select(
        "word",
        F.when(F.col("word") == F.col("low"), F.col("high"))
        .otherwise(F.col("low"))
        .alias("context"),
        (F.col("together") * (1 + is_self_pair.cast("int"))).alias("together"),
    )


def _build_context_vectors(
    cooccurrences: DataFrame, vocabulary: DataFrame, seed: int
) -> DataFrame:
    """Add `entries` to the vocabulary: sparse (slot, value) context weights, using signed feature hashing."""
    marginals = cooccurrences.groupBy("word").agg(F.sum("together").alias("company"))
    marginals = materialize(marginals.join(vocabulary, "word", "left_semi"))
    smoothed = F.col("company") ** CONTEXT_SMOOTHING
    context_probs = marginals.select(
        F.col("word").alias("context"),
        (smoothed / marginals.agg(F.sum(smoothed)).first()[0]).alias("usual"),
    )
    pmi = F.log(F.col("together") / F.col("company") / F.col("usual"))
    # Scale by the log count, since even a high PMI is unreliable for a pair seen only once or twice.
    weight = F.greatest(pmi, F.lit(0)) * F.log1p("together")
    sign = 2 * random_int_below(2, "sign", seed, "context") - 1
    entries = (
        lookup_join(
            lookup_join(cooccurrences, marginals, "word"), context_probs, "context"
        )
        .groupBy(
            "word",
            random_int_below(CONTEXT_HASH_BUCKETS, "slot", seed, "context").alias(
                "slot"
            ),
        )
        .agg(F.round(F.sum(sign * weight), 6).alias("value"))
        .groupBy("word")
        .agg(F.collect_list(F.struct("slot", "value")).alias("entries"))
    )
    return materialize(
        vocabulary.join(entries, "word", "left").withColumn(
            "entries", null_to_empty_array("entries")
        )
    )


def _iter_dense_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield blocks of `_build_context_vectors` rows, each with its entries as a dense, row-normalised matrix."""
    for batch in batches:
        for row_slice in row_blocks(len(batch), CONTEXT_HASH_BUCKETS):
            block = batch[row_slice]
            buckets, values = (
                field.to_numpy() for field in block["entries"].flatten().flatten()
            )
            matrix = np.zeros((len(block), CONTEXT_HASH_BUCKETS))
            matrix[block["entries"].value_parent_indices().to_numpy(), buckets] = values
            yield block, normalize_rows(matrix)


def _embed_block(texts: pa.Table, words: pa.Table) -> pa.Table:
    sums = np.zeros((len(texts), DIMENSIONS))
    if len(words):
        weighted_vectors = (
            as_matrix(words["embedding"]) * words["weight"].to_numpy()[:, None]
        )
        tokens = texts["words"].combine_chunks()
        word_idx = (
            pc.index_in(tokens.flatten(), words["word"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        for text_sum, indices in zip(
            sums,
            np.split(word_idx, tokens.value_lengths().to_numpy().cumsum()),
            strict=False,
        ):
            vocab_idx, term_counts = np.unique(
                indices[indices >= 0], return_counts=True
            )
            text_sum += term_counts @ weighted_vectors[vocab_idx]
    return pa.table(
        {
            "text_id": texts["text_id"],
            "embedding": as_lists(normalize_rows(sums).astype(np.float32)),
        }
    )


@dataclass(frozen=True)
class WordVectors:
    """A materialised `WORD_SCHEMA` table. Vectors have unit length, or are zero for words with no context."""

    words: DataFrame

    @classmethod
    def fit(
        cls, texts: DataFrame, min_occurrences: int = MIN_OCCURRENCES, seed: int = SEED
    ) -> "WordVectors":
        """Fit embeddings on texts tokenised by `tokenize_words`. The input is scanned several times."""
        word_counts = (
            texts.select(F.explode("words").alias("word")).groupBy("word").count()
        )
        vocabulary = materialize(
            word_counts.filter(F.col("count") >= min_occurrences).toDF(
                "word", "occurrences"
            )
        )
        context_vectors = _build_context_vectors(
            materialize(count_cooccurrences(texts)), vocabulary, seed
        )
        summary = summarize_tasks(
            context_vectors,
            lambda batches: ([m.T @ m] for _, m in _iter_dense_blocks(batches)),
        )
        (gram,) = summary or [np.eye(CONTEXT_HASH_BUCKETS)]
        components = np.linalg.eigh(gram)[1][:, ::-1][:, :DIMENSIONS]
        largest_loadings = components[
            np.abs(components).argmax(axis=0), np.arange(DIMENSIONS)
        ]
        components = components * np.sign(largest_loadings)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, matrix in _iter_dense_blocks(batches):
                vectors = normalize_rows((matrix @ components).round(9)).astype(
                    np.float32
                )
                yield block.drop_columns("entries").append_column(
                    "embedding", as_lists(vectors)
                )

        return cls(materialize(context_vectors.mapInArrow(project, WORD_SCHEMA)))

    def embed(self, texts: DataFrame, key: str) -> DataFrame:
        """Return (key, embedding), where each embedding is the normalised SIF-weighted sum of word vectors.

        `texts` should be materialised `tokenize_words` output. A text with no in-vocabulary word gets a zero
        vector. Texts are hashed into blocks, and each word vector is joined once per block.
        """
        num_blocks = texts.count() // TEXTS_PER_BLOCK + 1
        block_texts = texts.select(
            F.col(key).alias("text_id"),
            "words",
            random_int_below(num_blocks, "block", SEED, key).alias("block"),
        )
        frequency = (
            F.col("occurrences") / self.words.agg(F.sum("occurrences")).first()[0]
        )
        weight = SIF_SMOOTHING / (SIF_SMOOTHING + frequency)
        # Each word appears at most once per block, so this join has no hot keys.
        block_words = block_texts.select(
            "block", F.explode(F.array_distinct("words")).alias("word")
        ).distinct()
        block_vectors = block_words.join(self.words, "word").select(
            "block", "word", "embedding", weight.alias("weight")
        )
        num_partitions = max(choose_partition_count(texts), num_blocks // 20)

        def group_by_block(df: DataFrame) -> GroupedData:
            # toDF assigns new expression IDs, avoiding ambiguous columns as both cogroup sides share lineage.
            return (
                df.toDF(*df.columns)
                .repartition(num_partitions, "block")
                .groupBy("block")
            )

        embeddings = (
            group_by_block(block_texts)
            .cogroup(group_by_block(block_vectors))
            .applyInArrow(_embed_block, TEXT_SCHEMA)
        )
        return embeddings.toDF(key, "embedding")


def train_word_vectors(
    catalog: DataFrame, registry: ModelRegistry, seed: int = SEED
) -> WordVectors:
    """Train word vectors on all descriptions and register them along with an embedding for every listing."""
    texts = materialize(
        repartition_if_small(catalog, "line_no").select(
            "line_no", tokenize_words("description")
        )
    )
    model = WordVectors.fit(texts, seed=seed)

    def save(_: SparkSession, model_dir: str) -> None:
        model.words.write.parquet(f"{model_dir}/words")
        model.embed(texts, "line_no").write.parquet(f"{model_dir}/descriptions")

    params = dict(
        dimensions=DIMENSIONS, window=WINDOW, min_occurrences=MIN_OCCURRENCES, seed=seed
    )
    registry.register(MODEL_NAME, save, params, {"words": model.words.count()})
    return load_word_vectors(registry)


def load_word_vectors(registry: ModelRegistry) -> WordVectors:
    """Load the latest registered word vectors."""
    return WordVectors(
        registry.spark.read.schema(WORD_SCHEMA).parquet(
            f"{registry.folder(MODEL_NAME)}/words"
        )
    )


def load_description_vectors(registry: ModelRegistry) -> DataFrame:
    """Load the (line_no, embedding) table built from the latest registered word vectors."""
    return registry.spark.read.parquet(f"{registry.folder(MODEL_NAME)}/descriptions")


def find_similar_descriptions(
    texts: DataFrame, registry: ModelRegistry, k: int
) -> DataFrame:
    """Return (text_id, place, line_no, cosine) for the exact `k` nearest descriptions to each (text_id, text).

    Texts and descriptions with no in-vocabulary word are excluded.
    """
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    text_embeddings = load_word_vectors(registry).embed(
        materialize(texts.select("text_id", tokenize_words("text"))), "text_id"
    )
    queries = (
        text_embeddings.filter(is_nonzero)
        .toDF("query_id", "vector")
        .withColumn("k", F.lit(k))
    )
    items = (
        load_description_vectors(registry).filter(is_nonzero).toDF("item_id", "vector")
    )
    hits = explode_ranked(nearest(materialize(queries), items), "hits")
    return hits.selectExpr(
        "query_id AS text_id", "place", "item_id AS line_no", "score AS cosine"
    )
