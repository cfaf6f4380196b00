"""Queries that run each corpus operator over the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.literals import null_to_zero
from staylens.llm import (
    chat,
    cross_entropy,
    hard_negatives,
    language,
    minhash,
    mixing,
    periodic_runs,
    personal_data,
    pieces,
    quality,
    range_join,
    sharding,
    toxicity,
)
from staylens.llm.tables import join_on_id, read_corpus, with_trusted_flag


def _is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split, whose labels are excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _read_documents_with_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_trusted_flag(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that decoding restores its text."""
    return pieces.encode(
        read_corpus(spark, data_dir), pieces.load_transducer(spark, model_path)
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by the cross-entropy difference between trusted-document and full-corpus models."""
    return cross_entropy.fit_and_score(
        _read_documents_with_trust(spark, data_dir), F.col("trusted")
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to shards of near-equal byte size, co-locating identical texts.

    The `law` column names this guarantee. `grown_shard` is null because packing depends on all documents.
    """
    return sharding.assign_shards(read_corpus(spark, data_dir), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
        "part",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as a training example with a loss mask, and validate its turn order."""
    return chat.format_chats(read_corpus(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights and report the number of words sampled from each document."""
    sizes = mixing.compute_document_sizes(read_corpus(spark, data_dir))
    targets, schedule = mixing.plan_mix(sizes)
    sampled_totals = schedule.groupBy("doc_id").agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    mixed = mixing.with_targets(sizes, targets).join(sampled_totals, "doc_id", "left")
    sampled_words = null_to_zero("taken").alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "first_position",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document's quality using heuristic rules and its similarity to the trusted documents."""
    log_ratios = quality.fit_log_ratios(
        _read_documents_with_trust(spark, data_dir), F.col("trusted")
    )
    return quality.evaluate_quality(read_corpus(spark, data_dir), log_ratios)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 25% of the documents from training."""
    documents = read_corpus(spark, data_dir)
    held_out = _is_held_out()
    prediction = language.predict_language(
        documents, language.fit_automata(documents.filter(~held_out))
    )
    predictions_df = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions_df.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def text_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = minhash.JACCARD_THRESHOLD
) -> DataFrame:
    """Cluster near-duplicate documents by five-word shingle similarity, and mark the first of each as kept."""
    return minhash.find_near_duplicates(read_corpus(spark, data_dir), threshold)


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity, and mark the first of each cluster as kept."""
    return range_join.find_cosine_duplicates(
        read_corpus(spark, data_dir, "embeddings"), threshold
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in every document, with counts and a SHA-256 digest of the high-confidence types."""
    high_confidence_kinds = [
        recognizer.kind for recognizer in personal_data.HIGH_CONFIDENCE_RECOGNIZERS
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    spans_df = read_corpus(spark, data_dir).select(
        "doc_id", personal_data.find_pii_spans("text").alias("spans")
    )
    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans("spans").alias("spans"),
        F.array_max("spans.score").alias("top_score"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = toxicity.TOXICITY_THRESHOLD
) -> DataFrame:
    """Score every document for toxicity, holding out the labels of 25% of the documents from training."""
    documents = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    train_labels = labels.filter(~_is_held_out() & F.col("toxic").isin(0, 1))
    doc_labels = train_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    scored = toxicity.fit_toxicity(join_on_id(documents, doc_labels)).score(
        documents, threshold
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_runs(
    spark: SparkSession,
    data_dir: str,
    min_words: int = periodic_runs.MIN_WORDS,
    min_repeats: int = periodic_runs.MIN_REPEATS,
) -> DataFrame:
    """Find periodic runs of repeated words in every document, and collapse each run to one period."""
    return periodic_runs.find_runs(read_corpus(spark, data_dir), min_words, min_repeats)


def hard_negative_triples(
    spark: SparkSession, data_dir: str, anchor_every: int = 50
) -> DataFrame:
    """Mine (anchor, positive, negative) triples from all embeddings. Anchors are ids divisible by `anchor_every`."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return hard_negatives.mine_hard_negatives(
        embeddings, F.col("vec_id") % anchor_every == 0
    )
