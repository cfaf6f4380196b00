"""Pipeline that turns raw documents into a token stream for training.

Each stage's output is checkpointed as Parquet in the shared checkpoint directory and read back by the
next, so losing an executor recomputes at most part of one stage. Every stage processes full texts of any
length, drops input columns not in `COLUMNS`, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import language, minhash, mixing, personal_data, pieces
from staylens.llm.tables import read_corpus
from staylens.plans.scratch import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set `lang` to the language predicted by a model trained on the labelled documents.

    Documents with no letters or no clear prediction are dropped. If none is labelled, all are dropped.
    """
    return language.filter_identified_language(
        docs.select(COLUMNS), language.fit_automata(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster, with one row per distinct text for that ID.

    Near-duplicates have a similarity of at least `minhash.JACCARD_THRESHOLD`. Rows with no words or a
    null doc_id are never treated as duplicates.
    """
    return minhash.drop_near_duplicates(docs.select(COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars`, preserving all rows and null texts."""
    redacted_df = docs.select(COLUMNS).withColumn(
        "text", personal_data.redact_pii("text")
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order documents for training, sampling each at most twice to match the source weights.

    A null source is treated as its own source. Documents with no words or a null doc_id are dropped.
    """
    _, schedule = mixing.plan_mix(mixing.compute_document_sizes(docs))
    return mixing.apply_mix_schedule(docs.select(COLUMNS), schedule)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token IDs and verify the round trip. Null text yields no tokens."""
    return pieces.encode(
        docs, pieces.load_transducer(spark), keep=("doc_id", "lang", "source")
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the corpus in `sf_dir`."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
