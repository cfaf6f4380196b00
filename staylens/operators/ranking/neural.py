"""A neural reranker that scores query and hotel text jointly.

The first stage merges external ranker runs with reciprocal rank fusion. For each top candidate, the
network predicts the relevance grade from the hashed query words, the hashed hotel words, their
intersection, the ranking features and the first-stage score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.literals import null_to_empty_array
from staylens.functions.text import find_all
from staylens.operators.evaluation.offline import (
    LIST,
    PAIR,
    TOP_GRADE,
    best_grades,
    listed_hotels,
    mean_ndcg,
)
from staylens.operators.ranking.features import (
    SIGNALS,
    hotel_side,
    search_side,
    with_signals,
)
from staylens.plans.arrays import as_matrix
from staylens.plans.descent import (
    EPOCHS,
    Layers,
    backward,
    train_network,
    forward,
    sigmoid,
    init_layers,
)
from staylens.plans.ordering import with_running_aggregates, top_per_group
from staylens.plans.scratch import materialize
from staylens.plans.sizing import repartition_if_small
from staylens.plans.splits import fifth, fold, held_out
from staylens.sources import files
from staylens.sources.registry import ModelRegistry
from staylens.vocabulary import SEED

MODEL_NAME = "neural-reranker"
RERANK_DEPTH = 50
# In reciprocal rank fusion, each list adds FUSION_OFFSET / (FUSION_OFFSET + rank) to a hotel's score.
FUSION_OFFSET = 10

# Hash buckets for each of the three word sets: query words, hotel words and their intersection.
WORD_BUCKETS = 128
WORD_SETS = 3
WORD_WEIGHT = 0.05
HIDDEN_UNITS = (32, 16)
WEIGHT_DECAY = 0.5


def fuse_first_stage_runs(runs: DataFrame, k: int = RERANK_DEPTH) -> DataFrame:
    """Fuse the untruncated runs and return the top `k` per search as (search_id, hotel_id, fused, first_place)."""
    run_entries = listed_hotels(runs).withColumns(
        {"list": F.struct(*LIST), "place": F.lit(1).cast("long")}
    )
    ranked = with_running_aggregates(
        run_entries, "list", [F.desc_nulls_last("score"), "hotel_id"], {"place": F.sum}
    )
    rrf_score = F.sum(FUSION_OFFSET / (FUSION_OFFSET + F.col("place")))
    fused = ranked.groupBy(*PAIR).agg(F.round(rrf_score, 9).alias("fused"))
    return top_per_group(
        fused, ["search_id"], [F.desc("fused"), "hotel_id"], k, "first_place"
    )


def _word_hashes(text: Column) -> Column:
    words = F.array_distinct(find_all(F.lower(text), r"\p{L}{3,}"))
    return F.transform(words, lambda word: F.hash(word))


def with_model_inputs(
    candidates: DataFrame, search_log: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add the model inputs, word `buckets` and numeric `signals`, to the output of `fuse_first_stage_runs`."""
    hotel_text = F.concat_ws(
        " ", "hotel_name", "hotel_rating", "hotel_facilities", "description"
    )
    searches = search_side(
        search_log, candidates, _word_hashes(F.col("normalized")).alias("asked")
    )
    hotels = hotel_side(catalog, _word_hashes(hotel_text).alias("told"))
    features = with_signals(candidates, searches, hotels, "asked", "told")

    def to_bucket_indices(set_index: int, hashes: Column) -> Column:
        offset = set_index * WORD_BUCKETS
        return F.transform(
            hashes, lambda word_hash: offset + F.pmod(word_hash, F.lit(WORD_BUCKETS))
        )

    query_hashes = null_to_empty_array("asked")
    hotel_hashes = null_to_empty_array("told")
    buckets = F.concat(
        *map(
            to_bucket_indices,
            range(WORD_SETS),
            (query_hashes, hotel_hashes, F.array_intersect(hotel_hashes, query_hashes)),
        )
    )
    signals = F.array_append("signals", F.col("fused"))
    return features.select(
        *candidates.columns, buckets.alias("buckets"), signals.alias("signals")
    )


def _input_matrix(buckets: pa.Array, signals: pa.Array) -> np.ndarray:
    word_features = np.zeros((len(buckets), WORD_SETS * WORD_BUCKETS))
    word_features[
        buckets.value_parent_indices().to_numpy(), buckets.flatten().to_numpy()
    ] = WORD_WEIGHT
    return np.hstack([word_features, as_matrix(signals)])


def grade_gradients(layers: Layers, inputs: np.ndarray, grades: np.ndarray) -> Layers:
    """Compute the gradients of the logistic loss, using `grades / TOP_GRADE` as the target."""
    activations = forward(layers, inputs)
    errors = sigmoid(activations[-1]) - grades[:, None] / TOP_GRADE
    return backward(layers, activations, errors / len(grades))


@dataclass(frozen=True)
class Reranker:
    """A trained feed-forward network that reranks first-stage candidates."""

    layers: Layers

    @classmethod
    def fit(cls, examples: DataFrame, seed: int = SEED) -> "Reranker":
        """Train the network to predict `grade` from the output of `with_model_inputs`."""

        def unpack_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
            return [
                _input_matrix(batch["buckets"], batch["signals"]),
                batch["grade"].to_numpy(),
            ]

        layers = init_layers(
            [WORD_SETS * WORD_BUCKETS + len(SIGNALS) + 1, *HIDDEN_UNITS, 1], seed
        )
        return cls(
            train_network(
                examples,
                PAIR,
                layers,
                unpack_batch,
                grade_gradients,
                seed,
                WEIGHT_DECAY,
            )
        )

    def rerank(self, candidates: DataFrame, k: int = RERANK_DEPTH) -> DataFrame:
        """Score `with_model_inputs` rows by expected grade and return the top `k` per search, ranked by `place`."""
        layers = self.layers

        @F.arrow_udf("double")
        def expected_grade(buckets: pa.Array, signals: pa.Array) -> pa.Array:
            logits = forward(layers, _input_matrix(buckets, signals))[-1]
            return pa.array(TOP_GRADE * sigmoid(logits[:, 0]))

        input_cols = ("buckets", "signals")
        scored = candidates.withColumn("score", expected_grade(*input_cols)).drop(
            *input_cols
        )
        return top_per_group(scored, ["search_id"], [F.desc("score"), "first_place"], k)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        files.write_json(spark, f"{model_dir}/layers.json", self.layers)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Reranker":
        return cls(
            [
                np.array(layer)
                for layer in files.read_json(spark, f"{model_dir}/layers.json")
            ]
        )


def train_reranker(
    runs: DataFrame,
    judgments: DataFrame,
    search_log: DataFrame,
    catalog: DataFrame,
    registry: ModelRegistry,
    seed: int = SEED,
) -> DataFrame:
    """Train on 80% of the searches, register the model, and rerank every search's candidates."""
    grades = best_grades(judgments)
    candidates = materialize(
        repartition_if_small(fuse_first_stage_runs(runs).join(grades, PAIR, "left"))
    )
    is_test = held_out(
        candidates.filter("first_place = 1"), ["search_id"], fifth, seed=seed
    )
    examples = materialize(with_model_inputs(candidates, search_log, catalog))
    model = Reranker.fit(examples.filter(~is_test & F.col("grade").isNotNull()), seed)
    reranked = model.rerank(examples).select(
        "search_id",
        "place",
        "hotel_id",
        "first_place",
        "score",
        "grade",
        fold(is_test, "test"),
    )
    reranked = materialize(reranked)
    ranking_scores = dict(
        test_ndcg=-F.col("place"), test_ndcg_first_stage=-F.col("first_place")
    )
    params = dict(
        candidates=RERANK_DEPTH, passes=EPOCHS, weight_decay=WEIGHT_DECAY, seed=seed
    )
    registry.register(
        MODEL_NAME,
        model.save,
        params,
        mean_ndcg(reranked.filter(is_test), grades, **ranking_scores),
    )
    return reranked
