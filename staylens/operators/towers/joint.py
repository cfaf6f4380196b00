"""Request and item encoders, trained jointly so that matching pairs have high cosine similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.vectors import TOWER_DIMENSIONS
from staylens.operators.catalog.features import FEATURE_COLUMNS, feature_vector
from staylens.operators.towers.moments import Scaler, compute_feature_moments
from staylens.operators.towers.requests import (
    REQUEST_RANGES,
    compressed,
    request_vector,
    scaled_requests,
)
from staylens.plans.arrays import as_matrix, normalize_rows
from staylens.plans.descent import (
    EPOCHS,
    Layers,
    backward,
    train_network,
    forward,
    sigmoid,
    init_layers,
)
from staylens.plans.scratch import materialize
from staylens.plans.sizing import repartition_if_small
from staylens.plans.splits import fold, held_out, quarter
from staylens.sources import files
from staylens.sources.registry import ModelRegistry
from staylens.vocabulary import SEED

MODEL_NAME = "joint-towers"
HIDDEN_UNITS = 64
# Scales a pair's cosine similarity into the logit of a match.
LOGIT_SCALE = 8.0


@dataclass(frozen=True)
class RequestEncoder:
    """Maps request vectors to unit vectors in the shared embedding space."""

    layers: Layers

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return normalize_rows(forward(self.layers, scaled_requests(vectors))[-1])

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_json(spark, f"{folder}/request_encoder.json", self.layers)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RequestEncoder":
        saved = files.read_json(spark, f"{folder}/request_encoder.json")
        return cls([np.array(layer) for layer in saved])


@dataclass(frozen=True)
class ItemEncoder:
    """Maps the 26 item features to unit vectors in the shared embedding space."""

    layers: Layers
    scaler: Scaler

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return compressed(self.scaler.apply(features))

    def encode(self, features: np.ndarray) -> np.ndarray:
        return normalize_rows(forward(self.layers, self.scaled(features))[-1])

    def save(self, spark: SparkSession, folder: str) -> None:
        saved = {"layers": self.layers, **vars(self.scaler)}
        files.write_json(spark, f"{folder}/item_encoder.json", saved)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ItemEncoder":
        saved = files.read_json(spark, f"{folder}/item_encoder.json")
        return cls(
            [np.array(layer) for layer in saved["layers"]], Scaler.from_saved(saved)
        )


def _split_tower_layers(layers: Layers) -> tuple[Layers, Layers]:
    return layers[: len(layers) // 2], layers[len(layers) // 2 :]


def pair_gradients(
    layers: Layers, requests: np.ndarray, items: np.ndarray, labels: np.ndarray
) -> Layers:
    """Compute both encoders' gradients for the logistic loss on the pairs' cosine similarities."""
    towers = _split_tower_layers(layers)
    outputs = [forward(towers[0], requests), forward(towers[1], items)]
    embeddings = [normalize_rows(output[-1]) for output in outputs]
    cosines = (embeddings[0] * embeddings[1]).sum(axis=1, keepdims=True)
    cosine_grad = (
        LOGIT_SCALE * (sigmoid(LOGIT_SCALE * cosines) - labels[:, None]) / len(labels)
    )
    gradients = []
    for tower, output, embedding, other_embedding in zip(
        towers, outputs, embeddings, embeddings[::-1], strict=True
    ):
        norms = np.linalg.norm(output[-1], axis=1, keepdims=True) + 1e-12
        gradients += backward(
            tower, output, cosine_grad * (other_embedding - cosines * embedding) / norms
        )
    return gradients


def _fit(train_df: DataFrame, seed: int) -> tuple[RequestEncoder, ItemEncoder]:
    request_layers = init_layers(
        [len(REQUEST_RANGES), HIDDEN_UNITS, TOWER_DIMENSIONS], seed
    )
    item_layers = init_layers(
        [len(FEATURE_COLUMNS), HIDDEN_UNITS, TOWER_DIMENSIONS], seed + 1
    )
    initial_encoder = ItemEncoder(
        item_layers, Scaler.of(compute_feature_moments(train_df, "i__"))
    )

    def prepare_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        requests = as_matrix(batch["request"])
        items = as_matrix(batch["item"])
        return [
            scaled_requests(requests),
            initial_encoder.scaled(items),
            batch["label"].to_numpy(),
        ]

    keys = ["request_id", "label", "draw"]
    examples = train_df.select(*keys, "request", "item")
    layers = train_network(
        examples,
        keys,
        request_layers + item_layers,
        prepare_batch,
        pair_gradients,
        seed,
    )
    request_layers, item_layers = _split_tower_layers(layers)
    return RequestEncoder(request_layers), ItemEncoder(
        item_layers, initial_encoder.scaler
    )


def pairwise_accuracy(scored: DataFrame) -> float | None:
    """Return the fraction of same-request (positive, negative) pairs in which the positive scores higher.

    A request has at most six rows, so the collected lists stay small.
    """
    scores = scored.groupBy("request_id").agg(
        F.collect_list(F.when(F.col("label") == 1, F.col("score"))).alias("positives"),
        F.collect_list(F.when(F.col("label") == 0, F.col("score"))).alias("negatives"),
    )
    comparisons = scores.select(F.explode("positives").alias("positive"), "negatives")
    num_correct = F.size(
        F.filter("negatives", lambda negative: negative < F.col("positive"))
    )
    return comparisons.agg(
        F.try_divide(F.sum(num_correct), F.sum(F.size("negatives")))
    ).first()[0]


def train_joint_towers(
    pairs: DataFrame, registry: ModelRegistry, seed: int = SEED
) -> DataFrame:
    """Train on 75% of the requests in the stored pairs, register both encoders, and score every pair."""
    validation = held_out(
        pairs.filter("label = 1 AND draw = 1"), ["request_id"], quarter, seed=seed
    )
    examples = repartition_if_small(pairs, "request_id").select(
        "*",
        fold(validation, "validation"),
        request_vector("q__", 0.0).alias("request"),
        feature_vector("i__").alias("item"),
    )
    request_encoder, item_encoder = _fit(examples.filter("fold = 'train'"), seed)

    @F.arrow_udf("double")
    def score(requests: pa.Array, items: pa.Array) -> pa.Array:
        products = request_encoder.encode(as_matrix(requests)) * item_encoder.encode(
            as_matrix(items)
        )
        return pa.array(products.sum(axis=1).clip(-1, 1))

    def save_encoders(spark: SparkSession, folder: str) -> None:
        request_encoder.save(spark, folder)
        item_encoder.save(spark, folder)

    scored = examples.withColumn("score", score("request", "item"))
    scored = materialize(
        scored.select("request_id", "label", "draw", "line_no", "fold", "score")
    )
    params = dict(
        hidden_units=HIDDEN_UNITS, passes=EPOCHS, validation_size=0.25, seed=seed
    )
    metrics = {
        "validation_pairwise_accuracy": pairwise_accuracy(
            scored.filter("fold = 'validation'")
        )
    }
    registry.register(MODEL_NAME, save_encoders, params, metrics)
    return scored
