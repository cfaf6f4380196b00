"""Item tower: standardise the 26 hotel features and project them onto 24 principal components (PCA)."""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.vectors import TOWER_DIMENSIONS, norm
from staylens.operators.catalog.features import FEATURE_COLUMNS, feature_vector
from staylens.operators.towers.moments import Scaler, compute_feature_moments
from staylens.operators.vectors.table import compute_city_similarity
from staylens.plans.arrays import as_lists, map_vectors
from staylens.plans.ordering import with_row_number_by_key
from staylens.sources import files
from staylens.sources.registry import ModelRegistry
from staylens.sources.tables import write_table

logger = logging.getLogger(__name__)

MODEL_NAME = "item-tower"

# Squared singular values below this fraction of the largest are rounding noise and are treated as zero.
RANK_TOLERANCE = 1e-13


@dataclass(frozen=True)
class ItemTower:
    """PCA model: the scaler, plus each component's loadings, singular value and explained variance ratio."""

    scaler: Scaler
    loadings: np.ndarray
    singular_values: np.ndarray
    explained: np.ndarray

    @classmethod
    def fit(
        cls, features: DataFrame, n_components: int = TOWER_DIMENSIONS
    ) -> "ItemTower":
        """Compute the 26 x 26 scatter matrix in a single pass and use its eigenvectors as the loadings."""
        moments = compute_feature_moments(features)
        scaler = Scaler.of(moments)
        if moments is None:
            return cls(
                scaler, np.empty((0, len(FEATURE_COLUMNS))), np.empty(0), np.empty(0)
            )
        eigvals, eigvecs = np.linalg.eigh(moments.correlations * moments.rows)
        eigvals = np.where(eigvals > RANK_TOLERANCE * eigvals.max(), eigvals, 0)[::-1]
        top_eigvals = eigvals[:n_components]
        loadings = eigvecs.T[::-1][:n_components]
        largest = np.take_along_axis(
            loadings, np.abs(loadings).argmax(1, keepdims=True), axis=1
        )
        return cls(
            scaler,
            loadings * np.sign(largest),
            np.sqrt(top_eigvals),
            top_eigvals / (eigvals.sum() or 1),
        )

    @property
    def explained_variance(self) -> float:
        """Total explained variance ratio across all components."""
        return min(float(self.explained.sum()), 1.0)

    def components(self, spark: SparkSession) -> DataFrame:
        """Return one row per component, in descending order of explained variance."""
        columns = {
            "component": np.arange(1, len(self.loadings) + 1, dtype=np.int32),
            "singular_value": self.singular_values,
            "explained_ratio": self.explained,
            "cumulative_ratio": self.explained.cumsum().clip(max=1),
            "loadings": as_lists(self.loadings),
        }
        return spark.createDataFrame(pa.table(columns))

    def embed(self, values: np.ndarray) -> np.ndarray:
        """Compute an embedding for each row of 26 feature values."""
        return self.scaler.apply(values) @ self.loadings.T

    def with_embedding(self, features: DataFrame) -> DataFrame:
        """Add `embedding` and its `norm` to a batch or streaming DataFrame with the 26 feature columns."""
        embedded = features.withColumn(
            "embedding", map_vectors(self.embed, feature_vector())
        )
        return embedded.withColumn("norm", norm(F.col("embedding")))

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_json(
            spark, f"{folder}/tower.json", vars(self) | {"scaler": vars(self.scaler)}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ItemTower":
        saved = files.read_json(spark, f"{folder}/tower.json")
        return cls(
            Scaler.from_saved(saved["scaler"]),
            np.reshape(saved["loadings"], (-1, len(FEATURE_COLUMNS))),
            np.array(saved["singular_values"]),
            np.array(saved["explained"]),
        )


def train_item_tower(features: DataFrame, registry: ModelRegistry) -> int:
    """Fit the tower, register it, and return its version."""
    tower = ItemTower.fit(features)
    metrics = {"explained_variance": tower.explained_variance}
    return registry.register(
        MODEL_NAME, tower.save, {"n_components": TOWER_DIMENSIONS}, metrics
    )


def load_item_tower(registry: ModelRegistry, version: int | None = None) -> ItemTower:
    """Load a registered item tower, defaulting to the latest version."""
    return ItemTower.load(registry.spark, registry.folder(MODEL_NAME, version))


def write_embeddings(features: DataFrame, tower: ItemTower, path: str) -> DataFrame:
    """Write item embeddings with a dense row index, and log mean same-city and cross-city cosine similarity."""
    embedded = tower.with_embedding(
        with_row_number_by_key(features, "line_no", "row_idx")
    )
    columns = (
        "row_idx",
        "line_no",
        "hotel_id",
        "hotel_name",
        "city",
        "embedding",
        "norm",
    )
    embeddings = write_table(embedded.select(*columns), path)
    same_city, cross_city = (
        compute_city_similarity(embeddings)
        .agg(F.avg("same_city"), F.avg("cross_city"))
        .first()
    )
    logger.info(
        "Mean cosine within a city: %s; across cities: %s", same_city, cross_city
    )
    return embeddings
