"""Query tower implemented as a fully trained neural network with early stopping."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.vectors import TOWER_DIMENSIONS, cosine
from staylens.operators.towers.query_tower import MODEL_NAME, PAIR_KEYS
from staylens.plans.arrays import as_matrix, map_vectors, summarize
from staylens.plans.descent import forward, init_layers
from staylens.plans.scratch import materialize
from staylens.sources.registry import ModelRegistry
from staylens.vocabulary import SEED

HIDDEN_UNITS = (128, 64)
MAX_EPOCHS = 500


def _target_mean_and_scale(train_df: DataFrame) -> tuple[np.ndarray, float]:
    """Return the mean target vector and the standard deviation pooled across all dimensions."""

    def sum_batch(batch: pa.RecordBatch) -> tuple:
        targets = as_matrix(batch["target"])
        return len(targets), targets.sum(axis=0), (targets**2).sum(axis=0)

    count, total, sum_sq = summarize(train_df.select("target"), sum_batch) or (
        1,
        *np.zeros((2, TOWER_DIMENSIONS)),
    )
    return (
        total / count,
        math.sqrt(max(np.mean(sum_sq / count - (total / count) ** 2), 0)) or 1.0,
    )
