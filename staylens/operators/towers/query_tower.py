"""Query tower: map a request to the embedding of the hotels that satisfy it.

The model has one fixed, random hidden layer and a ridge regression output layer. Its normal
equations are sums over rows, so training takes a single pass at any scale and is reproducible.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.chance import random_int_below
from staylens.functions.literals import null_to_empty_array
from staylens.functions.vectors import TOWER_DIMENSIONS
from staylens.operators.vectors.cells import TARGET_RECALL
from staylens.plans.arrays import (
    as_lists,
    as_matrix,
    map_vectors,
    summarize,
    normalize_rows,
)
from staylens.plans.descent import forward, init_layers
from staylens.plans.joins import lookup_join
from staylens.plans.scratch import materialize
from staylens.plans.sizing import repartition_if_small
from staylens.plans.splits import fold, held_out, quarter
from staylens.sources import files
from staylens.sources.registry import ModelRegistry
from staylens.vocabulary import SEED

logger = logging.getLogger(__name__)

MODEL_NAME = "query-tower"
PAIR_KEYS = ["request_id", "draw"]
HIDDEN_UNITS = 128
# Candidate ridge penalties, tuned on 10% of the training rows.
RIDGE_PENALTIES = (1.0, 10.0, 30.0, 100.0, 300.0, 1000.0)


def _solve_ridge(gram: np.ndarray, moment: np.ndarray, penalty: float) -> np.ndarray:
    penalties = np.full(len(gram), penalty)
    penalties[0] = 1e-9
    return np.linalg.solve(gram + np.diag(penalties), moment)
