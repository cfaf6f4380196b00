"""Single-pass means, standard deviations and covariances of the 26 item features."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.literals import nested_literal
from staylens.operators.catalog.features import FEATURE_COLUMNS, feature_vector
from staylens.plans.arrays import as_matrix, summarize


class Moments(NamedTuple):
    """Row count, column means and scatter matrix (summed products of deviations from the means).

    Each column is divided by its scale factor in `units`, a power of two near its largest magnitude.
    This loses no precision and prevents the sums from overflowing for any finite input.
    """

    rows: int
    means: np.ndarray
    scatter: np.ndarray
    units: np.ndarray

    @property
    def deviations(self) -> np.ndarray:
        """The population standard deviations."""
        return np.sqrt(self.scatter.diagonal() / self.rows)

    @property
    def correlations(self) -> np.ndarray:
        """The Pearson correlation matrix, with 0 where either column is constant."""
        divisors = np.where(self.deviations > 0, self.deviations, 1)
        return self.scatter / self.rows / np.outer(divisors, divisors)

    def measured_in(self, scales: np.ndarray) -> "Moments":
        ratio = self.units / scales
        return Moments(
            self.rows, self.means * ratio, self.scatter * np.outer(ratio, ratio), scales
        )


def _batch_moments(batch: pa.RecordBatch) -> Moments:
    values = as_matrix(batch["values"])
    max_abs = np.abs(values).max(axis=0, initial=np.finfo(float).tiny)
    scales = np.ldexp(0.5, np.frexp(max_abs)[1])
    values = values / scales
    # Shift by the first row so that a constant column has exactly zero variance.
    shifted = values - values[0]
    centred = shifted - shifted.mean(axis=0)
    return Moments(
        len(values), values[0] + shifted.mean(axis=0), centred.T @ centred, scales
    )


def _merge_moments(*summaries: tuple) -> Moments:
    """Merge two partial moment aggregates (Chan, Golub and LeVeque, 1979)."""
    left, right = map(Moments._make, summaries)
    scales = np.maximum(left.units, right.units)
    left = left.measured_in(scales)
    right = right.measured_in(scales)
    row_count = left.rows + right.rows
    delta = right.means - left.means
    right_weight = right.rows / row_count
    scatter = (
        left.scatter
        + right.scatter
        + np.outer(delta, delta) * (left.rows * right_weight)
    )
    return Moments(row_count, left.means + delta * right_weight, scatter, scales)


def compute_feature_moments(features: DataFrame, prefix: str = "") -> Moments | None:
    """Compute the moments of a feature table, treating nulls as 0. Return None if the table is empty."""
    vectors = features.select(feature_vector(prefix).alias("values"))
    summary = summarize(vectors, _batch_moments, _merge_moments)
    moments = summary and Moments._make(summary)
    if moments and not np.isfinite(moments.scatter).all():
        raise ValueError(
            "The features hold NaN or infinite values, so nothing can be learned from them."
        )
    return moments


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and standard deviation. Constant features are centred but not scaled."""

    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def of(cls, moments: Moments | None) -> "Scaler":
        if moments is None:
            return cls(*np.zeros((2, len(FEATURE_COLUMNS))))
        return cls(moments.means * moments.units, moments.deviations * moments.units)

    @classmethod
    def from_saved(cls, saved: dict) -> "Scaler":
        return cls(np.array(saved["means"]), np.array(saved["deviations"]))

    @property
    def divisors(self) -> np.ndarray:
        return np.where(self.deviations > 0, self.deviations, 1)

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Standardise rows. Values are halved before subtracting to avoid overflow."""
        return (values / 2 - self.means / 2) / self.divisors * 2

    def column(self, vector: Column) -> Column:
        """Return the equivalent of `apply` as a column expression."""
        pairs = np.column_stack([self.means, self.divisors]).tolist()
        scales = nested_literal(pairs, "array<array<double>>")
        return F.zip_with(
            vector,
            scales,
            lambda value, scale: (value / 2 - scale[0] / 2) / scale[1] * 2,
        )


def compute_feature_correlations(features: DataFrame) -> DataFrame:
    """Compute the population covariance and Pearson correlation of each unordered pair of features."""
    idx_a, idx_b = np.triu_indices(len(FEATURE_COLUMNS))
    covariance = correlation = pa.nulls(len(idx_a), pa.float64())
    if moments := compute_feature_moments(features):
        with np.errstate(over="ignore"):
            covariance = (
                moments.scatter[idx_a, idx_b] / moments.rows * moments.units[idx_a]
            )
            covariance *= moments.units[idx_b]
        has_zero_variance = (moments.deviations[idx_a] == 0) | (
            moments.deviations[idx_b] == 0
        )
        correlation = pa.array(
            moments.correlations[idx_a, idx_b].clip(-1, 1), mask=has_zero_variance
        )
    names = np.array(FEATURE_COLUMNS)
    columns = [names[idx_a], names[idx_b], covariance, correlation]
    pairs = pa.table(columns, ["feature_a", "feature_b", "covariance", "correlation"])
    return features.sparkSession.createDataFrame(pairs)
