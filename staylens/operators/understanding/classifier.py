"""A linear text classifier: TF-IDF features and Spark ML's multinomial logistic regression."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from staylens.functions.literals import nested_literal, null_to_zero
from staylens.operators.understanding.tfidf import (
    VOCABULARY_SIZE,
    by_document,
    fit_vocabulary,
    raw_weight,
)
from staylens.plans.arrays import as_lists, as_sparse_vectors
from staylens.plans.scratch import materialize
from staylens.plans.sizing import partition_for_small_gradient
from staylens.sources import files

logger = logging.getLogger(__name__)

# Training stops when the loss converges to this tolerance; the iteration limit is only a safeguard.
TOLERANCE = 1e-2
MAX_ITERATIONS = 200
# Default regularization strength, tuned on 20% of the train fold. Cross-validation in `selection` overrides it.
REG_PARAM = 0.005

# Logit assigned to classes that are absent from the training data.
UNSEEN_CLASS_LOGIT = -1e9


def _training_rows(
    counts: DataFrame, key: str, vocabulary: pa.Table, documents: int
) -> DataFrame:
    """Return (label, features) per document, with L2-normalized TF-IDF weights as a sparse Spark ML vector.

    The aggregation sorts all terms in a task. Stored counts compress so well that one input split can hold
    a very large number of them, so they are first repartitioned to bound the task size.
    """
    size = len(vocabulary)
    term_index = vocabulary.append_column("position", pa.array(range(size), pa.int32()))
    partitioned = by_document(counts, key, documents)
    indexed_counts = partitioned.join(
        F.broadcast(counts.sparkSession.createDataFrame(term_index)), "term"
    )
    entries = F.sort_array(F.collect_list(F.struct("position", raw_weight())))
    grouped = (
        indexed_counts.groupBy(key, "label").agg(entries.alias("entries")).drop(key)
    )

    def vectorize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        row_idx = batch["entries"].value_parent_indices().to_numpy()
        offsets = batch["entries"].offsets
        indices, weights = (
            field.to_numpy() for field in batch["entries"].flatten().flatten()
        )
        weights = weights / np.sqrt(np.bincount(row_idx, weights**2))[row_idx]
        vectors = as_sparse_vectors(size, offsets.to_numpy(), indices, weights)
        return pa.record_batch({"label": batch["label"], "features": vectors})

    schema = StructType([counts.schema["label"], StructField("features", VectorUDT())])
    return grouped.mapInArrow(lambda batches: map(vectorize_batch, batches), schema)


@dataclass(frozen=True)
class TextClassifier:
    """Fitted model: the vocabulary with its IDF values, one coefficient per term and class, and intercepts."""

    terms: list[str]
    idf: np.ndarray
    coefficients: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def fit(
        cls,
        counts: DataFrame,
        key: str,
        num_classes: int,
        documents: int,
        size: int = VOCABULARY_SIZE,
        l1_share: float = 1.0,
        penalty: float = REG_PARAM,
        class_weights: Sequence[float] | None = None,
    ) -> "TextClassifier":
        """Fit a model of `label` on `term_counts`, read twice. `documents` is the training document count.

        A pure L1 penalty suits texts where a few terms determine the class. A lower `l1_share` also keeps
        weaker features that stronger ones make redundant. Use `class_weights` to upweight rare classes.
        """
        vocabulary = fit_vocabulary(counts, documents, size).toArrow()
        terms = vocabulary["term"].to_pylist()
        coefficients = np.zeros((len(terms), num_classes))
        intercepts = np.full(num_classes, UNSEEN_CLASS_LOGIT)
        if terms:
            train_df = partition_for_small_gradient(
                materialize(_training_rows(counts, key, vocabulary, documents))
            )
            weight = nested_literal(
                list(class_weights or [1] * num_classes), "array<double>"
            )[F.col("label")]
            estimator = LogisticRegression(
                family="multinomial",
                maxIter=MAX_ITERATIONS,
                tol=TOLERANCE,
                regParam=penalty,
                elasticNetParam=l1_share,
            )
            model = estimator.setWeightCol("weight").fit(
                train_df.withColumn("weight", weight)
            )
            if model.summary.totalIterations == MAX_ITERATIONS:
                logger.warning(
                    "The classifier had not converged after %d iterations.",
                    MAX_ITERATIONS,
                )
            coefficients[:, : model.numClasses] = model.coefficientMatrix.toArray().T
            intercepts[: model.numClasses] = model.interceptVector.toArray()
        intercepts = intercepts.clip(UNSEEN_CLASS_LOGIT, -UNSEEN_CLASS_LOGIT)
        return cls(terms, vocabulary["idf"].to_numpy(), coefficients, intercepts)

    def predict(self, counts: DataFrame) -> DataFrame:
        """Return one row per document in `term_counts`, with `predicted` and its probability `confidence`."""
        model = pa.table(
            {
                "term": pa.array(self.terms, pa.string()),
                "idf": self.idf,
                "coefficients": as_lists(self.coefficients),
            }
        )
        joined = counts.join(
            F.broadcast(counts.sparkSession.createDataFrame(model)), "term", "left"
        )
        joined = joined.withColumn("weight", raw_weight())
        norm = F.sqrt(F.sum(F.col("weight") ** 2))
        # Round away differences from summation order, so identical documents always get the same class.
        scores = (
            F.round(
                null_to_zero(
                    F.sum(F.col("weight") * F.col("coefficients")[label]) / norm
                )
                + intercept,
                9,
            )
            for label, intercept in enumerate(self.intercepts.tolist())
        )
        document_columns = [
            name for name in counts.columns if name not in ("term", "tf")
        ]
        scored = joined.groupBy(*document_columns).agg(F.array(*scores).alias("scores"))
        max_score = F.array_max("scores")
        softmax_denominator = F.aggregate(
            "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
        )
        return scored.select(
            *document_columns,
            (F.array_position("scores", max_score) - 1).cast("int").alias("predicted"),
            (1 / softmax_denominator).alias("confidence"),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_json(spark, f"{folder}/classifier.json", vars(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TextClassifier":
        saved = files.read_json(spark, f"{folder}/classifier.json")
        intercepts = np.array(saved["intercepts"])
        coefficients = np.reshape(saved["coefficients"], (-1, len(intercepts)))
        return cls(saved["terms"], np.array(saved["idf"]), coefficients, intercepts)
