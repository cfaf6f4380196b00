"""Test hard negative mining against a brute-force reference, and the score bounds used for pruning."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.llm import queries
from staylens.llm.hard_negatives import (
    compute_reference_angles,
    top_k_in_windows,
    mine_hard_negatives,
    compute_score_bounds,
)
from tests.llm.support import stated
from tests.support import to_sorted_tuples


def reference_triples(rows, anchor_stride):
    rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    triples = []
    for anchor_id, anchor, anchor_label in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        ranked = sorted(
            (-math.sumprod(anchor, vector), vec_id, label)
            for vec_id, vector, label in rows
        )
        positives = [
            (vec_id, -cost)
            for cost, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -cost) for cost, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, pos_score in positives[:5]:
            hard_negatives = [
                (vec_id, score)
                for vec_id, score in negatives
                if 50 * pos_score <= 100 * score <= 95 * pos_score
            ]
            for rank, (negative_id, score) in enumerate(hard_negatives[:3], 1):
                triples.append(
                    (anchor_id, positive_id, rank, negative_id, pos_score, score)
                )
    return sorted(triples)


def make_clustered_vectors(count, dimensions, seed=0):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(6, dimensions))[np.arange(count) % 6]
    vectors = (vectors + 0.15 * rng.normal(size=vectors.shape)) * rng.uniform(
        0.7, 1.3, (count, 1)
    )
    return vectors.astype(np.float32)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.integers(-3, 3) | st.integers(-(10**9), 10**9)] * 3),
        min_size=3,
        max_size=9,
    )
)
def test_scores_are_within_bounds(rows):
    vectors = np.array(rows, float)
    angles = compute_reference_angles(vectors, rows[:3]).astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    for i, anchor in enumerate(rows):
        lower, upper = compute_score_bounds(angles[i], angles.T, norms[i] * norms)
        scores = np.array(rows) @ anchor
        assert (lower <= scores).all() and (scores <= upper).all()


def test_bounds_prune_most_clustered_rows():
    class ReadCounter:
        read = 0

        def __getitem__(self, indices):
            self.read += len(indices)
            return vectors[indices]

    vectors = np.floor(256 * make_clustered_vectors(6000, 32)).astype(np.int64)
    counter = ReadCounter()
    angles = compute_reference_angles(vectors, vectors[:6].tolist()).astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    scores = vectors @ vectors[9]
    bounds = compute_score_bounds(angles[9], angles.T, norms[9] * norms)
    window = np.array([[scores.max() // 2, scores.max() * 95 // 100]])
    top_k = top_k_in_windows(vectors[9], counter, np.arange(6000), bounds, window, 3)
    assert [score for _, _, score in top_k] == sorted(scores[scores <= window[0, 1]])[
        :-4:-1
    ]
    assert counter.read < 600


@pytest.mark.parametrize(("dimensions", "references"), [(3, 16), (24, 5)])
def test_skewed_vectors_and_labels_with_small_tiles(
    crowded, cluster_plans, dimensions, references
):
    vectors = make_clustered_vectors(450, dimensions)
    vectors[::3] = vectors[0]
    rows = [
        (i - 40, vector.tolist(), max(i % 7 - 3, 0)) for i, vector in enumerate(vectors)
    ]
    actual = mine_hard_negatives(
        crowded("embeddings", rows), F.col("vec_id") % 10 == 0, references=references
    )
    assert to_sorted_tuples(actual) == reference_triples(rows, 10) != []


def test_sample_matches_reference_sql(spark, sample_dir):
    actual = queries.hard_negative_triples(spark, sample_dir)
    expected = stated(sample_dir, "hard_negative_triples")
    assert (
        actual.columns == expected.column_names
        and to_sorted_tuples(actual) == to_sorted_tuples(expected) != []
    )


def test_window_boundaries_ties_zero_scores_and_invalid_rows(crowded):
    scores = {
        1: (100, 0),
        2: (0, 0),
        3: (-9, 0),
        4: (96, 1),
        5: (95, 1),
        6: (49, 1),
        7: (0, 2),
        8: (-5, 1),
    }
    scores |= dict.fromkeys((11, 10, 9), (50, 2))
    rows = [
        (0, [1 / 256, 0.0], 0),
        *((vec_id, [x / 256, 1.0], label) for vec_id, (x, label) in scores.items()),
    ]
    invalid_vectors = [
        None,
        [0.3, None],
        [0.3, math.nan],
        [0.3, math.inf],
        [0.3, 1e30],
        [0.3],
        [],
    ]
    rows += [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(30, [0.3, 0.0], None), (None, [0.3, 0.0], 1), rows[0], rows[7]]
    rows += [(50, [], 3), (51, [], 3), (100, [4e6], 3), (101, [0.5], 3)]
    assert to_sorted_tuples(
        mine_hard_negatives(crowded("embeddings", rows), F.col("vec_id") % 50 == 0)
    ) == [
        (0, 1, 1, 5, 100, 95),
        (0, 1, 2, 9, 100, 50),
        (0, 1, 3, 10, 100, 50),
        (0, 2, 1, 7, 0, 0),
        (0, 2, 2, 7, 0, 0),
        (50, 51, 1, 26, 0, 0),
        (100, 101, 1, 25, 1_024_000_000 * 128, 1_024_000_000 * 76),
    ]


def test_empty_table_returns_no_triples(crowded):
    assert mine_hard_negatives(crowded("embeddings", []), F.lit(True)).count() == 0
