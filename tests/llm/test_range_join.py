"""Test the metric range join against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pytest

from staylens.llm import queries
from staylens.llm.range_join import (
    FAN_OUT,
    assign_cells,
    find_cosine_duplicates,
    build_cell_memberships,
)
from staylens.llm.tables import read_corpus
from tests.llm.support import reference_connected_components
from tests.support import to_sorted_tuples, l2_normalize


def brute_force_deduplicate(vectors, threshold):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= threshold
    np.fill_diagonal(adjacency, False)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(degree), components[i], components[i] == i)
        for i, degree in enumerate(adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize(
    ("dimensions", "threshold", "cell_rows", "fan_out"),
    [
        (3, 0.995, 25, FAN_OUT),
        (8, 0.9, 40, FAN_OUT),
        (8, 0.9, 4000, FAN_OUT),
        (4, 0.97, 25, 4),
    ],
)
def test_pairs_across_cell_boundaries_are_counted_exactly_once(
    crowded, dimensions, threshold, cell_rows, fan_out
):
    rng = np.random.default_rng(dimensions)
    scattered = rng.normal(size=(600, dimensions))
    cluster = scattered[0] + 0.05 * rng.normal(size=(150, dimensions))
    vectors = rng.permutation(
        np.vstack([scattered, cluster, np.tile(scattered[1], (300, 1))])
    ).astype(np.float32)
    embeddings = crowded(
        "embeddings", [(i, vector.tolist(), i % 3) for i, vector in enumerate(vectors)]
    )
    actual = find_cosine_duplicates(embeddings, threshold, cell_rows, fan_out=fan_out)
    assert to_sorted_tuples(actual) == brute_force_deduplicate(vectors, threshold)


def test_multi_level_partitioning_keeps_cells_small(table):
    vectors = np.random.default_rng(0).normal(size=(3_000, 3)).tolist()
    rows = [(i, i, vector) for i, vector in enumerate(vectors)]
    points = table("id bigint, variant bigint, vector array<float>", rows)
    memberships = build_cell_memberships(
        points, cell_rows=50, fan_out=8, radius=0.02, seed=0
    ).toPandas()
    primary_memberships = memberships[~memberships.passive]
    assert (
        sorted(primary_memberships.id) == list(range(3_000))
        and primary_memberships.group.nunique() > 40
    )
    num_comparisons = (
        primary_memberships.group.value_counts() * memberships.group.value_counts()
    ).sum()
    assert num_comparisons < 3_000**2 / 16


def test_distant_cells_are_pruned():
    pivots = np.eye(4)
    pivot_distances = np.linalg.norm(pivots[:, None] - pivots, axis=2)
    primary_cells, membership_mask = assign_cells(
        l2_normalize([[9, 1, 0, 0], [5, 4, 0, 0], [4, 5, 0, 0]]),
        pivots,
        pivot_distances,
        0.3,
    )
    assert primary_cells.tolist() == [0, 0, 1]
    assert [np.flatnonzero(row).tolist() for row in membership_mask] == [
        [0],
        [0, 1],
        [1],
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    vectors = [
        row.embedding
        for row in read_corpus(spark, sample_dir, "embeddings").sort("vec_id").collect()
    ]
    assert to_sorted_tuples(
        queries.embedding_duplicates(spark, sample_dir, 0.4)
    ) == brute_force_deduplicate(vectors, 0.4)


def test_invalid_vectors_ties_and_duplicate_rows(crowded, cluster_plans):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    # The first two vectors have a cosine similarity of exactly 0.9.
    valid_vectors = [
        [3.0, 1.0, 0.0],
        [3.0, 0.0, 1.0],
        [3e38, 1e38],
        [3e-38, 1e-38],
        [3.0, 1.0, 0.0, 0.0],
    ]
    rows = [
        (i, vector, None) for i, vector in enumerate(invalid_vectors + valid_vectors)
    ]
    expected = [(i, 0, i, True) for i in range(12)]
    expected += [
        (12, 1, 12, True),
        (13, 1, 12, False),
        (14, 1, 14, True),
        (15, 1, 14, False),
    ]
    actual = find_cosine_duplicates(
        crowded("embeddings", [*rows, rows[-1]]), cell_rows=2
    )
    assert to_sorted_tuples(actual) == [*expected, (16, 1, 16, True), (16, 1, 16, True)]


def test_empty_table_returns_no_duplicates(crowded):
    assert find_cosine_duplicates(crowded("embeddings", [])).count() == 0
