"""Tests that pruning vector matches before ranking does not change the results."""

import numpy as np

from staylens.operators.vectors.matching import prune_matches, top_k_matches


def test_pruning_preserves_top_k_matches_and_near_ties():
    rng = np.random.default_rng(0)
    k_per_query = rng.integers(1, 12, 50)
    query_indices = rng.integers(0, 49, 9000)
    matches = (
        query_indices,
        rng.permutation(9000),
        rng.integers(-50, 51, 9000) / 50 + rng.normal(0, 1e-10, 9000),
    )
    pruned = prune_matches([matches], k_per_query)
    assert len(pruned[0]) < 900
    assert all(
        map(
            np.array_equal,
            top_k_matches([pruned], k_per_query),
            top_k_matches([matches], k_per_query),
        )
    )
