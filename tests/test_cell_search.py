"""Tests that cell search stays exact while minimising shuffling and sorting."""

import numpy as np

from staylens.operators.vectors import cells
from tests.support import collect_shuffle_stats, to_sorted_tuples


def test_two_pass_search_matches_single_pass_and_shuffles_fewer_rows(
    table, tmp_path, monkeypatch, cluster_plans
):
    vectors = np.random.default_rng(0).normal(size=(900, 48)).astype(np.float32)
    items = table(
        "item_id bigint, vector array<float>", list(enumerate(vectors.tolist()))
    )
    queries = items.filter("item_id < 60").selectExpr(
        "item_id AS query_id", "vector", "3 AS k"
    )
    index = cells.CellIndex.build(items, str(tmp_path), 3)
    outcomes = []
    for region_threshold in (100, 1):
        monkeypatch.setattr(cells, "MANY_REGIONS", region_threshold)
        results = index.search(queries)
        shuffled_rows = sum(
            row_count
            for columns, row_count in collect_shuffle_stats(results)
            if "hits" in columns
        )
        outcomes.append(
            (
                shuffled_rows,
                {
                    row.query_id: [hit.item_id for hit in row.hits]
                    for row in results.collect()
                },
            )
        )
    (single_pass_shuffled, single_pass_hits), (two_pass_shuffled, two_pass_hits) = (
        outcomes
    )
    assert two_pass_hits == single_pass_hits and len(single_pass_hits) == 60
    assert two_pass_shuffled < single_pass_shuffled
