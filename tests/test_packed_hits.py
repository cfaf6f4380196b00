"""Test that packed hits are stored separately from their query vectors and merged in rank order."""

import numpy as np
import pytest

from staylens.operators.vectors.cells import CellIndex
from staylens.operators.vectors.matching import top_k_matches
from tests.support import scratch_tables, to_sorted_tuples, l2_normalize


@pytest.mark.parametrize("district_rows", [30, 1000])
def test_hits_are_stored_separately_from_routed_queries(
    spark, table, tmp_path, cluster_plans, district_rows
):
    spark.conf.set("spark.staylens.districtRows", district_rows)
    vectors = np.random.default_rng(0).normal(size=(300, 6)).astype(np.float32)
    items = table(
        "item_id bigint, vector array<float>", list(enumerate(vectors.tolist()))
    )
    queries = items.selectExpr(
        "item_id AS query_id", "vector", "int(1 + 2 * item_id) AS k"
    ).filter("k < 80")
    index = CellIndex.build(items, str(tmp_path / "index"), 80, recall=1.0)
    with scratch_tables(spark, tmp_path / "scratch") as materialized:
        actual = to_sorted_tuples(
            index.search(queries).select("query_id", "hits.item_id")
        )
    nearest = (-l2_normalize(vectors) @ l2_normalize(vectors).T).argsort(axis=1)
    assert actual == [(i, nearest[i, : 1 + 2 * i].tolist()) for i in range(40)]
    assert not [
        columns for columns, _ in materialized if {"hits", "vector"} <= set(columns)
    ]


def test_ties_at_nine_decimals_are_broken_by_item_id():
    rng = np.random.default_rng(0)
    k_per_query = rng.integers(1, 30, 20)
    query_idx = rng.integers(0, 19, 900)
    item_ids = rng.permutation(900)
    cosine = rng.integers(-20, 21, 900) / 20 + rng.normal(0, 1e-11, 900)
    ranked = sorted(zip(query_idx, -cosine.round(9), item_ids, strict=True))
    expected = [
        hit
        for i, k in enumerate(k_per_query)
        for hit in [hit for hit in ranked if hit[0] == i][:k]
    ]
    assert top_k_matches([(query_idx, item_ids, cosine)], k_per_query)[1].tolist() == [
        hit[2] for hit in expected
    ]
