"""Tests for approximate nearest neighbor search against NumPy brute force, and for index rebuilds."""

import json
import re

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from staylens.operators.vectors.cells import CellIndex
from staylens.sources.tables import read_table
from tests.support import get_file_mtimes, to_sorted_tuples, l2_normalize

ITEM_SCHEMA = "item_id bigint, vector array<float>"


@pytest.mark.parametrize("dimensions", [3, 24])
def test_persisted_cell_index_is_exact_at_full_recall(
    spark, table, tmp_path, cluster_plans, dimensions
):
    vectors = np.random.default_rng(3).normal(size=(300, dimensions)).astype(np.float32)
    vectors[::3] = vectors[0]
    items_df = table(ITEM_SCHEMA, list(enumerate(vectors.tolist())))
    CellIndex.build(items_df, str(tmp_path), depth=20, recall=1.0)
    index = CellIndex.load(spark, str(tmp_path))
    queries_df = items_df.selectExpr(
        "item_id AS query_id", "vector", "int(1 + item_id % 20) AS k"
    )
    rankings = np.argsort(
        -(l2_normalize(vectors) @ l2_normalize(vectors).T).round(9), kind="stable"
    )
    expected = [
        (query_id, item_ids[: 1 + query_id % 20].tolist())
        for query_id, item_ids in enumerate(rankings)
    ]
    assert (
        to_sorted_tuples(index.search(queries_df).select("query_id", "hits.item_id"))
        == expected
    )
    with pytest.raises(PySparkException, match="at most 20"):
        index.search(queries_df.withColumn("k", F.lit(21)))


def test_cell_index_is_rebuilt_only_when_items_or_settings_change(table, tmp_path):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])]
    CellIndex.build(table(ITEM_SCHEMA, rows), str(tmp_path), depth=2, recall=1.0)
    initial_mtimes = get_file_mtimes(tmp_path)
    CellIndex.build(table(ITEM_SCHEMA, rows[::-1]), str(tmp_path), depth=2, recall=1.0)
    assert get_file_mtimes(tmp_path) == initial_mtimes
    updated_df = table(ITEM_SCHEMA, [*rows[:2], (3, [-1.0, 0.0])])
    index = CellIndex.build(updated_df, str(tmp_path), depth=2, recall=1.0)
    assert index.rows.filter("item_id = 3").first().vector == [-1.0, 0.0]
    assert CellIndex.build(updated_df, str(tmp_path), depth=3, recall=1.0).depth == 3
