"""Test the learned rankers on held-out searches."""

import numpy as np
import pytest

from staylens.operators.ranking import neural, queries
from staylens.operators.search.queries import search_topk
from staylens.sources.tables import read_tables
from tests.support import assert_same_rows, to_sorted_tuples


def mean_ndcg(rows):
    def dcg(grades):
        return sum(
            (2**grade - 1) / np.log2(rank + 2) for rank, grade in enumerate(grades[:10])
        )

    ranked = rows.sort_values(["score", "hotel_id"], ascending=[False, True])
    grades_by_search = ranked.groupby("search_id").grade.agg(list)
    return np.mean(
        [
            dcg(grades) / dcg(sorted(grades)[::-1])
            for grades in grades_by_search
            if any(grades)
        ]
    )


def test_neural_reranker_beats_first_stage_ndcg(spark, large_dir, tmp_path, registry):
    queries.neural_reranker_train(spark, large_dir, str(tmp_path))
    metrics = registry.metrics(neural.MODEL_NAME)
    assert metrics["test_ndcg"] > metrics["test_ndcg_first_stage"]


def test_reranker_preserves_candidates_and_scores_match_after_reload(
    spark, awkward_dir, tmp_path, registry
):
    reranked = queries.neural_reranker_train(spark, awkward_dir, str(tmp_path))
    for _, rows in reranked.toPandas().sort_values("place").groupby("search_id"):
        assert (
            rows.place.tolist()
            == sorted(rows.first_place)
            == list(range(1, len(rows) + 1))
        )
        assert rows.hotel_id.is_unique and rows.score.is_monotonic_decreasing

    runs, *feature_tables = read_tables(
        spark, awkward_dir, "ranker_runs", "search_log", "hotel_catalog"
    )
    model = neural.Reranker.load(spark, registry.folder(neural.MODEL_NAME))
    rescored = model.rerank(
        neural.with_model_inputs(neural.fuse_first_stage_runs(runs), *feature_tables)
    )
    columns = ("search_id", "hotel_id", "score")
    assert_same_rows(rescored.select(*columns), reranked.select(*columns))


def test_rank_fusion_includes_rank_51(table):
    # Hotel 50 ranks 50th in one list and 51st in the other, which outscores ranking 21st in only one.
    rankings = {"baseline": range(1, 51), "candidate": [*range(101, 151), 50]}
    runs = [
        (1, ranker, hotel, -float(i))
        for ranker, hotels in rankings.items()
        for i, hotel in enumerate(hotels)
    ]
    (row,) = (
        neural.fuse_first_stage_runs(table("ranker_runs", runs))
        .where("hotel_id = 50")
        .collect()
    )
    assert (row.fused, row.first_place) == (pytest.approx(10 / 60 + 10 / 61), 41)
