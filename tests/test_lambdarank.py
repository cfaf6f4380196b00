"""Test counterfactual click estimation, with helpers to check LambdaRank gradients by pairwise swaps."""

import math
import random
import statistics
from itertools import combinations

import numpy as np
import pytest

from staylens.operators.evaluation.counterfactual import estimate_expected_clicks
from staylens.operators.evaluation.position_bias import estimate_examination_propensity
from tests.support import assert_same_rows, to_sorted_tuples


def ndcg(grades):
    def dcg(ranked_grades):
        return sum(
            (2**grade - 1) / math.log2(rank + 2)
            for rank, grade in enumerate(ranked_grades[:10])
        )

    return dcg(grades) / dcg(sorted(grades, reverse=True))


def assert_gradients_match_pairwise_swaps(result):
    for _, rows in result.toPandas().groupby("search_id"):
        rows = rows.sort_values(["score", "hotel_id"], ascending=[False, True])
        grades = rows.grade.tolist()
        scores = rows.score.tolist()
        expected = [0.0] * len(rows)
        for pair in combinations(range(len(rows)), 2):
            worse, better = sorted(pair, key=grades.__getitem__)
            if grades[worse] < grades[better]:
                swapped = grades.copy()
                swapped[worse], swapped[better] = grades[better], grades[worse]
                pair_lambda = abs(ndcg(swapped) - ndcg(grades)) / (
                    1 + math.exp(scores[better] - scores[worse])
                )
                expected[better] += pair_lambda
                expected[worse] -= pair_lambda
        assert rows.place.tolist() == list(range(1, len(rows) + 1))
        assert rows.gradient.tolist() == pytest.approx(expected, abs=1e-12)


def test_logged_clicks_are_reweighted_by_ranker_position(table):
    rows = [
        (1, 10, 1, False),
        (1, 11, 2, True),
        (2, 10, 1, True),
        (2, 12, 2, None),
        (3, None, 1, True),
    ]
    columns = ("search_id", "hotel_id", "slot", "clicked")
    impressions = table(
        "impressions",
        [dict(zip(columns, row), impression_id=n) for n, row in enumerate(rows)] * 2,
    )
    runs = [
        (1, "new", 11, 0.9),
        (1, "new", 10, 0.1),
        (2, "new", 12, 0.5),
        (2, "new", 10, math.nan),
        (3, "new", 10, 1.0),
    ]
    runs += [(1, "old", hotel, 1.0) for hotel in (8, 9, 11)]
    slot2_propensity = (
        estimate_examination_propensity(impressions)
        .where("slot = 2")
        .first()
        .propensity
    )
    click_weights = [1 / slot2_propensity, slot2_propensity]
    expected = [
        (
            "new",
            2,
            2,
            2,
            statistics.mean(click_weights),
            statistics.stdev(click_weights) / 2**0.5,
        ),
        ("old", 1, 1, 1, 0.0, None),
    ]
    assert_same_rows(
        estimate_expected_clicks(table("ranker_runs", runs), impressions), expected
    )
