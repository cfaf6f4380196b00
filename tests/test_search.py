"""Test rule-based ranking on a worked example and sketch-based demand reports against exact results."""

import math
import random

import pytest

from staylens.operators.search import queries, rules
from tests.support import listing, run_sql, to_sorted_tuples


def test_scoring_tie_breaking_and_fallback_to_all_hotels(table):
    listings = [
        listing(
            1,
            city_name="Aldam",
            hotel_rating="TwoStar",
            hotel_facilities="Pool, Sauna and spa",
        ),
        listing(2, city_name=" ALDAM", hotel_rating="FiveStar"),
        listing(3, city_name="Aldam", hotel_rating="FiveStar", hotel_code=None),
        listing(4, city_name=None, hotel_facilities="Swimming"),
    ]
    # Synthetic searches: one with a misspelled city, one with no city, and one blank.
    texts = ("Adlam  with POOL and jacuzzi", "pool", " ")
    search_log = table(
        "search_log",
        [{"search_id": n, "query_text": text} for n, text in enumerate(texts)] * 2,
    )
    lexicon = table("lexicon", [{"word": "aldam", "frequency": 1}])
    assert to_sorted_tuples(
        rules.search(search_log, table("hotel_catalog", listings), lexicon, k=3)
    ) == [
        (0, 1, 1, 1, 4.2),
        (0, 2, 2, 2, 4.0),
        (0, 3, 3, None, 4.0),
        (1, 1, 2, 2, 1.0),
        (1, 2, 3, None, 1.0),
        (1, 3, 4, 4, 0.7),
    ]


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_reach_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_sql = """
        SELECT coalesce(destination, ''), count(*), count(DISTINCT user_id),
            count(DISTINCT nullif(normalized, ''))
        FROM query_destination JOIN distinct_searches USING (search_id) JOIN query_normalize USING (search_id)
        GROUP BY ALL
    """
    estimates = to_sorted_tuples(queries.destination_reach_approx(spark, data_dir))
    for actual, expected in zip(
        estimates, to_sorted_tuples(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.05
        )


def test_price_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    exact_sql = """
        SELECT coalesce(destination, ''), list(max_price ORDER BY max_price)
        FROM query_parse WHERE max_price IS NOT NULL GROUP BY ALL
    """
    estimates = to_sorted_tuples(queries.price_cap_quantiles(spark, data_dir))
    for actual, (destination, prices) in zip(
        estimates, to_sorted_tuples(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert actual[:2] == (destination, len(prices))
        for quantile, value in zip((0.25, 0.5, 0.75, 0.95), actual[2:], strict=True):
            min_rank = math.floor((quantile - 0.01) * len(prices))
            max_rank = math.ceil((quantile + 0.01) * len(prices))
            assert value in prices[max(min_rank - 1, 0) : max_rank]


def test_frequent_queries_match_exact_heavy_hitters(spark, data_dir):
    exact_sql = """
        SELECT normalized, count(*) FROM query_normalize WHERE normalized != ''
        GROUP BY normalized QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
    """
    assert to_sorted_tuples(
        queries.frequent_queries_approx(spark, data_dir)
    ) == to_sorted_tuples(run_sql(data_dir, exact_sql))
