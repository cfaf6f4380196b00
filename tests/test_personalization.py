"""Test recommendations, trip kind classification and highlights. Search and hotel texts are synthetic."""

from itertools import islice

import pytest

from staylens.functions.text import has_text
from staylens.operators.personalization import preferences, queries, trip_kind
from staylens.operators.personalization.highlights import select_hotel_highlights
from staylens.operators.personalization.reordering import personalize
from staylens.sources.tables import read_table
from tests.support import assert_same_rows, at, listing, run_sql, to_sorted_tuples

CLICKS_SQL = """
    SELECT user_id, hotel_id,
        epoch(shown_at) < (SELECT epoch(max(shown_at)) - 14 * 86400 FROM impressions) AS early
    FROM distinct_impressions WHERE clicked AND user_id IS NOT NULL AND hotel_id IS NOT NULL
"""


def test_recommendations_beat_popularity_baseline(spark, large_dir, tmp_path, registry):
    clicks = run_sql(large_dir, CLICKS_SQL).to_pandas()
    test_clicks, train_clicks = (
        rows.groupby("user_id").hotel_id.agg(set) for _, rows in clicks.groupby("early")
    )
    popular = clicks[clicks.early].hotel_id.value_counts().index.tolist()
    baseline = train_clicks.map(
        lambda seen: list(islice((hotel for hotel in popular if hotel not in seen), 10))
    )
    result = queries.traveller_preference_model(
        spark, large_dir, str(tmp_path)
    ).toPandas()

    def hit_rate(recommendations):
        hits = (
            not test_clicks.get(user, set()).isdisjoint(hotels)
            for user, hotels in recommendations.items()
        )
        return sum(hits) / len(recommendations)

    model_hit_rate = hit_rate(result.groupby("user_id").hotel_id.agg(list))
    assert model_hit_rate > 1.2 * hit_rate(baseline)
    assert registry.metrics(preferences.MODEL_NAME)["hit_rate"] == pytest.approx(
        model_hit_rate
    )


def test_recommendations_match_brute_force_scoring(
    spark, awkward_dir, tmp_path, registry, cluster_plans
):
    brute_force_sql = f"""
        WITH shown AS (
            SELECT user_id, hotel_id, city, (clicked IS TRUE)::INT AS click
            FROM distinct_impressions LEFT JOIN current_records USING (hotel_id)
            WHERE hotel_id IS NOT NULL
                AND epoch(shown_at) < (SELECT epoch(max(shown_at)) - 14 * 86400 FROM impressions)
        ), hotels AS (
            SELECT hotel_id, city, sum(click) / sum(sum(click)) OVER () AS overall,
                sum(click) / sum(sum(click)) OVER (PARTITION BY city) AS nearby
            FROM shown GROUP BY hotel_id, city HAVING count(user_id) FILTER (click = 1) > 0
        ), scores AS (
            SELECT user_id, hotels.hotel_id,
                ({preferences.PRIOR_INTEREST} * overall
                    + nearby * sum(if(shown.city = hotels.city, click + {preferences.VIEW_INTEREST}, 0)))
                / ({preferences.PRIOR_INTEREST} + sum(click + {preferences.VIEW_INTEREST})) AS score
            FROM shown, hotels WHERE user_id IS NOT NULL
            GROUP BY user_id, hotels.hotel_id, overall, nearby
            HAVING sum(click) > 0 AND count(*) FILTER (click = 1 AND shown.hotel_id = hotels.hotel_id) = 0
        )
        SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, hotel_id) AS place,
            hotel_id, score
        FROM scores QUALIFY place <= 10
    """
    result = queries.traveller_preference_model(spark, awkward_dir, str(tmp_path))
    assert_same_rows(result, run_sql(awkward_dir, brute_force_sql))
    loaded_model = preferences.Preferences.load(
        spark, registry.folder(preferences.MODEL_NAME)
    )
    assert_same_rows(loaded_model.recommend(), result)


def test_trip_kind_is_inferred_from_context_words_and_search_history(table, registry):
    query_by_kind = {"family": "villa for families", "business": "desk for a work trip"}
    rows = [
        {
            "search_id": 10 * user + day,
            "user_id": user,
            "searched_at": at(days=day),
            "query_text": text,
        }
        for user, usual_query in enumerate([*query_by_kind.values()] * 15)
        for day, text in enumerate([usual_query] * 3 + ["hotel"])
    ]
    anonymous_searches = enumerate(("a villa", "a desk", "kids museum", None), 1000)
    rows += [
        {"search_id": n, "searched_at": at(), "query_text": text}
        for n, text in anonymous_searches
    ]
    result = trip_kind.train_trip_kind_classifier(
        table("search_log", rows * 2), table("impressions", []), registry
    )
    predictions = {row.search_id: row for row in result.collect()}
    assert len(predictions) == result.count() == len(rows)
    assert [predictions[n].stated_kind for n in (0, 10, 3, 1002)] == [
        "family",
        "business",
        None,
        None,
    ]
    assert [predictions[n].trip_kind for n in (3, 13, 1000, 1001)] == [
        "family",
        "business",
    ] * 2
    metrics = registry.metrics(trip_kind.MODEL_NAME)
    assert metrics["accuracy"] == 1 and metrics["accuracy_of_commonest"] == 0.5


def test_highlights_use_current_record_and_are_ranked_by_clicks(table):
    catalog = [
        listing(0, hotel_code=1, description="An outdated honeymoon suite."),
        listing(
            1,
            description="HeadLine : x Location : Near the beach. Near a forest. Plain.",
        ),
        listing(
            2,
            attractions="Forest - 1 km <br /> Station",
            hotel_facilities="Lift; Meeting room",
        ),
        listing(3, description="Beach"),
        listing(4, hotel_code=None, description="Museum"),
        listing(5, attractions=""),
    ]
    impressions = [
        {"impression_id": n, "hotel_id": 2 + n % 2, "slot": 1, "clicked": n % 2 == 0}
        for n in range(40)
    ]
    highlights = select_hotel_highlights(
        table("hotel_catalog", catalog), table("impressions", impressions)
    )
    assert to_sorted_tuples(highlights.drop("score")) == [
        (1, "outdoor", 1, "Near a forest.", "description"),
        (1, "outdoor", 2, "Near the beach.", "description"),
        (2, "business", 1, "Meeting room", "facilities"),
        (2, "outdoor", 1, "Forest - 1 km", "attractions"),
        (3, "outdoor", 1, "Beach", "description"),
    ]


def test_trip_kind_model_meets_f1_threshold_and_skips_blank_anonymous_searches(
    spark, large_dir, tmp_path, registry
):
    predictions = queries.traveller_context_model(spark, large_dir, str(tmp_path))
    assert registry.metrics(trip_kind.MODEL_NAME)["f1_macro"] > 0.6
    blank_searches = (
        read_table(spark, large_dir, "search_log")
        .where(~has_text("query_text"))
        .where("user_id IS NULL")
    )
    blank_predictions = predictions.join(blank_searches, "search_id").select(
        "trip_kind", "predicted_kind"
    )
    assert to_sorted_tuples(blank_predictions.distinct()) == [(None, None)]


def test_negated_keywords_produce_no_highlights(table):
    negatives = [
        "Not suitable for young children.",
        "Kids are not allowed",
        "No pets or children",
        "A couple of bars",
    ]
    positives = [
        "No smoking, near the beach",
        "Not far from the lake",
        "The museum is not far",
        "Ideal for a couple",
    ]
    catalog = table(
        "hotel_catalog",
        [listing(n, description=text) for n, text in enumerate(positives + negatives)],
    )
    highlights = select_hotel_highlights(catalog, table("impressions", []))
    assert to_sorted_tuples(highlights.select("hotel_id", "highlight")) == list(
        enumerate(positives)
    )


def test_personalize_boosts_score_by_jaccard_similarity_to_prior_clicks(table):
    facilities = {1: "parking", 2: "wifi, parking", 3: "wifi, spa", 4: "wifi, spa"}
    catalog = table(
        "hotel_catalog",
        [listing(n, hotel_facilities=text) for n, text in facilities.items()],
    )
    searches = table(
        "search_log",
        [dict(search_id=n, user_id=n, searched_at=at(hours=2)) for n in (7, 8)],
    )
    # The second click does not precede the search, so it must be ignored.
    clicks = [
        dict(
            impression_id=hour,
            user_id=7,
            hotel_id=hotel,
            clicked=True,
            shown_at=at(hours=hour),
        )
        for hour, hotel in ((1, 4), (2, 1))
    ]
    candidates = [dict(line_no=n, hotel_id=n, score=1.0) for n in (1, 2, 3)]
    schema = "search_id bigint, best array<struct<line_no:bigint, hotel_id:bigint, score:double>>"
    result = personalize(
        table(schema, [(7, candidates), (8, candidates)]),
        searches,
        table("impressions", clicks),
        catalog,
        2,
    )
    assert_same_rows(
        result.select("search_id", "place", "personalized", "hotel_id", "score"),
        [
            (7, 1, True, 3, 3.0),
            (7, 2, True, 2, 1 + 2 / 3),
            (8, 1, False, 1, 1.0),
            (8, 2, False, 2, 1.0),
        ],
    )
