"""Tests for rule-based amenity search against a set-based reference and the built-in search."""

import random

from staylens.commands import search_rules
from staylens.operators.inputs import load_domestic_listings
from staylens.operators.tagging.matching import search_by_rules
from staylens.operators.tagging.ranking import (
    rank_listings_by_tags,
    find_unpruned_anchors,
)
from staylens.operators.tagging.rules import built_in_rules
from staylens.plans.tiles import HITS_SCHEMA
from staylens.sources.tables import read_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    listing,
    to_sorted_tuples,
    write_rows,
)

SEARCH_SCHEMA = "search_id bigint, destination string, wanted array<string>"
LISTING_SCHEMA = (
    "line_no bigint, hotel_id bigint, city string, rating float, tags array<string>"
)


def reference_ranking(searches, listings, k):
    rows = []
    for search_id, destination, requested_tags in searches:
        city_listings = [
            hotel
            for hotel in listings
            if destination and hotel[2] == destination.lower()
        ]
        scored = []
        for line_no, hotel_id, _, rating, tags in city_listings or listings:
            matched = sorted(set(requested_tags) & set(tags))
            score = round(
                3 * bool(city_listings) + 0.7 * len(matched) + 0.4 * (rating - 7), 3
            )
            scored.append((line_no, hotel_id, score, matched))
        scored.sort(key=lambda hit: (-hit[2], hit[0]))
        rows += [(search_id, rank, *hit) for rank, hit in enumerate(scored[:k], 1)]
    return rows


def test_ranking_with_many_tags_matches_reference(table, cluster_plans):
    rng = random.Random(0)
    tag_names = [f"perk{n:02}" for n in range(90)]
    cities = ("aldam", "aldam", "aldam", "berg", None)
    ratings = (6.0, 7.0, 7.75, 9.5)

    def sample_tags():
        return [
            name for n, name in enumerate(tag_names[:-1]) if rng.random() < 4 / (n + 4)
        ]

    listings = [
        (n, n % 7 or None, rng.choice(cities), rng.choice(ratings), sample_tags())
        for n in range(200)
    ]
    listings.append((200, 1, "dorp", 6.0, []))
    destinations = ("Aldam", "Berg", "Dorp", "Nowhere", None)
    search_tags = [
        sorted(rng.sample(tag_names[: 10 + n], n % 6)) for n in range(90)
    ] + [tag_names, ["perk00"]] * 5
    searches = [(n, destinations[n % 5], tags) for n, tags in enumerate(search_tags)]
    ranked_df = rank_listings_by_tags(
        table(SEARCH_SCHEMA, searches),
        table(LISTING_SCHEMA, listings),
        k=4,
        front_rows=12,
    )
    assert_same_rows(ranked_df, reference_ranking(searches, listings, 4))


def test_pruning_keeps_only_rarest_tags_as_anchors(table):
    schema = f"{HITS_SCHEMA}, city string, wanted array<string>, edge_rating float, edge_id bigint"
    requested_tags = ["bar", "pool", "spa"]
    # The queries' lowest-ranked hits match three, two and one of the requested tags, respectively.
    initial_results = [
        (
            query_id,
            [{"cost": -score, "item_id": 5, "score": score}],
            "aldam",
            requested_tags,
            7.0,
            9,
        )
        for query_id, score in enumerate([5.1, 4.4, 3.7])
    ]
    postings_df = table(
        "anchor array<string>",
        [(["aldam", tag],) for tag in [*requested_tags, "bar", "bar", "pool"]],
    )
    anchors_df = find_unpruned_anchors(
        table(schema, initial_results), postings_df
    ).selectExpr("query_id", "anchor[1]")
    assert to_sorted_tuples(anchors_df) == [(1, "spa"), (2, "pool"), (2, "spa")]


def test_empty_listings_return_no_results(table):
    assert (
        rank_listings_by_tags(
            table(SEARCH_SCHEMA, [(1, None, ["spa"])]), table(LISTING_SCHEMA, []), k=3
        ).count()
        == 0
    )


def test_built_in_rules_reproduce_built_in_ranking(spark, sample_dir):
    log_df, lexicon_df = read_tables(spark, sample_dir, "search_log", "lexicon")
    listing_rules_df = built_in_rules(spark, "index")
    query_rules_df = built_in_rules(spark, "searches")
    listings_df = load_domestic_listings(spark, sample_dir)
    ranked_df = search_by_rules(
        listing_rules_df,
        listings_df,
        log_df,
        lexicon_df,
        10,
        query_rules_df,
        ["hotel_facilities"],
    )
    assert_matches_sql(ranked_df.drop("matched"), sample_dir, "search_topk")


def test_spelling_correction_preserves_custom_amenity(spark, tmp_path):
    (tmp_path / "rules.csv").write_text("rule,kind,phrase\nracket sports,words,padel")
    listings = [
        listing(1, hotel_rating="ThreeStar"),
        listing(2, description="Two padel courts"),
    ]
    texts = ["padel", "paddel", "panel", " "]
    write_rows(
        tmp_path / "log",
        "search_log",
        [dict(search_id=n, query_text=t) for n, t in enumerate(texts)],
    )
    write_rows(tmp_path / "catalog", "hotel_catalog", listings)
    write_rows(tmp_path / "lexicon", "lexicon", [("panel", 900, None, False, None)])
    paths = (
        str(tmp_path / name) for name in ("rules.csv", "log", "catalog", "lexicon")
    )
    assert to_sorted_tuples(search_rules(spark, *paths, k=1, file_format="csv")) == [
        (0, 1, 2, 2, 0.7, ["racket sports"]),
        (1, 1, 2, 2, 0.7, ["racket sports"]),
        (2, 1, 1, 1, 0.2, []),
    ]
