"""Tests for rule-based training pair sampling against a set-based reference and built-in matcher counts."""

import random
from collections import Counter, defaultdict

from staylens.operators.tagging.pairs import tagged_pairs
from staylens.operators.tagging.queries import vocabulary_pairs
from tests.support import run_sql, to_sorted_tuples

REQUEST_SCHEMA = "request_id bigint, budget_tier string, amenity_req array<string>"
LISTING_SCHEMA = "line_no bigint, hotel_id bigint, rating_num int, tags array<string>"
RATING_RANGES = {"ANY": (0, 5), "TOP": (4, 5)}


def collect_sampled_lines(pairs_df):
    """Map (request_id, label) to line numbers in draw order, asserting that draws are consecutive from 1."""
    samples = defaultdict(list)
    for request_id, label, draw, line_no in to_sorted_tuples(
        pairs_df.select("request_id", "label", "draw", "line_no")
    ):
        samples[request_id, label].append(line_no)
        assert draw == len(samples[request_id, label])
    return samples


def test_samples_with_many_amenities_are_complete_and_from_reference_pools(
    table, cluster_plans
):
    rng = random.Random(0)
    amenity_names = [f"perk{n}" for n in range(90)]
    # Skew the data: one hotel has a third of the listings, and only lines 1 and 2 lack the "roof" tag.
    listings = [
        (
            n,
            n if n % 3 else 0,
            n % 6,
            rng.sample(amenity_names, 30) + ["roof"] * (n not in (1, 2)),
        )
        for n in range(75)
    ]
    listings += [
        (80, None, 5, ["roof", "moat"]),
        (81, None, None, None),
        (82, 5, 0, ["TOP"]),
    ]
    requests = [
        (rng.choice(list(RATING_RANGES)), rng.sample(amenity_names, n % 5))
        for n in range(25)
    ]
    requests += [
        ("ANY", ["roof"]),
        ("TOP", ["moat"]),
        ("TOP", ["TOP"]),
        ("ANY", None),
        ("ANY", ["unheard"]),
    ]
    requests += [
        (None, []),
        ("OTHER", []),
        ("TOP", ["perk1"]),
        ("TOP", ["perk1", None, "perk1"]),
    ]
    requests_df = table(
        REQUEST_SCHEMA, [(n, *request) for n, request in enumerate(requests)]
    )
    samples = collect_sampled_lines(
        tagged_pairs(
            requests_df, table(LISTING_SCHEMA, listings), RATING_RANGES, stretch_rows=40
        )
    )

    for request_id, (tier, amenities) in enumerate(requests):
        required_tags, (min_rating, max_rating) = set(amenities or ()) - {
            None
        }, RATING_RANGES.get(tier, (1, 0))
        matches = {
            line_no: hotel_id
            for line_no, hotel_id, rating, tags in listings
            if rating in range(min_rating, max_rating + 1)
            and required_tags <= set(tags or ())
        }
        negatives = {
            line_no
            for line_no, hotel_id, _, _ in listings
            if matches and hotel_id not in matches.values()
        }
        for label, pool, max_samples in ((1, set(matches), 2), (0, negatives, 4)):
            lines = samples[request_id, label]
            assert set(lines) <= pool and len(lines) == len(set(lines)) == min(
                max_samples, len(pool)
            )
    assert (
        sorted(samples[25, 0]) == [1, 2]
        and samples[26, 1] == [80]
        and samples[28, 0] == []
    )
    assert (samples[32, 0], samples[32, 1]) == (samples[33, 0], samples[33, 1])


def test_requests_with_same_pools_sample_uniformly(table):
    amenity_names = [f"perk{n}" for n in range(500)]
    listings_df = table(
        LISTING_SCHEMA, [(n, n, 3, amenity_names if n < 10 else []) for n in range(20)]
    )
    requests_df = table(
        REQUEST_SCHEMA, [(n, "ANY", [name]) for n, name in enumerate(amenity_names)]
    )
    samples = collect_sampled_lines(
        tagged_pairs(requests_df, listings_df, RATING_RANGES)
    )
    sample_counts = Counter(line_no for lines in samples.values() for line_no in lines)
    assert all(60 < sample_counts[line_no] < 140 for line_no in range(10))
    assert all(140 < sample_counts[line_no] < 260 for line_no in range(10, 20))


def test_empty_catalog_returns_no_pairs(table):
    assert (
        to_sorted_tuples(
            tagged_pairs(
                table(REQUEST_SCHEMA, [(1, "ANY", [])]),
                table(LISTING_SCHEMA, []),
                RATING_RANGES,
            )
        )
        == []
    )


def test_built_in_rules_reproduce_built_in_pair_counts(spark, sample_dir):
    samples = collect_sampled_lines(vocabulary_pairs(spark, sample_dir))
    sql = "SELECT request_id, matches, negative_pool FROM request_match_counts WHERE matches > 0"
    expected = {
        (request_id, label): min(max_samples, pool_size)
        for request_id, num_matches, num_negatives in to_sorted_tuples(
            run_sql(sample_dir, sql)
        )
        for label, max_samples, pool_size in (
            (1, 2, num_matches),
            (0, 4, num_negatives),
        )
        if pool_size
    }
    assert {key: len(lines) for key, lines in samples.items()} == expected
