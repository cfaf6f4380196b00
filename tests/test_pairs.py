"""Test synthetic requests and training pair sampling."""

import pytest
from staylens.operators.towers import queries
from staylens.sources.tables import read_table
from staylens.vocabulary import FLAG_NAMES, TIER_RATING_RANGES
from tests.support import to_sorted_tuples

ALL_AMENITIES_TEXT = ", ".join(FLAG_NAMES).replace("_", " ") + ", pet"


def test_random_split_holds_out_a_quarter_for_validation(spark, awkward_dir):
    fold_counts = (
        queries.request_split_random(spark, awkward_dir).groupBy("fold").count()
    )
    assert to_sorted_tuples(fold_counts) == [("train", 112), ("validation", 38)]


def satisfies_constraints(item, tier, amenities):
    min_rating, max_rating = TIER_RATING_RANGES.get(tier, (1, 0))
    return min_rating <= item["rating_num"] <= max_rating and all(
        item.get(f"amenity_{name}") for name in amenities
    )
