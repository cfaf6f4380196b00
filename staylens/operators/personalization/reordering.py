"""Personalized reranking of search results by the amenities of hotels the user previously clicked."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import amenity_conditions
from staylens.functions.masks import pack_bits
from staylens.operators.catalog.records import current_records
from staylens.operators.personalization.history import (
    to_user_events,
    aggregate_prior_events,
)
from staylens.plans.arrays import as_matrix
from staylens.plans.joins import lookup_join
from staylens.plans.ordering import explode_ranked
from staylens.plans.scratch import materialize
from staylens.plans.sizing import repartition_if_small
from staylens.sources.logs import distinct_impressions, distinct_searches
from staylens.vocabulary import FLAG_NAMES

SHORTLIST_SIZE = 50
# Boost added to the rule score for a perfect match with the user's amenity preferences.
PREFERENCE_WEIGHT = 2.0


def _compute_amenity_preferences(
    search_log: DataFrame, impressions: DataFrame, hotel_flags: DataFrame
) -> DataFrame:
    """Return (search_id, taste) for searches with prior clicks: the fraction of those clicks with each amenity."""
    clicks = impressions.filter("clicked AND user_id IS NOT NULL")
    clicks = distinct_impressions(clicks, "user_id", "hotel_id", "shown_at")
    clicks = lookup_join(clicks, current_records(hotel_flags, "flags"), "hotel_id")
    count_cols = {
        name: F.bit_get("flags", F.lit(bit)).cast("long")
        for bit, name in enumerate(FLAG_NAMES)
    }
    count_cols["clicks"] = F.lit(1).cast("long")
    click_events = to_user_events(
        clicks, "impression_id", F.unix_micros("shown_at"), **count_cols
    )
    searches = distinct_searches(search_log, "user_id", "searched_at")
    totals = aggregate_prior_events(
        searches, [click_events], dict.fromkeys(count_cols, F.sum)
    ).filter("clicks > 0")
    fractions = (F.try_divide(name, "clicks") for name in FLAG_NAMES)
    return totals.select("search_id", F.array(*fractions).alias("taste"))


def _jaccard_similarities(tastes: pa.Array, flags: pa.Array) -> pa.Array:
    """Compute the Jaccard similarity of each preference vector with each of its candidates' amenity bitmasks."""
    row_indices = flags.value_parent_indices().to_numpy()
    masks = flags.flatten().to_numpy()
    (intersection, amenity_counts), weight_sums = np.zeros((2, len(masks))), np.zeros(
        len(tastes)
    )
    for bit, weights in enumerate(as_matrix(tastes).T):
        has_amenity = masks >> bit & 1
        intersection += weights[row_indices] * has_amenity
        amenity_counts += has_amenity
        weight_sums += weights
    union = weight_sums[row_indices] + amenity_counts - intersection
    return pa.ListArray.from_arrays(
        flags.offsets, intersection / np.where(union > 0, union, 1)
    )


def _rerank_top_k(k: int) -> Column:
    """Return the top `k` hotels in `best` after boosting their scores by similarity to `taste`, if present."""

    def apply_boost(hit: Column, similarity: Column) -> Column:
        return hit.withField("cost", hit["cost"] - PREFERENCE_WEIGHT * similarity)

    preferences = F.coalesce("taste", F.array_repeat(F.lit(0.0), len(FLAG_NAMES)))
    similarities = F.arrow_udf(_jaccard_similarities, "array<double>")(
        preferences, F.col("best.flags")
    )
    return F.slice(F.sort_array(F.zip_with("best", similarities, apply_boost)), 1, k)


def personalize(
    shortlists: DataFrame,
    search_log: DataFrame,
    impressions: DataFrame,
    catalog: DataFrame,
    k: int,
    searches: DataFrame | None = None,
) -> DataFrame:
    """Rerank each (search_id, best) shortlist by the user's amenity preferences and return the top `k`.

    The boost is proportional to the Jaccard similarity of amenity sets, with fractional user weights.
    Only clicks on impressions strictly before the search count; without any, rule scores are unchanged.
    Shortlists shared by many searches may use another join key, which `searches` maps each search_id to.
    Shortlists are replicated per search only after the last shuffle.
    """
    flags = pack_bits(amenity_conditions("hotel_facilities").values()).alias("flags")
    hotel_flags = materialize(
        repartition_if_small(catalog, "line_no").select("line_no", "hotel_code", flags)
    )
    join_keys = shortlists.drop("best").columns
    hits = lookup_join(
        explode_ranked(shortlists, "best", "rule_place"),
        hotel_flags.drop("hotel_code"),
        "line_no",
    )
    hit = F.struct(
        (-F.col("score")).alias("cost"), "line_no", "rule_place", "hotel_id", "flags"
    )
    candidate_lists = (
        hits.repartition(*join_keys)
        .groupBy(*join_keys)
        .agg(F.sort_array(F.collect_list(hit)).alias("best"))
    )

    searches = (
        shortlists.select(*join_keys).distinct() if searches is None else searches
    )
    search_preferences = repartition_if_small(
        searches.join(
            _compute_amenity_preferences(search_log, impressions, hotel_flags),
            "search_id",
            "left",
        )
    )
    reranked = lookup_join(search_preferences, candidate_lists, join_keys).select(
        "search_id",
        F.col("taste").isNotNull().alias("personalized"),
        F.posexplode(_rerank_top_k(k)),
    )
    return reranked.select(
        "search_id",
        (F.col("pos") + 1).alias("place"),
        "personalized",
        *(f"col.{name}" for name in ("line_no", "hotel_id", "rule_place")),
        (0.0 - F.col("col.cost")).alias("score"),
    )
