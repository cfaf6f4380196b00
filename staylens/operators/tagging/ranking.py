"""Exact top-k ranking by rule score for a tag vocabulary of any size.

With hundreds of tags nearly every listing has a unique profile, so no fixed shortlist serves all intents.
A first pass therefore scores each distinct intent against its city's top-rated listings. The k-th hit sets a
threshold, which determines how many of the intent's tags a remaining listing needs in order to outrank it.
If that exceeds the intent's tag count, the result is final. If a listing needs m of w tags, it must have one
of the w - m + 1 rarest, so the second pass scores only those listings (prefix filtering).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.search.rules import (
    AMENITY_WEIGHT,
    GLOBAL_SCOPE,
    explode_scopes,
    rule_score,
)
from staylens.operators.tagging.containment import tag_bitmaps
from staylens.plans.joins import lookup_join
from staylens.plans.ordering import merge_ranked, top_per_group
from staylens.plans.parallel import run_concurrently
from staylens.plans.scratch import materialize
from staylens.plans.tiles import build_hits_table, search_in_tiles

FIRST_PASS_ROWS = 1_000
SCORE_DECIMALS = 3
INTENT_KEYS = ["city", "wanted"]


def _score(overlap: Column, rating_col: str) -> Column:
    return rule_score(F.col("city") != GLOBAL_SCOPE, overlap, F.col(rating_col))


def _top_k_in_tile(k: int, wishes: pa.Table, offers: pa.Table) -> pa.Table:
    offers, num_hits = offers.sort_by("item_id"), min(k, len(offers))
    base_scores = offers["base"].to_numpy()
    top_indices = []
    top_scores = []
    for bitmaps in tag_bitmaps(wishes, offers):
        overlap = np.unpackbits(bitmaps, axis=1, count=len(offers)).sum(axis=0)
        scores = np.round(base_scores + AMENITY_WEIGHT * overlap, SCORE_DECIMALS)
        candidate_indices = np.flatnonzero(
            scores >= np.partition(scores, -num_hits)[-num_hits]
        )
        top_indices.append(
            candidate_indices[
                np.argsort(-scores[candidate_indices], kind="stable")[:num_hits]
            ]
        )
        top_scores.append(scores[top_indices[-1]])
    item_ids = offers["item_id"].to_numpy()[np.concatenate(top_indices)]
    counts = np.full(len(wishes), num_hits)
    return build_hits_table(
        wishes["query_id"], counts, item_ids, np.concatenate(top_scores), SCORE_DECIMALS
    )


def _build_inverted_index(df: DataFrame, tags_col: str) -> DataFrame:
    """Explode to one row per tag, keyed by an `anchor` of [city, tag]."""
    return df.withColumn("anchor", F.explode(tags_col)).withColumn(
        "anchor", F.array("city", "anchor")
    )


def find_unpruned_anchors(
    first_pass_results: DataFrame, inverted_index: DataFrame
) -> DataFrame:
    """Return (query_id, wanted, anchor) for anchors that may hold a listing outranking the intent's last hit.

    `first_pass_results` has each intent's `hits`, and the `edge_rating` and `edge_id` of the last listing
    covered by the first pass. `inverted_index` has one row per remaining listing and anchor.
    """
    last_hit = F.element_at("hits", -1)

    def can_outrank(_: Column, index: Column) -> Column:
        upper_bound = _score(index + 1, "edge_rating")
        wins_tie = F.col("edge_id") < last_hit["item_id"]
        return (upper_bound > last_hit["score"]) | (
            (upper_bound == last_hit["score"]) & wins_tie
        )

    pending_intents = first_pass_results.withColumn(
        "anchors", F.size(F.filter("wanted", can_outrank))
    ).filter("anchors > 0")
    intent_anchors = _build_inverted_index(
        pending_intents.select("query_id", *INTENT_KEYS, "anchors"), "wanted"
    )
    intent_anchors = lookup_join(
        intent_anchors, inverted_index.groupBy("anchor").count(), "anchor", "left"
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.asc_nulls_first("count"), "anchor")
    )
    rarest_anchors = intent_anchors.withColumn("rarity", rarity_rank).filter(
        "rarity <= anchors"
    )
    return rarest_anchors.select("query_id", "wanted", "anchor")


def _top_k_listings(
    wishes: DataFrame, offers: DataFrame, k: int, front_rows: int
) -> DataFrame:
    """Return (query_id, place, item_id, score) for the intents whose city has candidates."""
    search_tile = partial(_top_k_in_tile, k)
    top_rated = materialize(
        top_per_group(offers, ["city"], [F.desc("rating"), "item_id"], front_rows)
    )
    first_pass_hits = merge_ranked(
        search_in_tiles(wishes, top_rated, "city", search_tile), ["query_id"], "hits", k
    )
    cutoff_rows = top_rated.filter(F.col("place") == front_rows)
    first_pass_results, cutoffs = run_concurrently(
        lambda: materialize(wishes.join(first_pass_hits, "query_id")),
        lambda: materialize(
            cutoff_rows.selectExpr(
                "city", "rating AS edge_rating", "item_id AS edge_id"
            )
        ),
    )
    remaining = lookup_join(offers, cutoffs, "city").filter(
        "rating < edge_rating OR (rating = edge_rating AND item_id > edge_id)"
    )
    inverted_index = _build_inverted_index(remaining, "tags").select(
        "anchor", "item_id", "base", "tags"
    )
    anchored_intents = materialize(
        find_unpruned_anchors(
            lookup_join(first_pass_results, cutoffs, "city"), inverted_index
        )
    )
    all_hits = search_in_tiles(
        anchored_intents, inverted_index, "anchor", search_tile
    ).union(first_pass_results.select("query_id", "hits"))
    # Deduplicate, since a listing is returned once for each of the intent's anchors that it has.
    hits = all_hits.select("query_id", F.inline("hits")).distinct()
    return top_per_group(hits, ["query_id"], ["cost", "item_id"], k).drop("cost")


def rank_listings_by_tags(
    searches: DataFrame, listings: DataFrame, k: int, front_rows: int = FIRST_PASS_ROWS
) -> DataFrame:
    """Return (search_id, place, line_no, hotel_id, score, matched) for each search's top `k` listings.

    Searches are (search_id, destination, wanted), and listings are (line_no, hotel_id, city, rating, tags)
    with a lowercase city. Neither array may be null or contain duplicates. A search falls back to all
    listings if its destination has none. Ties are broken by line number, and `matched` holds the wanted tags
    that the listing has. `front_rows` sets the first-pass size per city and only affects performance.
    """
    listings = materialize(listings)
    candidates = explode_scopes(listings).select(
        "city",
        F.col("line_no").alias("item_id"),
        "rating",
        _score(F.lit(0), "rating").alias("base"),
        "tags",
    )
    known_cities = listings.select(
        F.col("city").alias("destination"), "city"
    ).distinct()
    resolved_searches = lookup_join(
        searches.withColumn("destination", F.lower("destination")),
        known_cities,
        "destination",
        "left",
    )
    resolved_searches = materialize(
        resolved_searches.fillna(GLOBAL_SCOPE, ["city"]).select(
            "search_id", *INTENT_KEYS
        )
    )
    intents = materialize(
        resolved_searches.groupBy(*INTENT_KEYS).agg(
            F.min("search_id").alias("query_id")
        )
    )

    top_listings = _top_k_listings(
        intents, candidates, k, max(front_rows, k)
    ).withColumnRenamed("item_id", "line_no")
    top_listings = lookup_join(
        top_listings.join(intents, "query_id"),
        listings.select("line_no", "hotel_id", "tags"),
        "line_no",
    )
    matched_tags = F.array_intersect("wanted", "tags").alias("matched")
    results = top_listings.select(
        *INTENT_KEYS, "place", "line_no", "hotel_id", "score", matched_tags
    )
    return lookup_join(resolved_searches, results, INTENT_KEYS).drop(*INTENT_KEYS)
