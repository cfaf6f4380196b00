"""Candidate retrieval by city and ranking by rule score.

A search's results depend only on its intent: a destination and a subset of the ten listing amenities.
Each distinct intent is therefore ranked once and the results are joined back to the searches, so the
catalogue-side work does not grow with the log. Intents are scored against their city's listings in tiles,
so the full score matrix is only ever computed block by block inside a task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import amenity_list_mask, rating_score
from staylens.functions.literals import null_to_empty_array
from staylens.functions.masks import names_to_bitmask, count_shared_bits
from staylens.functions.searches import wanted_amenities
from staylens.functions.text import (
    normalize_match_key,
    null_to_empty_string,
    trim_whitespace,
)
from staylens.operators.catalog.records import ranking_columns
from staylens.operators.understanding.destination import Gazetteer
from staylens.operators.understanding.parsing import materialize_corrections
from staylens.operators.understanding.spelling import Speller
from staylens.plans.arrays import row_blocks
from staylens.plans.joins import lookup_join
from staylens.plans.ordering import explode_ranked, merge_ranked, top_per_group
from staylens.plans.parallel import run_concurrently
from staylens.plans.scratch import materialize
from staylens.plans.sizing import limit, repartition_if_small
from staylens.plans.tiles import search_in_tiles
from staylens.vocabulary import LISTING_AMENITIES

# Rule score weights: for a city match, per matched amenity, and per rating point above the baseline.
CITY_WEIGHT = 3.0
AMENITY_WEIGHT = 0.7
RATING_WEIGHT = 0.4
BASELINE_RATING = 7.0

RESULT_COUNT = 10
CANDIDATE_CAP = 200

# Sentinel scope that covers all hotels; it cannot collide with a city name.
GLOBAL_SCOPE = ""
INTENT_KEYS = ["scope", "wanted"]
PROFILE_KEYS = ["city", "rating", "offered"]
CANDIDATE_COLUMNS = ["city", "item_id", "hotel_id", "line_no", "offered", "base"]

# Number of amenities in each possible bitmask.
POPCOUNT_TABLE = np.array(
    [bits.bit_count() for bits in range(1 << len(LISTING_AMENITIES))]
)
# Multiplier on the default tile size, since a listing row here is only a few numbers.
TILE_SCALE = 10
# Maximum number of retrieved hotels that one tile outputs.
RETRIEVED_PER_TILE = 250_000


def rule_score(city_match: Column, overlap: Column, rating: Column) -> Column:
    """Compute a hotel's score for a search, rounded to three decimals."""
    raw_score = (
        F.when(city_match, CITY_WEIGHT).otherwise(0.0)
        + overlap * AMENITY_WEIGHT
        + (rating - BASELINE_RATING) * RATING_WEIGHT
    )
    return F.rint(raw_score * 1000) / 1000


def build_search_intents(located_searches: DataFrame, *keep: str) -> DataFrame:
    """Materialize (search_id, scope, wanted): the destination or `GLOBAL_SCOPE`, and the amenity bitmask."""
    searches = located_searches.withColumn("amenities", wanted_amenities("corrected"))
    wanted_mask = names_to_bitmask("amenities", LISTING_AMENITIES)
    scope = null_to_empty_string("destination")
    return materialize(
        searches.select(
            "search_id", scope.alias("scope"), wanted_mask.alias("wanted"), *keep
        )
    )


def _listing_ranking_features(listings: DataFrame, city: Column) -> DataFrame:
    return repartition_if_small(listings, "line_no").select(
        city.alias("city"),
        "line_no",
        F.col("hotel_code").alias("hotel_id"),
        rating_score("hotel_rating").alias("rating"),
        amenity_list_mask("hotel_facilities").alias("offered"),
    )


def explode_scopes(hotels: DataFrame) -> DataFrame:
    """Emit each row once for its city, if it has one, and once for `GLOBAL_SCOPE`."""
    scopes = F.array_distinct(
        F.array(null_to_empty_string("city"), F.lit(GLOBAL_SCOPE))
    )
    return hotels.withColumn("city", F.explode(scopes))


def _intent_score(offered_mask: Column, rating: Column) -> Column:
    return rule_score(
        F.col("city") != GLOBAL_SCOPE,
        count_shared_bits(offered_mask, F.col("wanted")),
        rating,
    )


def top_listings_per_profile(hotels: DataFrame, k: int) -> DataFrame:
    """Return the first `k` listings of each profile (rating and amenity set), per city and globally.

    Listings with the same profile always score the same and ties are broken by line number, so later ones
    cannot reach the top `k`. A city has at most 6 x 1,024 profiles, regardless of its listing count.
    `hotels` has the columns city (lowercase), line_no, hotel_id, rating and offered (amenity bitmask).
    """
    return (
        top_per_group(explode_scopes(hotels), PROFILE_KEYS, ["line_no"], k)
        .groupBy(*PROFILE_KEYS)
        .agg(
            F.min("line_no").alias("first_line"),
            F.sort_array(F.collect_list(F.struct("line_no", "hotel_id"))).alias(
                "hotels"
            ),
        )
    )


def shortlists(listings: DataFrame, k: int) -> DataFrame:
    """Apply `top_listings_per_profile` to a catalogue's listings."""
    return top_listings_per_profile(
        _listing_ranking_features(listings, normalize_match_key("city_name")), k
    )


def _resolve_intent_cities(
    wishes: DataFrame, offers: DataFrame, *keep: str
) -> DataFrame:
    """Materialize the distinct intents with their matching `city` (case-insensitive), else `GLOBAL_SCOPE`."""
    intents = wishes.select(*INTENT_KEYS, *keep).distinct()
    intents = intents.join(
        offers.select("city").distinct(), F.lower("scope") == F.col("city"), "left"
    )
    return materialize(
        intents.fillna(GLOBAL_SCOPE, ["city"]).withColumn(
            "query_id", F.xxhash64(*INTENT_KEYS, *keep)
        )
    )


def _base_score() -> Column:
    return rule_score(F.col("city") != GLOBAL_SCOPE, F.lit(0), F.col("rating")).alias(
        "base"
    )


def _top_k_candidates(
    wanted_masks: np.ndarray, offers: pa.Table, k: int, once: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and scores of each mask's top `k` candidates; `once` deduplicates by hotel."""
    num_rows = len(offers)
    line_order = offers["line_no"].to_numpy().argsort(kind="stable")
    # Pack the sort key into one integer: the negated score in thousandths, then the line number's rank.
    base_keys = (
        line_order.argsort()
        - np.rint(offers["base"].to_numpy() * 1000).astype(np.int64) * num_rows
    )
    offered_masks = offers["offered"].to_numpy()
    overlap_bonus = POPCOUNT_TABLE * round(AMENITY_WEIGHT * 1000) * num_rows
    if once:
        hotel_order = (hotel_ids := offers["hotel_id"].to_numpy()).argsort()
        base_keys = base_keys[hotel_order]
        offered_masks = offered_masks[hotel_order]
        group_starts = np.unique(hotel_ids[hotel_order], return_index=True)[1]
    top_keys = []
    for block in row_blocks(len(wanted_masks), num_rows):
        sort_keys = base_keys - overlap_bonus[wanted_masks[block, None] & offered_masks]
        sort_keys = (
            np.minimum.reduceat(sort_keys, group_starts, axis=1) if once else sort_keys
        )
        top_keys.append(
            np.sort(np.partition(sort_keys, min(k, sort_keys.shape[1]) - 1)[:, :k])
        )
    costs, line_ranks = np.divmod(np.vstack(top_keys), num_rows)
    return line_order[line_ranks], -costs / 1000


def _top_k_in_tile(k: int, wishes: pa.Table, offers: pa.Table) -> pa.Table:
    rows, scores = _top_k_candidates(wishes["wanted"].to_numpy(), offers, k, once=False)
    id_columns = {
        name: offers[name].combine_chunks().take(rows.ravel())
        for name in ("line_no", "hotel_id")
    }
    hits = pa.record_batch(
        {"cost": -scores.ravel(), **id_columns, "score": scores.ravel()}
    ).to_struct_array()
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return wishes.select(INTENT_KEYS).append_column(
        "best", pa.ListArray.from_arrays(offsets, hits)
    )


def top_hotels_per_intent(wishes: DataFrame, profiles: DataFrame, k: int) -> DataFrame:
    """Return (scope, wanted, best): the top `k` hotels in the city (case-insensitive), else globally."""
    candidates = profiles.select(
        "city", "offered", _base_score(), F.inline(F.slice("hotels", 1, k))
    )
    candidates, hotel_id_type = (
        candidates.withColumn("item_id", F.col("line_no")),
        dict(candidates.dtypes)["hotel_id"],
    )
    hit_type = (
        f"struct<cost:double, line_no:bigint, hotel_id:{hotel_id_type}, score:double>"
    )
    partial_results = search_in_tiles(
        _resolve_intent_cities(wishes, profiles),
        candidates,
        "city",
        partial(_top_k_in_tile, k),
        TILE_SCALE * limit(profiles, "tileRows"),
        schema=f"scope string, wanted int, best array<{hit_type}>",
    )
    return merge_ranked(partial_results, INTENT_KEYS, "best", k)


def top_hotels_per_search(wishes: DataFrame, profiles: DataFrame, k: int) -> DataFrame:
    """Replace each search's intent columns with its `best` hotels; a search without candidates gets none."""
    return lookup_join(
        wishes, top_hotels_per_intent(wishes, profiles, k), INTENT_KEYS
    ).drop(*INTENT_KEYS)


def _prune_candidates_in_tile(k: int, wishes: pa.Table, offers: pa.Table) -> pa.Table:
    rows, _ = _top_k_candidates(
        np.unique(wishes["wanted"].to_numpy()), offers, k, once=True
    )
    return offers.select(CANDIDATE_COLUMNS).take(
        np.flatnonzero(np.bincount(rows.ravel()))
    )


def _retrieve_in_tile(
    k: int, carried: list[str], wishes: pa.Table, offers: pa.Table
) -> pa.Table:
    unique_masks, mask_indices = np.unique(
        wishes["wanted"].to_numpy(), return_inverse=True
    )
    rows = _top_k_candidates(unique_masks, offers, k, once=True)[0][mask_indices]
    intent_indices, ranks = np.indices(rows.shape, np.int32).reshape(2, -1)
    retrieved = (
        wishes.select(carried)
        .take(intent_indices)
        .append_column("rule_place", [ranks + 1])
    )
    for name in ("hotel_id", "details"):
        retrieved = retrieved.append_column(name, offers[name].take(rows.ravel()))
    return retrieved


def retrieve_hotels(
    wishes: DataFrame,
    listings: DataFrame,
    k: int,
    details: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return (scope, wanted, rule_place, hotel_id): the top `k` distinct hotels, ranked by their best listing.

    Rows also include the intents' `keep` columns and the hotel's `details` columns, which avoids a later
    join. A first tiled pass prunes each city to the listings that at least one intent could retrieve.
    """
    features = explode_scopes(
        _listing_ranking_features(
            listings.filter("hotel_code IS NOT NULL"), normalize_match_key("city_name")
        )
    )
    deduplicated = features.groupBy(*PROFILE_KEYS, "hotel_id").agg(
        F.min("line_no").alias("line_no")
    )
    candidates = top_per_group(deduplicated, PROFILE_KEYS, ["line_no"], k).withColumn(
        "item_id", F.col("hotel_id")
    )
    candidates = materialize(
        candidates.select("*", _base_score()).select(*CANDIDATE_COLUMNS)
    )
    intents = _resolve_intent_cities(wishes, candidates, *keep)
    tile_rows = TILE_SCALE * limit(candidates, "tileRows")
    pruned = search_in_tiles(
        intents,
        candidates,
        "city",
        partial(_prune_candidates_in_tile, k),
        tile_rows,
        schema=candidates.schema.toDDL(),
    )
    nested_details = details.select(
        "hotel_id", F.struct(*details.drop("hotel_id").columns).alias("details")
    )
    fields = [
        *intents.select(*INTENT_KEYS, *keep).dtypes,
        ("rule_place", "int"),
        *nested_details.dtypes,
    ]
    retrieved = search_in_tiles(
        intents,
        materialize(pruned.join(nested_details, "hotel_id", "left")),
        "city",
        partial(_retrieve_in_tile, k, [*INTENT_KEYS, *keep]),
        whole=True,
        schema=", ".join(map(" ".join, fields)),
        lane_rows=RETRIEVED_PER_TILE // max(k, 1) + 1,
    )
    return retrieved.select(*INTENT_KEYS, *keep, "rule_place", "hotel_id", "details.*")


def rank_capped_candidates(
    wishes: DataFrame, listings: DataFrame, cap: int
) -> DataFrame:
    """Return (scope, wanted, line_nos, scores), ranking the first `cap` listings with an exact city match."""
    capped = top_per_group(
        explode_scopes(
            _listing_ranking_features(listings, trim_whitespace("city_name"))
        ),
        ["city"],
        ["line_no"],
        cap,
    )
    candidates = capped.groupBy("city").agg(
        F.collect_list(F.struct("line_no", "rating", "offered")).alias("hotels")
    )
    intents = repartition_if_small(wishes.select(*INTENT_KEYS).distinct())
    hits = F.transform(
        "hotels",
        lambda hotel: F.struct(
            (-_intent_score(hotel["offered"], hotel["rating"])).alias("cost"),
            hotel["line_no"].alias("line_no"),
        ),
    )
    joined = intents.join(candidates, F.col("scope") == F.col("city"))
    return joined.withColumn("ranked", F.sort_array(hits)).select(
        *INTENT_KEYS,
        F.col("ranked.line_no").alias("line_nos"),
        F.transform("ranked.cost", lambda cost: -cost).alias("scores"),
    )


@dataclass(frozen=True)
class SearchEngine:
    """Speller, gazetteer and listing profiles for running searches, built once from the catalogue and lexicon."""

    speller: Speller
    cities: Gazetteer
    kinds: DataFrame
    k: int

    @classmethod
    def of(
        cls, listings: DataFrame, speller: Speller, k: int = RESULT_COUNT
    ) -> "SearchEngine":
        """Build the engine in a single catalogue scan by deriving the cities from the shortlists."""
        profiles = materialize(shortlists(listings, k))
        return cls(
            speller,
            Gazetteer.of(profiles.withColumnRenamed("city", "city_name")),
            profiles,
            k,
        )

    def best_lists(self, log: DataFrame) -> DataFrame:
        """Return (search_id, best): each non-blank search's top hotels as a ranked array."""
        return self.lists_for(materialize_corrections(log, self.speller))

    def shared_lists(self, log: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return `best_lists` in normalized form: each search's intent, and each distinct intent's top hotels."""
        located_searches = self.cities.with_destination(
            materialize_corrections(log, self.speller), "corrected"
        )
        intents = build_search_intents(located_searches)
        return intents, top_hotels_per_intent(intents, self.kinds, self.k)

    def lists_for(self, corrected_searches: DataFrame) -> DataFrame:
        """Return `best_lists` for searches that are already spell-corrected."""
        intents = build_search_intents(
            self.cities.with_destination(corrected_searches, "corrected")
        )
        return top_hotels_per_search(intents, self.kinds, self.k)

    def answer(self, log: DataFrame) -> DataFrame:
        """Return (search_id, place, line_no, hotel_id, score) for each non-blank search's top hotels."""
        return explode_ranked(self.best_lists(log), "best").drop("cost")


def search(
    log: DataFrame, listings: DataFrame, lexicon: DataFrame, k: int = RESULT_COUNT
) -> DataFrame:
    """Clean and parse a table of (search_id, query_text), and return each search's top `k` listings."""
    speller = Speller.of(lexicon)
    engine, corrected_searches = run_concurrently(
        lambda: SearchEngine.of(listings, speller, k),
        lambda: materialize_corrections(log, speller),
    )
    return explode_ranked(engine.lists_for(corrected_searches), "best").drop("cost")


def exact_capped_results(
    wishes: DataFrame, listings: DataFrame, cap: int = CANDIDATE_CAP
) -> DataFrame:
    """Run each search like a keyword index: exact city match, candidates capped before scoring, no fallback."""
    results = lookup_join(
        wishes, rank_capped_candidates(wishes, listings, cap), INTENT_KEYS, "left"
    )
    return results.select(
        "search_id",
        F.nullif(F.col("scope"), F.lit(GLOBAL_SCOPE)).alias("destination"),
        F.size(null_to_empty_array("line_nos")).alias("candidates"),
        null_to_empty_array("line_nos").alias("line_nos"),
        null_to_empty_array("scores").alias("scores"),
    )


def compute_cap_loss(
    wishes: DataFrame,
    listings: DataFrame,
    k: int = RESULT_COUNT,
    cap: int = CANDIDATE_CAP,
) -> DataFrame:
    """Compute the recall of the capped results against the true top `k`, per destination."""
    comparison = (
        wishes.groupBy(*INTENT_KEYS)
        .count()
        .join(
            top_hotels_per_intent(wishes, materialize(shortlists(listings, k)), k),
            INTENT_KEYS,
            "left",
        )
        .join(rank_capped_candidates(wishes, listings, cap), INTENT_KEYS, "left")
    )
    true_top_k = null_to_empty_array("best.line_no")
    capped_top_k = F.slice(null_to_empty_array("line_nos"), 1, k)
    search_count = F.col("count")
    totals = comparison.groupBy(F.col("scope").alias("destination")).agg(
        F.sum(search_count).alias("searches"),
        F.sum(F.when(F.col("line_nos").isNull(), search_count).otherwise(0)).alias(
            "empty_searches"
        ),
        F.sum(search_count * F.size(true_top_k)).alias("best_results"),
        F.sum(search_count * F.size(F.array_intersect(true_top_k, capped_top_k))).alias(
            "kept_results"
        ),
    )
    return totals.withColumn("recall", F.try_divide("kept_results", "best_results"))


def with_hotel_details(results: DataFrame, listings: DataFrame) -> DataFrame:
    """Enrich each hit with the listing columns shown on a results page."""
    details = listings.select(
        "line_no",
        trim_whitespace("hotel_name").alias("name"),
        trim_whitespace("city_name").alias("city"),
        trim_whitespace("address").alias("address"),
        *ranking_columns(),
    )
    return lookup_join(results, details, "line_no").select(
        *results.columns, *details.columns[1:]
    )
