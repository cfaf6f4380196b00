"""Labelled request-listing pairs for a vocabulary of any size, with configurable rating bands per tier.

A budget tier is treated as an extra tag on the listings in its rating band. Listings are randomly permuted
once into a ring. Each distinct intent scans the ring from a random offset, in exponentially growing batches,
until it has enough samples, so its cost depends on how rare its matches or non-matches are. Only an intent
with too few of them scans the whole ring, in which case it gets all of them.
"""

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.chance import random_int_below, ticket, splitmix64_sequences
from staylens.functions.listings import rating_number
from staylens.functions.literals import null_to_empty_array
from staylens.operators.tagging.containment import tag_bitmaps, with_rarest_tag
from staylens.operators.tagging.rules import RuleBook
from staylens.operators.towers.pairs import (
    NEGATIVES,
    POSITIVES,
    REQUEST_COLUMNS,
    write_pairs,
)
from staylens.plans.joins import lookup_join
from staylens.plans.ordering import with_global_row_number, top_per_group, repeat_rows
from staylens.plans.parallel import run_concurrently
from staylens.plans.scratch import materialize
from staylens.plans.tiles import search_in_tiles
from staylens.vocabulary import SEED, TIER_RATING_RANGES

Bands = Mapping[str, Sequence[int]]

# When sampling positives, each step scans a segment of about this many listings.
SEGMENT_ROWS = 20_000
# Each batch of steps is this many times as large as the previous one.
GROWTH_FACTOR = 32
# When sampling negatives, each step probes one listing, and the first batch has this many steps per sample.
STEPS_PER_NEGATIVE = 4
# Hotels with more distinct tag sets than this are searched in tiles to avoid task skew.
DENSE_LISTING_THRESHOLD = 16

SAMPLE_COLUMNS = ["query_id", "step", "ticket", "line_no"]
SAMPLE_SCHEMA = ", ".join(f"{name} bigint" for name in SAMPLE_COLUMNS)


def _merge_tags(amenities: Column, tiers: Column) -> Column:
    """Return the sorted union of both arrays, prefixed so that a rule and a tier of the same name don't collide."""

    def add_prefix(names: Column, prefix: str) -> Column:
        return F.transform(
            F.array_compact(names), lambda name: F.concat(F.lit(prefix), name)
        )

    return F.sort_array(
        F.array_union(add_prefix(amenities, "rule:"), add_prefix(tiers, "tier:"))
    )


def _build_sampling_ring(listings: DataFrame, bands: Bands, seed: int) -> DataFrame:
    """Return (line_no, hotel, tags, lot, position). `hotel` wraps the id in a struct to make joins null-safe."""
    tiers = F.array(
        *(
            F.when(F.col("rating_num").between(*band), tier)
            for tier, band in bands.items()
        )
    )
    candidates = listings.select(
        "line_no",
        F.struct("hotel_id").alias("hotel"),
        _merge_tags(null_to_empty_array("tags"), tiers.cast("array<string>")).alias(
            "tags"
        ),
        ticket("listing", seed, "line_no").alias("lot"),
    )
    return with_global_row_number(candidates, ["lot", "line_no"], "position")


def _sample_from_ring(
    wishes: DataFrame,
    probe: Callable[[DataFrame], DataFrame],
    count: int,
    max_steps: int,
    batch_size: int,
) -> DataFrame:
    """Return each intent's first `count` samples within `max_steps` steps, numbered by `draw`.

    `probe` takes one row per intent and `step`, and returns the samples at those steps as `SAMPLE_COLUMNS`.
    """
    samples = wishes.sparkSession.createDataFrame(
        [], f"{SAMPLE_SCHEMA}, draw int"
    ).limit(0)
    offset = 0
    while count > 0 and offset < max_steps:
        if offset:
            wishes = materialize(
                wishes.join(
                    samples.filter(F.col("draw") == count), "query_id", "left_anti"
                )
            )
            if wishes.isEmpty():
                break
        steps = repeat_rows(wishes, F.lit(min(batch_size, max_steps - offset)), "step")
        combined = probe(steps.withColumn("step", F.col("step") + offset)).unionByName(
            samples.drop("draw")
        )
        samples = materialize(
            top_per_group(combined, ["query_id"], SAMPLE_COLUMNS[1:], count, "draw")
        )
        offset = offset + batch_size
        batch_size = batch_size * GROWTH_FACTOR
    return samples


def _sample_matches_in_tile(count: int, wishes: pa.Table, offers: pa.Table) -> pa.Table:
    """Return each intent's `count` matches with the lowest random keys. Keys are generated per intent."""
    line_nos = offers["item_id"].to_numpy()
    listing_seeds = offers["lot"].to_numpy()
    samples = []
    intents = wishes.select(["query_id", "step", "lot"]).to_pylist()
    for intent, bitmaps in zip(intents, tag_bitmaps(wishes, offers), strict=True):
        match_indices = np.flatnonzero(
            np.unpackbits(np.bitwise_and.reduce(bitmaps)).view(bool)
        )
        random_keys = (
            splitmix64_sequences(listing_seeds[match_indices] ^ intent["lot"], 1)
            .ravel()
            .view(np.int64)
        )
        selected = (
            np.argpartition(random_keys, count)[:count]
            if len(random_keys) > count
            else range(len(random_keys))
        )
        samples += [
            (
                intent["query_id"],
                intent["step"],
                random_keys[i],
                line_nos[match_indices[i]],
            )
            for i in selected
        ]
    return pa.table(
        list(np.array(samples, np.int64).reshape(-1, len(SAMPLE_COLUMNS)).T),
        SAMPLE_COLUMNS,
    )


def _sample_positives(
    wishes: DataFrame, ring: DataFrame, num_segments: int, count: int
) -> DataFrame:
    """Sample matching listings, checking only those in each segment that have the intent's rarest tag."""

    def bucket_key(position: Column) -> Column:
        return F.array("anchor", F.pmod(position, F.lit(num_segments)).cast("string"))

    inverted_index = ring.withColumn("anchor", F.explode("tags")).select(
        bucket_key(F.col("position")).alias("file"),
        F.col("line_no").alias("item_id"),
        "lot",
        "tags",
    )

    def probe(steps: DataFrame) -> DataFrame:
        segment = random_int_below(num_segments, "stretch", SEED, "lot") + F.col("step")
        keyed_steps = steps.withColumn("file", bucket_key(segment))
        return search_in_tiles(
            keyed_steps,
            inverted_index,
            "file",
            partial(_sample_matches_in_tile, count),
            schema=SAMPLE_SCHEMA,
        )

    listing_tags = ring.selectExpr("tags", "1 AS matches", "line_no AS first_line_no")
    return _sample_from_ring(
        with_rarest_tag(wishes, listing_tags), probe, count, num_segments, 1
    )


def _next_prime(number: int) -> int:
    candidates = itertools.count(max(number + 1, 2))
    return next(
        n
        for n in candidates
        if all(n % factor for factor in range(2, math.isqrt(n) + 1))
    )


def _sample_negatives(
    wishes: DataFrame, ring: DataFrame, num_listings: int, count: int
) -> DataFrame:
    """Sample non-matching listings by probing the ring, excluding hotels that have any matching listing.

    Each intent uses its own random stride. The ring is padded to a prime length, so any stride visits
    every position exactly once.
    """
    ring_length = _next_prime(num_listings)
    tag_sets = materialize(
        ring.groupBy("hotel", "tags").agg(F.min("line_no").alias("item_id"))
    )
    skewed_hotels = materialize(
        tag_sets.groupBy("hotel")
        .count()
        .filter(F.col("count") > DENSE_LISTING_THRESHOLD)
    )
    has_skew = not skewed_hotels.isEmpty()
    unskewed_tag_sets = lookup_join(
        tag_sets, skewed_hotels, "hotel", "left_anti"
    ).selectExpr("hotel AS offering", "tags")
    match_condition = (F.col("hotel") == F.col("offering")) & (
        F.size(F.array_except("wanted", "tags")) == 0
    )

    def match_skewed_hotels(probed: DataFrame) -> DataFrame:
        skewed_probes = lookup_join(
            probed, skewed_hotels, "hotel", "left_semi"
        ).dropDuplicates(["query_id", "hotel"])
        skewed_tag_sets = lookup_join(
            tag_sets, skewed_hotels, "hotel", "left_semi"
        ).withColumn("lot", F.col("item_id"))
        matched = search_in_tiles(
            skewed_probes,
            skewed_tag_sets,
            "hotel",
            partial(_sample_matches_in_tile, 1),
            schema=SAMPLE_SCHEMA,
        )
        hotels = skewed_tag_sets.selectExpr("item_id AS line_no", "hotel")
        return lookup_join(matched, hotels, "line_no").select("query_id", "hotel")

    def probe(steps: DataFrame) -> DataFrame:
        offset = F.col("step").cast("decimal(18)") * (
            random_int_below(ring_length - 1, "leap", SEED, "lot") + 1
        )
        position = (
            random_int_below(ring_length, "position", SEED, "lot") + offset
        ) % ring_length
        probed = steps.withColumn("position", position.cast("long"))
        probed = materialize(
            probed.join(ring.select("position", "line_no", "hotel"), "position")
        )
        excluded = lookup_join(probed, skewed_hotels, "hotel", "left_anti").join(
            unskewed_tag_sets, match_condition, "left_semi"
        )
        excluded = excluded.select("query_id", "hotel")
        if has_skew:
            excluded = excluded.union(match_skewed_hotels(probed))
        negatives = probed.join(excluded, ["query_id", "hotel"], "left_anti")
        return negatives.withColumn("ticket", F.lit(0)).select(*SAMPLE_COLUMNS)

    return _sample_from_ring(
        wishes, probe, count, ring_length, STEPS_PER_NEGATIVE * count
    )


def tagged_pairs(
    requests: DataFrame,
    listings: DataFrame,
    bands: Bands = TIER_RATING_RANGES,
    seed: int = SEED,
    max_positives: int = POSITIVES,
    max_negatives: int = NEGATIVES,
    stretch_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Sample matching (label 1) and non-matching (label 0) listings for each request that has a match.

    Listings are (line_no, hotel_id, rating_num, tags). A listing matches if it has all of `amenity_req` and
    its rating is within the inclusive band of `budget_tier`. Null arrays and elements add no requirement, and
    an unknown tier or amenity matches nothing. Listings of a hotel that has a match are never negatives.
    Identical intents get the same samples, independently of other requests. The output has request_id, label,
    draw and line_no, followed by the remaining request and listing columns, prefixed with q__ and i__.
    """
    listings = materialize(listings)
    tagged_requests = requests.filter(F.col("budget_tier").isin(*bands)).select(
        "request_id",
        _merge_tags(null_to_empty_array("amenity_req"), F.array("budget_tier")).alias(
            "wanted"
        ),
        *(
            F.col(name).alias(f"q__{name}")
            for name in requests.drop("request_id").columns
        ),
    )
    distinct_intents = tagged_requests.groupBy("wanted").agg(
        F.min("request_id").alias("query_id")
    )
    ring, num_listings, intents = run_concurrently(
        lambda: _build_sampling_ring(listings, bands, seed),
        listings.count,
        lambda: materialize(
            distinct_intents.withColumn("lot", ticket("wish", seed, "wanted"))
        ),
    )
    positives = _sample_positives(
        intents, ring, math.ceil(num_listings / stretch_rows), max_positives
    )
    negatives = _sample_negatives(
        intents.join(positives, "query_id", "left_semi"),
        ring,
        num_listings,
        max_negatives,
    )
    samples = positives.withColumn("label", F.lit(1)).unionByName(
        negatives.withColumn("label", F.lit(0))
    )
    samples = samples.join(intents, "query_id").select(
        "wanted", "label", "draw", "line_no"
    )
    listing_features = listings.select(
        "line_no",
        *(F.col(name).alias(f"i__{name}") for name in listings.drop("line_no").columns),
    )
    pairs = lookup_join(
        tagged_requests, lookup_join(samples, listing_features, "line_no"), "wanted"
    )
    return pairs.select(
        "request_id",
        "label",
        "draw",
        "line_no",
        *tagged_requests.columns[2:],
        *listing_features.columns[1:],
    )


def write_pairs_by_rules(
    rules: DataFrame,
    requests: DataFrame,
    listings: DataFrame,
    path: str,
    bands: Bands = TIER_RATING_RANGES,
    seed: int = SEED,
    listing_text_columns: Sequence[str] = ("hotel_facilities",),
) -> DataFrame:
    """Tag the catalogue with the rules as amenities and write its `tagged_pairs`, overwriting earlier output."""
    tagged_listings = listings.select(
        "line_no",
        F.col("hotel_code").alias("hotel_id"),
        rating_number("hotel_rating").alias("rating_num"),
    ).join(RuleBook.of(rules).listing_tags(listings, listing_text_columns), "line_no")
    pairs = tagged_pairs(
        requests.select("request_id", *REQUEST_COLUMNS), tagged_listings, bands, seed
    )
    return write_pairs(pairs, path)
