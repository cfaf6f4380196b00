"""Set-containment counts: how many listings have all requested tags, for a tag vocabulary of any size.

Searches are deduplicated into intents. Each intent is keyed by its rarest tag (the anchor) and compared only
with listings that have that tag. Within an anchor, only the tags requested by its intents matter, so listings
are pre-aggregated on those tags into a few rows before the shuffle. Each task then builds one bitmap per tag
and evaluates an intent as the bitwise AND of its tags' bitmaps.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.literals import null_to_zero
from staylens.plans.joins import lookup_join
from staylens.plans.scratch import materialize
from staylens.plans.tiles import search_in_tiles

COUNT_SCHEMA = "query_id bigint, matches bigint, first_line_no bigint"


def _sum_match_counts(df: DataFrame, *keys: str) -> DataFrame:
    aggregates = F.sum("matches").alias("matches"), F.min("first_line_no").alias(
        "first_line_no"
    )
    return df.groupBy(*keys).agg(*aggregates)


def tag_bitmaps(wishes: pa.Table, offers: pa.Table) -> Iterator[np.ndarray]:
    """For each intent, yield one packed bitmap per `wanted` tag, marking the candidates whose `tags` contain it."""
    wanted_tags = wishes["wanted"].combine_chunks()
    offered_tags = offers["tags"].combine_chunks()
    encoded_tags = wanted_tags.flatten().dictionary_encode()
    tag_ids = (
        pc.index_in(offered_tags.flatten(), encoded_tags.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    row_indices = offered_tags.value_parent_indices().to_numpy()[tag_ids >= 0]
    tag_ids = tag_ids[tag_ids >= 0]
    bitmaps = np.zeros((len(encoded_tags.dictionary), -(-len(offers) // 8)), np.uint8)
    np.bitwise_or.at(
        bitmaps, (tag_ids, row_indices // 8), (128 >> row_indices % 8).astype(np.uint8)
    )
    tag_ids_per_intent = np.split(
        encoded_tags.indices.to_numpy(),
        wanted_tags.value_lengths().to_numpy().cumsum()[:-1],
    )
    return (bitmaps[ids] for ids in tag_ids_per_intent)


def _count_in_tile(wishes: pa.Table, offers: pa.Table) -> pa.Table:
    offers = offers.sort_by("first_line_no")
    listing_counts = offers["matches"].to_numpy()
    first_line_nos = offers["first_line_no"].to_numpy()
    counts = []
    for query_id, bitmaps in zip(
        wishes["query_id"].to_pylist(), tag_bitmaps(wishes, offers), strict=True
    ):
        is_match = np.unpackbits(
            np.bitwise_and.reduce(bitmaps), count=len(offers)
        ).view(bool)
        if is_match.any():
            counts.append(
                (
                    query_id,
                    listing_counts[is_match].sum(),
                    first_line_nos[is_match.argmax()],
                )
            )
    return pa.table(
        list(np.array(counts, np.int64).reshape(-1, 3).T),
        ["query_id", "matches", "first_line_no"],
    )


def with_rarest_tag(wishes: DataFrame, offers: DataFrame) -> DataFrame:
    """Add each intent's tag with the fewest listings as its `anchor`, dropping intents without tags."""
    tag_counts = _sum_match_counts(
        offers.withColumn("tag", F.explode("tags")), "tag"
    ).drop("first_line_no")
    intent_tags = lookup_join(
        wishes.select("query_id", F.explode("wanted").alias("tag")),
        tag_counts,
        "tag",
        "left",
    )
    rarest_tag = F.min(F.struct(null_to_zero("matches").alias("supply"), "tag"))["tag"]
    return materialize(
        wishes.join(
            intent_tags.groupBy("query_id").agg(rarest_tag.alias("anchor")), "query_id"
        )
    )


def count_superset_listings(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Add to each search the count and first line number of the listings that have all its wanted tags.

    Searches are (search_id, wanted) and listings are (line_no, tags); both arrays must be sorted. An empty
    `wanted` matches every listing, and `first_line_no` is null when `matches` is zero.
    """
    searches = materialize(searches)
    intents = materialize(
        searches.groupBy("wanted").agg(F.min("search_id").alias("query_id"))
    )
    tag_sets = materialize(
        _sum_match_counts(
            listings.selectExpr("tags", "1 AS matches", "line_no AS first_line_no"),
            "tags",
        )
    )
    anchored_intents = with_rarest_tag(intents, tag_sets)

    tags_by_anchor = anchored_intents.select("anchor", F.explode("wanted").alias("tag"))
    tags_by_anchor = tags_by_anchor.groupBy("anchor").agg(
        F.collect_set("tag").alias("asked")
    )
    inverted_index = lookup_join(
        tag_sets.withColumn("anchor", F.explode("tags")), tags_by_anchor, "anchor"
    )
    candidates = _sum_match_counts(
        inverted_index.withColumn("tags", F.array_intersect("tags", "asked")),
        "anchor",
        "tags",
    )
    candidates = materialize(candidates.withColumn("item_id", F.col("first_line_no")))

    match_counts = _sum_match_counts(
        search_in_tiles(
            anchored_intents, candidates, "anchor", _count_in_tile, schema=COUNT_SCHEMA
        ),
        "query_id",
    )
    empty_intent_counts = _sum_match_counts(tag_sets).withColumn(
        "wanted", F.array().cast("array<string>")
    )
    results = (
        intents.join(match_counts, "query_id")
        .drop("query_id")
        .unionByName(empty_intent_counts)
    )
    return lookup_join(searches, results, "wanted", "left").select(
        "search_id", "wanted", null_to_zero("matches").alias("matches"), "first_line_no"
    )
