"""Near-duplicate detection by MinHash (Broder, 1997), with every edge confirmed on the full shingle sets.

Documents with identical sets are deduplicated first. MinHash signatures are split into LSH bands, and
documents that agree on a band share a bucket. Buckets are neither capped nor expanded into pairs:

1. Each document is compared with one hub, the lowest id in its buckets. This links a group of close
   duplicates of any size with one comparison per member.
2. Pages generated from one template crowd a bucket without being duplicates. Counting shingles finds those
   with too many unique shingles to match each other, and they are never compared.
3. In the buckets that still contain unlinked documents, signatures are compared tile by tile, and the
   documents that pass are merged into candidate clusters across all bands.
4. Each candidate cluster is searched for edges using exact Jaccard similarity.

Connected components are computed with alternating large-star and small-star steps. The corpus is read twice:
to compute the sketches, and to materialize the texts that share a bucket.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.blocks import (
    to_ragged_bytes,
    hash_words_ragged,
    map_blocks,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    select_sanitized_text,
)
from staylens.llm.pairing import (
    compare_in_tiles,
    find_component_roots,
    is_diagonal_tile,
    assign_blocks,
)
from staylens.llm.tables import join_on_id, with_connected_components
from staylens.plans.components import connected_components
from staylens.plans.joins import lookup_join
from staylens.plans.scratch import materialize

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.85
# The probability that a pair shares no bucket is 3e-7 at similarity 0.85, and 6e-5 at 0.8.
BANDS, BAND_ROWS = 32, 6
NUM_HASHES = BANDS * BAND_ROWS
# A pair remains a candidate if its signature agreement is at most this many standard deviations below the threshold.
SIGNATURE_TOLERANCE = 5
# Small blocks keep their shingles in the CPU cache while all hash functions are applied.
SKETCH_BLOCK_BYTES = 1 << 20
# Weight of one signature when sizing tiles, in shingles.
SIGNATURE_WEIGHT = 100
# Above this many unlinked documents in a bucket, counting shingles is cheaper than comparing all pairs.
CROWDED_BUCKET = 200

Matcher = Callable[[int, np.ndarray], np.ndarray]


def compute_shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as a ragged array of sorted 64-bit hashes."""
    hashes, offsets = hash_words_ragged(texts)
    lengths = np.diff(offsets)
    # Zero padding turns a short text into a single shingle, and stops shingles from spanning texts.
    padded_offsets = lengths_to_offsets(lengths + SHINGLE_WORDS - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = hashes
    counts = np.maximum(lengths - (SHINGLE_WORDS - 1), lengths > 0)
    shingle_starts = concat_ranges(padded_offsets[:-1], counts)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for word_index in range(SHINGLE_WORDS):
        shingles = (shingles + padded[word_index:][shingle_starts]) * np.uint64(
            0x9E3779B97F4A7C15
        )
        shingles ^= shingles >> np.uint64(32)

    shingle_offsets = lengths_to_offsets(counts)
    for start, end in pairwise(shingle_offsets.tolist()):
        shingles[start:end].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[shingle_offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[shingle_offsets]


def _sketch_block(block: pa.RecordBatch, multipliers: np.ndarray) -> dict:
    """Compute each text's set size, set fingerprint, signature (one byte per multiply-shift minimum) and band keys."""
    shingles, offsets = compute_shingle_sets(block["text"])
    sizes = np.diff(offsets)
    nonempty_rows = np.flatnonzero(sizes)
    minima = np.zeros((len(block), NUM_HASHES), np.uint64)
    hashed = np.empty_like(shingles)
    for column, multiplier in enumerate(multipliers):
        np.multiply(shingles, multiplier, out=hashed)
        minima[nonempty_rows, column] = np.minimum.reduceat(
            hashed, offsets[nonempty_rows]
        )
    minima >>= np.uint64(24)
    buckets = (minima * multipliers).reshape(-1, BAND_ROWS).sum(axis=1).view(np.int64)
    return {
        "doc_id": block["doc_id"],
        "n_shingles": sizes,
        "fingerprint": [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ],
        "signature": list(map(bytes, minima.astype(np.uint8))),
        "buckets": pa.ListArray.from_arrays(np.arange(len(block) + 1) * BANDS, buckets),
    }


def _compute_sketches(texts: DataFrame, seed: int) -> DataFrame:
    multipliers = np.random.default_rng(seed).integers(
        1 << 64, size=NUM_HASHES, dtype=np.uint64
    ) | np.uint64(1)
    schema = "doc_id bigint, n_shingles bigint, fingerprint binary, signature binary, buckets array<bigint>"
    return map_blocks(
        texts,
        partial(_sketch_block, multipliers=multipliers),
        schema,
        SKETCH_BLOCK_BYTES,
    )


def _signature_matcher(tile: pa.Table, threshold: float) -> Matcher:
    signatures = to_ragged_bytes(tile["signature"].combine_chunks())[0].reshape(
        -1, NUM_HASHES
    )
    min_matches = NUM_HASHES * threshold - SIGNATURE_TOLERANCE * math.sqrt(
        NUM_HASHES * threshold * (1 - threshold)
    )
    return (
        lambda row, others: (signatures[others] == signatures[row]).sum(
            axis=1, dtype=np.uint8
        )
        >= min_matches
    )


def _jaccard_matcher(tile: pa.Table, threshold: float) -> Matcher:
    shingles, offsets = compute_shingle_sets(tile["text"].combine_chunks())
    distinct, codes = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    in_row = np.zeros(len(distinct), bool)

    def is_similar(row: int, others: np.ndarray) -> np.ndarray:
        row_codes = codes[offsets[row] : offsets[row + 1]]
        in_row[row_codes] = True
        overlap = row_sums(
            in_row[codes[concat_ranges(offsets[others], sizes[others])]],
            lengths_to_offsets(sizes[others]),
        )
        in_row[row_codes] = False
        return overlap / (sizes[row] + sizes[others] - overlap) >= threshold

    return is_similar


def _find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    matcher_factory: Callable[[pa.Table], Matcher],
    capacity: int,
) -> DataFrame:
    """Return (doc_id, root) edges that connect all matching members of a group whose `label` differs.

    `matcher_factory` builds a matcher that compares members by their rows in `payloads`.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        ids, labels, block = (
            tile[name].to_numpy() for name in ("id", "label", "block")
        )
        matcher = matcher_factory(tile)
        is_diagonal = is_diagonal_tile(tile)

        def is_linked(row: int, others: np.ndarray) -> np.ndarray:
            mask = (labels[others] != labels[row]) & (
                is_diagonal | (block[others] != block[row])
            )
            mask[mask] = matcher(row, others[mask])
            return mask

        roots = ids[find_component_roots(len(tile), is_linked)]
        return pa.table({"doc_id": ids[ids != roots], "root": roots[ids != roots]})

    members = materialize(members.withColumnRenamed("doc_id", "id"))
    member_payloads = join_on_id(
        payloads, members.select(F.col("id").alias("doc_id")).distinct(), "left_semi"
    )
    blocked_members = assign_blocks(members, capacity).join(
        member_payloads.withColumnRenamed("doc_id", "id"), "id"
    )
    return compare_in_tiles(
        blocked_members, find_tile_edges, "doc_id bigint, root bigint"
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return (group, doc_id, lowest) for each member of a bucket with more than one member."""
    entries = sketches.select(F.explode("buckets").alias("group"), "doc_id")
    bucket_stats = entries.groupBy("group").agg(
        F.min("doc_id").alias("lowest"), F.count("*").alias("members")
    )
    return materialize(
        lookup_join(
            entries, bucket_stats.filter("members > 1").drop("members"), "group"
        )
    )


def _build_star_groups(edges: DataFrame) -> DataFrame:
    """Build groups in which each document is compared only with its root."""
    endpoints = F.explode(F.array("doc_id", "root")).alias("doc_id")
    is_leaf = F.col("doc_id") != F.col("group")
    members = edges.select(F.col("root").alias("group"), endpoints).distinct()
    return members.withColumns({"label": is_leaf.cast("long"), "passive": is_leaf})


def _count_block_shingles(block: pa.RecordBatch) -> dict:
    """Return each distinct shingle in a block, its document frequency, and one doc_id that contains it."""
    shingles, offsets = compute_shingle_sets(block["text"])
    distinct, first_indices, doc_counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    first_doc_ids = block["doc_id"].take(
        np.searchsorted(offsets, first_indices, "right") - 1
    )
    return {
        "shingle": distinct.view(np.int64),
        "holders": doc_counts,
        "doc_id": first_doc_ids,
    }


def _loners(
    buckets: DataFrame,
    tied: DataFrame,
    texts: DataFrame,
    sketches: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return (doc_id, root), with one common root, for documents in crowded buckets that cannot match each other.

    At threshold t, matching sets share at least 2t / (1 + t) of the smaller set. Each returned document
    shares less than that with all other unlinked documents in these buckets combined.
    """
    linked_ids = tied.select(
        F.explode(F.array("doc_id", "root")).alias("doc_id")
    ).distinct()
    unlinked = lookup_join(buckets, linked_ids, "doc_id", "left_anti")
    crowded = materialize(
        unlinked.groupBy("group").count().filter(F.col("count") > CROWDED_BUCKET)
    )
    if crowded.isEmpty():
        return tied.limit(0)
    members = join_on_id(
        texts,
        lookup_join(unlinked, crowded, "group").select("doc_id").distinct(),
        "left_semi",
    )
    shingles = map_blocks(
        members, _count_block_shingles, "shingle bigint, holders bigint, doc_id bigint"
    )
    shingles = shingles.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    unique_counts = (
        shingles.filter("holders = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
    )
    # A margin of one shingle guards against rounding errors.
    is_isolated = (F.col("n_shingles") - F.col("own") + 1) * (
        1 + threshold
    ) < 2 * threshold * F.col("n_shingles")
    isolation_flags = (
        sketches.join(unique_counts, "doc_id")
        .groupBy("doc_id")
        .agg((F.every(is_isolated) & (F.count("*") == 1)).alias("alone"))
    )
    isolated_ids = materialize(isolation_flags.filter("alone").select("doc_id"))
    return isolated_ids.withColumn(
        "root", F.lit(isolated_ids.agg(F.min("doc_id")).first()[0]).cast("long")
    )


def _get_unresolved_members(groups: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return the members of groups not `resolved` to a single root. Those with the most common root are passive."""
    labelled = lookup_join(groups, resolved, "doc_id", "left")
    labelled = labelled.select(
        "group", "doc_id", F.coalesce("root", "doc_id").alias("label")
    )
    label_counts = labelled.groupBy("group", "label").count().groupBy("group")
    most_common_label = F.max(F.struct("count", "label"))["label"]
    group_stats = label_counts.agg(
        most_common_label.alias("commonest"), F.count("*").alias("labels")
    )
    members = lookup_join(
        labelled, group_stats.filter("labels > 1").drop("labels"), "group"
    )
    return members.withColumn("passive", F.col("label") == F.col("commonest")).drop(
        "commonest"
    )


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    seed: int = 0,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the lowest id in the connected component) and kept for every row.

    Two documents are linked if the Jaccard similarity of their sets of five-word shingles is at least
    `threshold`, ignoring ASCII case. A shorter text is one shingle, and a text that is null or has
    no words is never linked. Rows that share a doc_id are one document, linked through any of its
    texts. A row with a null doc_id is never linked, has a null component_id and is kept.
    Other columns are ignored, and empty input returns no rows.
    `block_shingles` bounds memory use per task and does not affect the result.
    """
    texts = select_sanitized_text(
        documents, F.col("doc_id").cast("long").alias("doc_id")
    )
    sketches = materialize(_compute_sketches(texts, seed))
    by_fingerprint = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    canonical_ids = materialize(by_fingerprint.agg(F.min("doc_id").alias("node")))
    canonical_sketches = join_on_id(
        sketches, canonical_ids.select(F.col("node").alias("doc_id")), "left_semi"
    )

    buckets = _find_candidate_buckets(canonical_sketches)
    hubs = materialize(buckets.groupBy("doc_id").agg(F.min("lowest").alias("root")))
    candidates = materialize(join_on_id(texts, hubs, "left_semi"))

    def match_signatures(members: DataFrame) -> DataFrame:
        weighted = members.withColumn("weight", F.lit(SIGNATURE_WEIGHT))
        matcher_factory = partial(_signature_matcher, threshold=threshold)
        return _find_spanning_edges(
            weighted,
            sketches.select("doc_id", "signature"),
            matcher_factory,
            block_shingles,
        )

    def match_jaccard(members: DataFrame) -> DataFrame:
        weighted = members.join(
            sketches.select("doc_id", F.col("n_shingles").alias("weight")), "doc_id"
        )
        matcher_factory = partial(_jaccard_matcher, threshold=threshold)
        return _find_spanning_edges(
            weighted, candidates, matcher_factory, block_shingles
        )

    hub_edges = materialize(
        match_jaccard(
            _build_star_groups(
                match_signatures(_build_star_groups(hubs.filter("root < doc_id")))
            )
        )
    )
    resolved = materialize(
        hub_edges.union(_loners(buckets, hub_edges, candidates, sketches, threshold))
    )
    components = connected_components(
        match_signatures(_get_unresolved_members(buckets, resolved)), "doc_id", "root"
    )
    clusters = materialize(
        _build_star_groups(components.withColumnRenamed("node", "doc_id")).select(
            "group", "doc_id"
        )
    )
    exact_edges = lookup_join(
        sketches.select("doc_id", "fingerprint"), canonical_ids, "fingerprint"
    ).select("doc_id", "node")
    edges = exact_edges.union(hub_edges).union(
        match_jaccard(_get_unresolved_members(clusters, resolved))
    )
    return with_connected_components(
        sketches.select("doc_id", "n_shingles"), "doc_id", edges
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Return the documents that `find_near_duplicates` keeps, with all columns, deduplicated by (doc_id, text).

    All rows with a null doc_id are kept. Only dropped or repeated ids are joined to the texts.
    """
    id_counts = (
        find_near_duplicates(documents, threshold).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = materialize(id_counts.filter("NOT kept OR count > 1").drop("count"))
    unique_docs = join_on_id(documents, duplicate_ids, "left_anti")
    repeated_docs = join_on_id(documents, duplicate_ids.filter("kept"), "left_semi")
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))
