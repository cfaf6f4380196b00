"""Exact top-k cosine search with three strategies: broadcast the queries, broadcast the items, or tile both.

Queries are rows of (query_id, vector, k) with k >= 1, and items are rows of (item_id, vector);
all vectors must be valid. Results are (query_id, hits), ordered by descending cosine rounded to nine
decimals, then by item id. Pairwise cosines are only computed as blocks of a matrix product inside a task.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.plans.arrays import as_matrix, row_blocks, normalize_rows, rebatch_by_key
from staylens.plans.ordering import merge_ranked, top_per_group
from staylens.plans.sizing import repartition_if_small
from staylens.plans.tiles import HITS_SCHEMA, build_hits_table, search_in_tiles

COSINE_DECIMALS = 9
# Cosines within this tolerance may round to the same nine decimals, in which case item id breaks the tie.
TIE_TOLERANCE = 2e-9

ArrowRows = pa.Table | pa.RecordBatch
# Parallel arrays of query row index, item id and cosine similarity.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]
NO_MATCHES = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))

# Partial hits are serialized as one binary value of these records, which Spark copies as a single block.
PACKED_HIT_DTYPE = np.dtype([("item_id", "<i8"), ("score", "<f8")])
# `last` is the score of the k-th hit, or null if there are fewer than k hits.
PACKED_SCHEMA = "query_id bigint, k bigint, last double, hits binary"


def unit_vectors(batch: ArrowRows) -> np.ndarray:
    """Return the `vector` column as a matrix with L2-normalized rows."""
    return normalize_rows(as_matrix(batch["vector"]))


def top_k_matches(partials: list[Matches], k_per_query: np.ndarray) -> Matches:
    """Return each query's top k matches in rank order."""
    query_idx, item_ids, cosines = map(np.concatenate, zip(*partials, strict=True))
    # Rounded cosines span fewer than 2**32 values, so a single integer key sorts all matches except ties.
    sort_key = (query_idx.astype(np.int64) << 32) - np.rint(
        cosines * 10**COSINE_DECIMALS
    ).astype(np.int64)
    order = sort_key.argsort()
    equals_next = np.diff(sort_key[order]) == 0
    if equals_next.any():
        is_tied = np.append(equals_next, False) | np.append(False, equals_next)
        order[is_tied] = order[is_tied][
            np.lexsort((item_ids[order[is_tied]], sort_key[order[is_tied]]))
        ]
    query_idx, counts = query_idx[order], np.bincount(
        query_idx, minlength=len(k_per_query)
    )
    keep_mask = (
        np.arange(len(query_idx)) < (counts.cumsum() - counts + k_per_query)[query_idx]
    )
    return query_idx[keep_mask], item_ids[order[keep_mask]], cosines[order[keep_mask]]


def prune_matches(partials: list[Matches], k_per_query: np.ndarray) -> Matches:
    """Drop most of the matches that `top_k_matches` would drop, using a much cheaper sort."""
    query_idx, item_ids, cosines = map(np.concatenate, zip(*partials, strict=True))
    counts = np.bincount(query_idx, minlength=len(k_per_query))
    if not (exceeds_k := counts > k_per_query).any():
        return query_idx, item_ids, cosines
    # Cosines span less than 4, so a single key sorts by query and then by descending cosine.
    sort_key = 4.0 * query_idx - cosines
    cutoffs = np.full(len(k_per_query), np.inf)
    cutoffs[exceeds_k] = np.sort(sort_key)[
        (counts.cumsum() - counts + k_per_query - 1)[exceeds_k]
    ]
    keep_mask = sort_key <= cutoffs[query_idx] + (
        TIE_TOLERANCE + 2 * np.spacing(4.0 * len(k_per_query))
    )
    return query_idx[keep_mask], item_ids[keep_mask], cosines[keep_mask]


def candidate_matches(
    query_vectors: np.ndarray,
    item_vectors: np.ndarray,
    item_ids: np.ndarray,
    k_per_query: np.ndarray,
    min_scores=None,
) -> Iterator[Matches]:
    """Yield an unordered superset of `best_matches` for each block of queries."""
    for block in row_blocks(len(query_vectors), len(item_vectors)):
        cosines = query_vectors[block] @ item_vectors.T
        max_k = min(int(k_per_query[block].max()), len(item_vectors))
        is_candidate = (
            None
            if min_scores is None
            else cosines >= min_scores[block, None] - TIE_TOLERANCE
        )
        if is_candidate is None or np.count_nonzero(is_candidate) > max_k * len(
            cosines
        ):
            is_candidate = (
                cosines >= np.partition(cosines, -max_k)[:, [-max_k]] - TIE_TOLERANCE
            )
        query_idx, item_idx = np.divmod(np.flatnonzero(is_candidate), len(item_vectors))
        yield query_idx + block.start, item_ids[item_idx], cosines[query_idx, item_idx]


def best_matches(
    query_vectors: np.ndarray,
    item_vectors: np.ndarray,
    item_ids: np.ndarray,
    k_per_query: np.ndarray,
    min_scores=None,
) -> Matches:
    """Return the top k matches among unit vectors. Those below a query's `min_scores` entry may be omitted."""
    partials = (
        top_k_matches([candidates], k_per_query)
        for candidates in candidate_matches(
            query_vectors, item_vectors, item_ids, k_per_query, min_scores
        )
    )
    return tuple(map(np.concatenate, zip(*partials, strict=True)))


def _match_rows(queries: ArrowRows, items: ArrowRows) -> Matches:
    item_ids = items["item_id"].to_numpy()
    k_per_query = queries["k"].to_numpy()
    return best_matches(
        unit_vectors(queries), unit_vectors(items), item_ids, k_per_query
    )


def as_hits(queries: ArrowRows, matches: Matches) -> pa.Table:
    query_idx, item_ids, cosines = matches
    counts = np.bincount(query_idx, minlength=len(queries))
    return build_hits_table(
        queries["query_id"], counts, item_ids, cosines, COSINE_DECIMALS
    )


def as_packed(queries: ArrowRows, matches: Matches) -> pa.Table:
    """Like `as_hits`, but serialize the hits as rows of `PACKED_SCHEMA`."""
    query_idx, item_ids, cosines = matches
    records = np.empty(len(query_idx), PACKED_HIT_DTYPE)
    records["item_id"], records["score"] = item_ids, cosines
    matched_idx, counts = np.unique(query_idx, return_counts=True)
    end_offsets = counts.cumsum()
    k_per_query = queries["k"].to_numpy()[matched_idx].astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(np.append(0, end_offsets) * PACKED_HIT_DTYPE.itemsize),
        pa.py_buffer(records.tobytes()),
    ]
    return pa.table(
        {
            "query_id": queries["query_id"].take(matched_idx),
            "k": k_per_query,
            "last": pa.array(cosines[end_offsets - 1], mask=counts < k_per_query),
            "hits": pa.Array.from_buffers(
                pa.large_binary(), len(matched_idx), buffers
            ).cast(pa.binary()),
        }
    )


HitFormat = tuple[Callable[[ArrowRows, Matches], pa.Table], str]
# The two output formats for hits, each a (formatter, schema) pair.
LISTED = (as_hits, HITS_SCHEMA)
PACKED = (as_packed, PACKED_SCHEMA)


def merge_packed_hits(partial_hits: DataFrame, hit_format: HitFormat) -> DataFrame:
    """Merge per-task rows of `PACKED_SCHEMA` into one row per query, in the given format."""
    format_hits, schema = hit_format

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "query_id"):
            _, first_idx, inverse_idx = np.unique(
                table["query_id"].to_numpy(), return_index=True, return_inverse=True
            )
            queries = table.select(["query_id", "k"]).take(first_idx)
            records = np.frombuffer(
                b"".join(table["hits"].to_numpy()), PACKED_HIT_DTYPE
            )
            query_idx = inverse_idx.repeat(
                pc.binary_length(table["hits"]).to_numpy() // PACKED_HIT_DTYPE.itemsize
            )
            top_matches = top_k_matches(
                [(query_idx, records["item_id"], records["score"])],
                queries["k"].to_numpy(),
            )
            yield from format_hits(queries, top_matches).to_batches()

    return (
        partial_hits.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_partition, schema)
    )


def _best_hits(queries: ArrowRows, items: ArrowRows) -> pa.Table:
    return as_hits(queries, _match_rows(queries, items))


def merge_hits(partial_hits: DataFrame, queries: DataFrame, max_k: int) -> DataFrame:
    """Merge per-task hits into each query's top k. `max_k` is the largest k of any query."""
    merged_hits = merge_ranked(partial_hits, ["query_id"], "hits", max_k)
    merged_hits = merged_hits.join(queries.select("query_id", "k"), "query_id")
    return merged_hits.select("query_id", F.slice("hits", 1, "k").alias("hits"))


def limit_duplicate_vectors(
    items: DataFrame, max_k: int, *group_cols: str
) -> DataFrame:
    """Keep the `max_k` lowest ids among duplicate vectors. Ties are broken by id, so the rest cannot be hits."""
    # Sorting by the hash first avoids most full array comparisons.
    dedup_keys = [F.xxhash64("vector"), "vector", *group_cols]
    return top_per_group(items, dedup_keys, ["item_id"], max_k).select(
        "item_id", "vector", *group_cols
    )


def search_broadcast_queries(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Search by broadcasting the queries, whose count the caller must check. The items are not shuffled."""
    query_table = queries.select("query_id", "vector", "k").toArrow()
    k_per_query = query_table["k"].to_numpy()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_matches: list[Matches] = []
        for batch in filter(len, batches):
            top_matches = [
                top_k_matches(
                    [*top_matches, _match_rows(query_table, batch)], k_per_query
                )
            ]
        for matches in top_matches:
            yield from as_hits(query_table, matches).to_batches()

    items_df = items.select("item_id", "vector").filter(F.lit(len(query_table) > 0))
    return merge_hits(
        items_df.mapInArrow(search_partition, HITS_SCHEMA),
        queries,
        int(k_per_query.max(initial=1)),
    )


def search_broadcast_items(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Search by broadcasting the items, whose count the caller must check. No merge step is needed."""
    broadcast_items = items.sparkSession.sparkContext.broadcast(
        items.select("item_id", "vector").toArrow()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and len(broadcast_items.value):
                yield from _best_hits(batch, broadcast_items.value).to_batches()

    queries_df = repartition_if_small(
        queries.select("query_id", "vector", "k"), "query_id"
    )
    return queries_df.mapInArrow(search_partition, HITS_SCHEMA)


def partial_hits_by_key(
    queries: DataFrame, items: DataFrame, join_key: str
) -> DataFrame:
    """Return each query's top hits within every shard of the items that share its join key."""
    return search_in_tiles(
        queries, items.select(join_key, "item_id", "vector"), join_key, _best_hits
    )
