"""Cogroup requests with the items that share their key, in tiles of bounded size."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylens.plans.joins import lookup_join
from staylens.plans.scratch import materialize
from staylens.plans.sizing import limit, choose_partition_count

# Ratio of items to requests in a tile, chosen to keep tasks short and balanced.
ITEMS_PER_REQUEST = 5
# Approximate task size, measured in full tiles.
TILES_PER_TASK = 5

# Each request's top items, in rank order. `cost` is the negated rounded score, so an ascending sort
# puts the best hit first and breaks ties by item ID.
HITS_SCHEMA = (
    "query_id bigint, hits array<struct<cost:double, item_id:bigint, score:double>>"
)


def build_hits_table(
    query_ids,
    hit_counts: np.ndarray,
    item_ids: np.ndarray,
    scores: np.ndarray,
    decimals: int,
) -> pa.Table:
    """Group flat hit arrays by request into a `HITS_SCHEMA` table, omitting requests with no hits."""
    hits = pa.StructArray.from_arrays(
        [-np.round(scores, decimals), item_ids, scores], ["cost", "item_id", "score"]
    )
    offsets = np.concatenate([[0], np.cumsum(hit_counts)]).astype(np.int32)
    table = pa.table(
        {"query_id": query_ids, "hits": pa.ListArray.from_arrays(offsets, hits)}
    )
    return table.filter(hit_counts > 0)


def _plan_tile_layout(
    requests: DataFrame,
    items: DataFrame,
    key: str,
    shard_rows: int,
    lane_rows: float,
    whole: bool,
) -> DataFrame:
    """Return the lane count, shard count and total rows after replication for each key in both inputs."""
    request_counts_df = requests.groupBy(key).agg(F.count("*").alias("requests"))
    item_counts_df = items.groupBy(key).agg(F.count("*").alias("items"))
    num_lanes = F.ceil(F.col("requests") / lane_rows)
    num_shards = F.ceil(F.lit(1.0) if whole else F.col("items") / shard_rows)
    num_rows = F.col("requests") * num_shards + F.col("items") * num_lanes
    layout_df = request_counts_df.join(item_counts_df, key).withColumns(
        {"_lanes": num_lanes, "_shards": num_shards, "_rows": num_rows}
    )
    return materialize(layout_df.drop("requests", "items"))


def search_in_tiles(
    requests: DataFrame,
    items: DataFrame,
    key: str,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    tile_rows: int | None = None,
    whole: bool = False,
    schema: str = HITS_SCHEMA,
    lane_rows: int | None = None,
    task_rows: int | None = None,
) -> DataFrame:
    """Apply `search_fn(requests, items)` per tile, covering each same-key request-item pair exactly once.

    Requests must have a `query_id` column and items an `item_id` column. For each key, items are split
    into shards and requests into lanes; each (lane, shard) pair is a tile. `search_fn` returns a few rows
    of `schema` per request (by default, `build_hits_table` output), so the cross product is never
    materialized. Both inputs are scanned twice.

    Set `whole` to skip sharding when the number of items per key is already bounded. `lane_rows` and
    `task_rows` set the requests per lane and rows per task; both are otherwise derived from items per tile.
    """
    shard_rows = tile_rows or limit(items, "tileRows")
    layout_df = _plan_tile_layout(
        requests,
        items,
        key,
        shard_rows,
        lane_rows or shard_rows / ITEMS_PER_REQUEST,
        whole,
    )
    shuffled_rows = layout_df.agg(F.sum("_rows")).first()[0] or 0
    task_rows = task_rows or TILES_PER_TASK * shard_rows
    num_partitions = max(
        choose_partition_count(requests),
        choose_partition_count(items),
        shuffled_rows // task_rows,
    )
    tile_keys = [key, "_lane", "_shard"]

    def group_by_tile(df: DataFrame, id_col: str, hash_axis: str, replicate_axis: str):
        """Hash rows into buckets on `hash_axis`, replicate them across `replicate_axis` and group by tile."""
        tile_columns = {
            hash_axis: F.pmod(F.xxhash64(id_col), F.col(f"{hash_axis}s")),
            replicate_axis: F.explode(
                F.sequence(F.lit(0), F.col(f"{replicate_axis}s") - 1)
            ),
        }
        replicated_df = (
            lookup_join(df, layout_df, key)
            .withColumns(tile_columns)
            .drop("_lanes", "_shards", "_rows")
        )
        # toDF assigns new attribute IDs, avoiding ambiguous columns when both sides share a source.
        return (
            replicated_df.toDF(*replicated_df.columns)
            .repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
        )

    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def search_tile(lane: pa.Table, shard: pa.Table) -> pa.Table:
        return search_fn(lane, shard) if len(lane) and len(shard) else empty_result

    grouped_requests = group_by_tile(requests, "query_id", "_lane", "_shard")
    grouped_items = group_by_tile(items, "item_id", "_shard", "_lane")
    return grouped_requests.cogroup(grouped_items).applyInArrow(search_tile, schema)
