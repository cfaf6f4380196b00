"""Sharding by vector bin packing: bytes, tokens and rows are balanced together.

Documents with identical text form a group. In descending order of load, each group is assigned to the shard
whose residual capacity has the highest dot product with the group's load (Panigrahy et al., "Heuristics for
Vector Bin Packing", 2011). The few heavy groups are packed first. The rest are hash-partitioned into lanes,
and each lane packs its share of the residual capacity, which bounds the number of groups per task.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.literals import null_to_zero
from staylens.llm.columns import null_to_empty_string, word_count
from staylens.llm.tables import join_on_id
from staylens.plans.joins import lookup_join
from staylens.plans.ordering import with_running_aggregates
from staylens.plans.scratch import materialize

# Storage overhead per row in bytes, excluding the text.
ROW_OVERHEAD_BYTES = 16
# Weight of each load dimension in the dot product, after normalising by its total.
LOAD_WEIGHTS = {"size": 8.0, "tokens": 1.0, "rows": 1.0}
# A group is heavy above this fraction of a shard, so each dimension yields at most 64 heavy groups per shard.
HEAVY_FILL_RATIO = 1 / 64
# A group's token and row fill ratios are capped at its byte fill ratio plus this margin. Large numbers of
# short duplicates cannot be balanced anyway, and trying would leave their shard underfilled in bytes.
EXCESS_FILL_RATIO = 1 / 8
# A shard may exceed its target byte size by this fraction to avoid splitting a group.
BYTE_TOLERANCE = 0.02


def pack(loads: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Assign each row of `loads` to a shard, given one `capacity` row per shard. Ties go to the earlier row.

    Only the residual capacity of the first dimension (bytes) can go negative, so an excess of rows never
    stops a shard from filling its byte capacity.
    """
    capacity = capacity.copy()
    assignments = np.empty(len(loads), np.int32)
    lower_bounds = np.append(-np.inf, np.zeros(loads.shape[1] - 1))
    for group in np.argsort(-np.linalg.norm(loads, axis=1), kind="stable"):
        assignments[group] = best_shard = (capacity * loads[group]).sum(axis=1).argmax()
        capacity[best_shard] = np.maximum(
            capacity[best_shard] - loads[group], lower_bounds
        )
    return assignments


def _pack_lanes(
    groups: DataFrame, num_lanes: int, residual_capacity: np.ndarray, totals: np.ndarray
) -> DataFrame:
    """Add a `shard` column. Each lane distributes its load in proportion to the shards' `residual_capacity`."""
    scale = np.sqrt(list(LOAD_WEIGHTS.values())) / totals
    capacity_shares = residual_capacity / np.maximum(
        residual_capacity.sum(axis=0), np.finfo(float).tiny
    )

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.drop_columns("lane").sort_by(
            [("digest", "ascending"), ("part", "ascending")]
        )
        loads = (
            np.column_stack([lane[name].to_numpy() for name in LOAD_WEIGHTS]) * scale
        )
        return lane.append_column(
            "shard", pa.array(pack(loads, capacity_shares * loads.sum(axis=0)))
        )

    bucketed = groups.withColumn(
        "lane", F.pmod(F.xxhash64("digest", "part"), F.lit(num_lanes))
    )
    schema = (
        "digest binary, part bigint, size bigint, tokens bigint, rows bigint, shard int"
    )
    return bucketed.groupBy("lane").applyInArrow(pack_lane, schema)


def _load_sum_columns() -> list[Column]:
    return [null_to_zero(F.sum(name)).alias(name) for name in LOAD_WEIGHTS]


def _checksum() -> Column:
    return F.crc32(null_to_empty_string("text").cast("binary")).alias("text_crc32")


def _measure_documents(documents: DataFrame) -> DataFrame:
    return documents.select(
        "doc_id",
        F.unhex(null_to_empty_string(F.md5("text"))).alias("digest"),
        _checksum(),
        (
            F.octet_length(null_to_empty_string("text")).cast("long")
            + ROW_OVERHEAD_BYTES
        ).alias("size"),
        word_count("text").alias("tokens"),
        F.lit(1).cast("long").alias("rows"),
    )


def _split_oversized_groups(
    doc_stats: DataFrame, shard_bytes: float, max_row_bytes: int
) -> DataFrame:
    """Add a `part` column: 0 for unsplit groups, and numbered from 1 for groups too large for one shard."""
    sizes = doc_stats.groupBy("digest").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("copies")
    )
    oversized = materialize(
        sizes.filter(
            F.col("bytes") > max(shard_bytes * (1 + BYTE_TOLERANCE), max_row_bytes)
        )
    )
    if oversized.isEmpty():
        return doc_stats.withColumn("part", F.lit(0).cast("long"))
    # Safe to broadcast: there are always fewer oversized groups than shards.
    members = (
        doc_stats.join(F.broadcast(oversized), "digest")
        .groupBy("digest", "doc_id", "size", "copies")
        .count()
    )
    members = with_running_aggregates(members, "digest", ["doc_id"], {"count": F.sum})
    num_parts = F.ceil(
        F.col("copies") / F.greatest(F.floor(shard_bytes / F.col("size")), F.lit(1))
    )
    part = F.call_function("div", (F.col("count") - 1) * num_parts, F.col("copies")) + 1
    join_key = F.struct("digest", "doc_id").alias("member")
    with_parts = lookup_join(
        doc_stats.select("*", join_key),
        members.select(join_key, part.alias("part")),
        "member",
        "left",
    )
    return with_parts.drop("member").fillna(0, ["part"])


def assign_shards(
    documents: DataFrame, num_shards: int, groups_per_lane: int = 50_000
) -> DataFrame:
    """Assign every row to a shard.

    Returns doc_id, size, tokens (word count), text_crc32, shard, slot (consecutive from 0) and part.

    Identical texts share a shard regardless of their row or word count. A group is split only if its bytes
    exceed both the target shard size and the largest single row. It is then split by doc_id into the fewest
    even parts; `part` numbers those from 1 and is 0 otherwise. Null texts form their own group and are sized
    as empty strings. Every row gets its own slot, including duplicates and rows with a null doc_id. With fewer
    groups than shards, some shards stay empty. Other columns are ignored, and empty input returns no rows.
    """
    doc_stats = materialize(_measure_documents(documents))
    summary = doc_stats.agg(*_load_sum_columns(), null_to_zero(F.max("size"))).first()
    totals = np.maximum(np.array(summary[:-1], float), 1)
    capacity = totals / num_shards
    fill_ratio = F.greatest(
        *(
            F.col(name) / float(limit)
            for name, limit in zip(LOAD_WEIGHTS, capacity, strict=True)
        )
    )
    with_parts = _split_oversized_groups(
        doc_stats, summary["size"] / num_shards, summary[-1]
    )
    max_fill = F.col("size") / float(capacity[0]) + EXCESS_FILL_RATIO
    capped_loads = {
        name: F.least(name, F.ceil(max_fill * float(limit)))
        for name, limit in zip(LOAD_WEIGHTS, capacity, strict=True)
    }
    groups = materialize(
        with_parts.groupBy("digest", "part")
        .agg(*_load_sum_columns())
        .withColumns(capped_loads)
    )

    residual_capacity = np.tile(capacity, (num_shards, 1))
    heavy = materialize(
        _pack_lanes(
            groups.filter(fill_ratio > HEAVY_FILL_RATIO), 1, residual_capacity, totals
        )
    )
    for shard, *load in heavy.groupBy("shard").agg(*_load_sum_columns()).collect():
        residual_capacity[shard] = np.maximum(capacity - load, 0)
    num_lanes = max(math.ceil(summary["rows"] / groups_per_lane), 1)
    light = _pack_lanes(
        groups.filter(fill_ratio <= HEAVY_FILL_RATIO),
        num_lanes,
        residual_capacity,
        totals,
    )

    assigned = lookup_join(
        with_parts,
        heavy.union(light).select("digest", "part", "shard"),
        ["digest", "part"],
    )
    assigned = assigned.select(
        "doc_id",
        "size",
        "tokens",
        "text_crc32",
        "shard",
        F.col("rows").alias("slot"),
        "part",
    )
    return with_running_aggregates(
        assigned, "shard", ["doc_id"], {"slot": F.sum}
    ).withColumn("slot", F.col("slot") - 1)


def write_shards(documents: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write the documents to a new directory as Parquet, with one `shard=N` partition per shard.

    Rows are sorted by slot, and duplicate rows are all written with their first slot. The text checksum
    disambiguates null or non-unique doc_ids. Existing shard and slot columns are replaced.
    """
    join_key = F.struct("doc_id", "text_crc32").alias("doc_id")
    first_slots = assignments.groupBy(join_key).agg(
        F.min(F.struct("shard", "slot")).alias("place")
    )
    rows = documents.drop("shard", "slot").select(
        "doc_id", _checksum(), F.struct("*").alias("document")
    )
    assigned = join_on_id(rows.select(join_key, "document"), first_slots).select(
        "document.*", "place.*"
    )
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
