"""Tiled pairwise comparison within groups, without creating a row per pair or a task per group."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.literals import null_to_zero
from staylens.plans.joins import lookup_join

# Minimum target block size when splitting a group, as a fraction of the capacity.
MIN_BLOCK_FRACTION = 1 / 32


def assign_blocks(members: DataFrame, capacity: int) -> DataFrame:
    """Split large groups into blocks with a total weight of at most roughly `capacity`.

    `members` has `group`, `id`, `weight` and `passive`, and is read twice. Passive members need not be
    compared with each other, so they get separate blocks, numbered last. Each passive block replicates the
    active members, so fewer active members allow smaller blocks. Adds the columns `block` and `partners`:
    each member must be compared with the blocks numbered below `partners`.
    """
    is_passive = F.col("passive")

    def total_weight(condition: Column) -> Column:
        return null_to_zero(F.sum(F.when(condition, F.col("weight"))))

    def count_blocks(condition: Column, block_size: Column | int) -> Column:
        return F.least(
            F.ceil(total_weight(condition) / block_size), F.count_if(condition)
        )

    passive_size = F.least(
        F.greatest(total_weight(~is_passive), F.lit(MIN_BLOCK_FRACTION * capacity)),
        F.lit(capacity),
    )
    block_counts = members.groupBy("group").agg(
        count_blocks(~is_passive, capacity).alias("actives"),
        count_blocks(is_passive, passive_size).alias("passives"),
    )
    assigned = lookup_join(
        members, block_counts.filter("actives > 1 OR passives > 1"), "group", "left"
    )
    active_blocks = F.col("actives")
    passive_blocks = F.col("passives")
    id_hash = F.xxhash64("id")
    block = F.when(
        is_passive, active_blocks + F.pmod(id_hash, passive_blocks)
    ).otherwise(F.pmod(id_hash, active_blocks))
    partners = F.when(is_passive, active_blocks).otherwise(
        active_blocks + passive_blocks
    )
    assigned = assigned.withColumns(
        {"block": null_to_zero(block), "partners": F.coalesce(partners, F.lit(1))}
    )
    return assigned.filter("partners > 0").drop("actives", "passives", "weight")


def compare_in_tiles(
    members: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `compare` to every tile of the output of `assign_blocks`: one block, or a pair of blocks to compare.

    Each tile is sorted by id, and its `low` and `high` columns hold its block numbers.
    """
    replicated = members.withColumn(
        "partners", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    tiles = replicated.withColumns(
        {"low": F.least("block", "partners"), "high": F.greatest("block", "partners")}
    )
    return (
        tiles.drop("partners")
        .groupBy("group", "low", "high")
        .applyInArrow(lambda tile: compare(tile.sort_by("id")), schema)
    )


def is_diagonal_tile(tile: pa.Table) -> bool:
    """Return whether the tile pairs a block with itself. Other tiles should compare only cross-block pairs."""
    return tile["low"][0] == tile["high"][0]


def find_component_roots(
    num_rows: int, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return, for each of `num_rows` rows, the index of the first row in its connected component.

    `is_linked(row, others)` returns a mask of the `others` adjacent to `row`. Visited rows are excluded
    from `others`, so a clique takes one call.
    """
    roots = np.arange(num_rows)
    unvisited = np.arange(num_rows)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbour = is_linked(frontier.pop(), unvisited)
            roots[unvisited[is_neighbour]] = root
            frontier += unvisited[is_neighbour].tolist()
            unvisited = unvisited[~is_neighbour]
    return roots
