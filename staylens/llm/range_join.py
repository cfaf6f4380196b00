"""Find near-duplicate embeddings with an exact metric range join.

On the unit sphere, a cosine threshold is equivalent to a distance radius. Each vector is assigned to its
nearest pivot's cell (its home cell) and replicated to other cells that the triangle inequality cannot prune.
Each cell is then joined independently, home members against home members and replicas, in bounded-size tiles.
Tiles return a count and one edge per vector instead of all pairs, and identical vectors are deduplicated
before the join. If a single pivot set would be too large to broadcast, oversized cells are split recursively
using their own pivots.

Pruning depends on the data: it works best on clustered vectors and barely helps with uniformly distributed
high-dimensional vectors, where any exact join is quadratic.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.chance import ticket
from staylens.functions.literals import null_to_zero
from staylens.llm.pairing import (
    compare_in_tiles,
    find_component_roots,
    is_diagonal_tile,
    assign_blocks,
)
from staylens.llm.tables import with_connected_components
from staylens.plans.arrays import as_matrix, row_blocks, normalize_rows
from staylens.plans.joins import lookup_join
from staylens.plans.ordering import top_per_group
from staylens.plans.scratch import materialize
from staylens.plans.splits import sample_rows
from staylens.plans.tiles import search_in_tiles

# Maximum number of cells created by one split of the full space or of a single cell.
FAN_OUT = 2_048
# Floating-point tolerances for distances used in cell pruning and for cosines from a matrix product.
DISTANCE_TOLERANCE = 1e-6
COSINE_TOLERANCE = 1e-12
# A distinct vector is keyed by its lowest id, plus a hash in case other vectors share that id.
POINT = ["id", "variant"]
POINT_SCHEMA = "id bigint, variant bigint"
MEMBER_SCHEMA = f"{POINT_SCHEMA}, group bigint, passive boolean"


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two, which preserves precision and avoids overflow or underflow when squaring."""
    matrix = as_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _pairwise_distances(left_units: np.ndarray, right_units: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left_units @ right_units.T, 0))


def assign_cells(
    unit_vectors: np.ndarray,
    pivots: np.ndarray,
    pivot_distances: np.ndarray,
    radius: float,
    is_replica: np.ndarray | bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home cell and a mask of all the cells it is assigned to.

    A neighbour of x in the cell of pivot q is no farther from q than from x's home pivot p, so the triangle
    inequality gives d(x, q) <= d(x, p) + 2 radius. The segment from x to it also crosses the hyperplane
    bisecting the pivots, so that hyperplane is within the radius. For any two cells, only one compares their
    cross-cell pairs. A replica has no home among these cells, so it is assigned to every cell in range.
    """
    distances = _pairwise_distances(unit_vectors, pivots)
    home = distances.argmin(axis=1)[:, None]
    cell = np.arange(len(pivots))
    home_distance = distances.min(axis=1, keepdims=True)
    in_range = distances <= home_distance + 2 * radius + DISTANCE_TOLERANCE
    in_range &= (
        distances**2 - home_distance**2
        <= 2 * radius * pivot_distances[home[:, 0]] + DISTANCE_TOLERANCE
    )
    owns_pair = (cell > home) == ((cell + home) % 2 == 1)
    return home[:, 0], (in_range & (owns_pair | np.reshape(is_replica, (-1, 1)))) | (
        cell == home
    )


def _assign_members_to_cells(
    members: pa.RecordBatch, pivots: np.ndarray, radius: float
) -> Iterator[pa.RecordBatch]:
    """Assign members to the pivots' cells by `vector`. Cell ids are offset by each member's `group`."""
    keys = members.select(POINT)
    unit_vectors = normalize_rows(_rescale_vectors(members["vector"]))
    pivot_distances = _pairwise_distances(pivots, pivots)
    group, is_replica = (
        members[name].to_numpy(zero_copy_only=False) for name in ("group", "passive")
    )
    for rows in row_blocks(len(unit_vectors), len(pivots)):
        home, membership = assign_cells(
            unit_vectors[rows], pivots, pivot_distances, radius, is_replica[rows]
        )
        row, cell = np.nonzero(membership)
        assigned = keys[rows].take(row).append_column("group", group[rows][row] + cell)
        yield assigned.append_column(
            "passive", is_replica[rows][row] | (cell != home[row])
        )


def _build_initial_cells(
    points: DataFrame, num_points: int, num_pivots: int, radius: float, seed: int
) -> DataFrame:
    """Partition the full space using `num_pivots` sampled pivots, which are broadcast to every executor."""
    samples_by_dim = defaultdict(list)
    for row in sample_rows(points, "id", num_pivots, num_points, seed).collect():
        samples_by_dim[len(row.vector)].append(row.vector)
    pivots_by_dim = {
        dim: normalize_rows(_rescale_vectors(pa.array(vectors)))
        for dim, vectors in samples_by_dim.items()
    }
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(pivots_by_dim)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["vector"]).to_numpy()
            for dim in np.unique(dims).tolist():
                pivots = broadcast_pivots.value.get(dim, np.eye(1, dim))
                yield from _assign_members_to_cells(
                    batch.filter(dims == dim), pivots, radius
                )

    initial_cols = {
        "group": F.size("vector").cast("long") * num_pivots,
        "passive": F.lit(False),
    }
    return (
        points.select(*POINT, "vector")
        .withColumns(initial_cols)
        .mapInArrow(assign_batches, MEMBER_SCHEMA)
    )


def _split_oversized_cells(
    cells: DataFrame,
    points: DataFrame,
    cell_rows: int,
    fan_out: int,
    radius: float,
    seed: int,
) -> DataFrame:
    """Split each oversized cell using pivots sampled from its home members, sent only to that cell's tasks."""
    cells = cells.withColumn("group", F.col("group") * fan_out)
    vectors = points.select(*POINT, "vector")
    home_members = cells.filter("NOT passive")
    num_splits = F.least(F.ceil(F.count("*") / cell_rows), F.lit(fan_out))
    oversized = materialize(
        home_members.groupBy("group").agg(num_splits.alias("parts")).filter("parts > 1")
    )
    sample_key = ticket("pivot", seed, "group", *POINT)
    sampled = top_per_group(
        lookup_join(home_members, oversized, "group"),
        ["group"],
        [sample_key, *POINT],
        fan_out,
        "item_id",
    )
    pivots = materialize(sampled.filter("item_id <= parts").join(vectors, POINT))
    members = lookup_join(cells, oversized, "group", "left_semi").join(vectors, POINT)

    def split_cell(cell_members: pa.Table, cell_pivots: pa.Table) -> pa.Table:
        unit_pivots = normalize_rows(
            _rescale_vectors(cell_pivots.sort_by("item_id")["vector"])
        )
        assigned = [
            part
            for batch in cell_members.to_batches()
            for part in _assign_members_to_cells(batch, unit_pivots, radius)
        ]
        return pa.Table.from_batches(assigned)

    members = members.withColumn("query_id", F.col("variant"))
    subcells = search_in_tiles(
        members, pivots, "group", split_cell, whole=True, schema=MEMBER_SCHEMA
    )
    return subcells.unionByName(lookup_join(cells, oversized, "group", "left_anti"))


def build_cell_memberships(
    points: DataFrame, cell_rows: int, fan_out: int, radius: float, seed: int
) -> DataFrame:
    """Materialize (id, variant, group, passive) rows for each point's home cell and its replicas (`passive`)."""
    if fan_out < 2:
        raise ValueError("A cell must be divided into at least two.")
    num_points = points.count()
    target_cells = math.ceil(num_points / cell_rows)
    max_cells = fan_out
    cells = materialize(
        _build_initial_cells(
            points, num_points, min(target_cells, fan_out), radius, seed
        )
    )
    while max_cells < target_cells:
        cells = materialize(
            _split_oversized_cells(cells, points, cell_rows, fan_out, radius, seed)
        )
        max_cells *= fan_out
    return cells


def _meets_cosine_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask for cosine >= threshold. Borderline pairs use a fixed formula so tiling cannot affect them."""
    matches = np.empty((len(left), len(right)), bool)
    left_units = normalize_rows(left)
    right_units = normalize_rows(right)
    for rows in row_blocks(len(left), len(right)):
        cosines = left_units[rows] @ right_units.T
        matches[rows] = cosines >= threshold - COSINE_TOLERANCE
        candidates = np.flatnonzero(matches[rows])
        borderline = candidates[cosines.flat[candidates] < threshold + COSINE_TOLERANCE]
        for chunk in row_blocks(len(borderline), right.shape[1]):
            row, column = np.divmod(borderline[chunk], len(right))
            a, b = left[rows][row], right[column]
            norm_products = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
            matches[rows][row, column] = (a * b).sum(
                axis=1
            ) / norm_products >= threshold
    return matches


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the linked row count and component root id for each vector with a match in this tile."""
    ids, copies, is_replica, block = (
        tile[name].to_numpy() for name in ("id", "copies", "passive", "block")
    )
    vectors = _rescale_vectors(tile["vector"])
    is_left = ~is_replica if is_diagonal_tile(tile) else block == tile["low"][0].as_py()
    # Sort left-side rows first so that each block of the adjacency matrix is a contiguous slice.
    order = np.argsort(~is_left, kind="stable")
    num_left = is_left.sum()
    vectors = vectors[order]
    right_start = 0 if is_diagonal_tile(tile) else num_left
    matches = np.zeros((num_left, len(tile)), bool)
    matches[:, right_start:] = _meets_cosine_threshold(
        vectors[:num_left], vectors[right_start:], threshold
    )
    np.fill_diagonal(matches, False)

    has_match = matches.any(axis=0)
    has_match[:num_left] |= matches.any(axis=1)
    matched_rows = order[has_match]
    adjacency = np.zeros((len(matched_rows), len(matched_rows)), bool)
    adjacency[: has_match[:num_left].sum()] = matches[has_match[:num_left]][
        :, has_match
    ]
    adjacency |= adjacency.T
    roots = matched_rows[
        find_component_roots(
            len(matched_rows), lambda row, others: adjacency[row, others]
        )
    ]
    keys = {name: tile[name].to_numpy()[matched_rows] for name in POINT}
    return pa.table(
        keys
        | {
            "linked": np.einsum("ij,j->i", adjacency, copies[matched_rows]),
            "leader": ids[roots],
        }
    )


def find_cosine_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    cell_rows: int = 4_000,
    seed: int = 0,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return vec_id, n_links, component_id (the lowest id in the connected component) and kept for every row.

    Two rows are linked if the double-precision cosine similarity of their `embedding` is at least `threshold`.
    Vectors that are null, empty, all zero, or contain a null or non-finite value are never linked, nor are
    pairs of different dimensions. Rows with the same vec_id count their links separately, including links to
    each other, and share a component. A row with a null vec_id has no links and a null component_id, and is kept.
    Other columns are ignored, and empty input yields no rows.
    `cell_rows`, `seed` and `fan_out` control the partitioning into cells and do not affect the result.
    """
    vector = F.col("embedding")
    digest = F.struct(
        *(F.xxhash64(F.lit(half), vector).alias(half) for half in ("high", "low"))
    )
    hashed = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        "embedding",
        F.when(F.col("vec_id").isNotNull() & _is_valid_vector(vector), digest).alias(
            "digest"
        ),
    )
    points = materialize(
        hashed.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.first(vector).alias("vector"),
        )
        .withColumn("variant", F.col("digest.low"))
    )

    cells = build_cell_memberships(
        points, cell_rows, fan_out, math.sqrt(max(2 - 2 * threshold, 0)), seed
    )
    members = assign_blocks(cells.withColumn("weight", F.lit(1)), cell_rows).join(
        points.drop("digest"), POINT
    )
    join_fn = partial(_join_tile, threshold=threshold)
    links = materialize(
        compare_in_tiles(
            members, join_fn, f"{POINT_SCHEMA}, linked bigint, leader bigint"
        )
    )

    degrees = links.groupBy(*POINT).agg(F.sum("linked").alias("linked"))
    n_links = (null_to_zero("linked") + F.col("copies") - 1).alias("n_links")
    linked_points = (
        points.join(degrees, POINT, "left")
        .select("digest", "id", n_links)
        .filter("n_links > 0")
    )
    link_counts = materialize(
        lookup_join(hashed.drop("embedding"), linked_points, "digest", "left").drop(
            "digest"
        )
    )
    edges = link_counts.select("vec_id", "id").union(links.select("id", "leader"))
    return with_connected_components(
        link_counts.select("vec_id", null_to_zero("n_links").alias("n_links")),
        "vec_id",
        edges,
    )
