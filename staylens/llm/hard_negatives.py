"""Mining hard negatives for contrastive training, exactly, with a filter on angles.

Vectors are quantised to integers, so that scores and ties are the same everywhere. Every row stores its norm
and its angles to a few reference directions. By the triangle inequality on the sphere, two rows' angles to
one reference enclose the angle between the rows, and with the norms they enclose the score. A row is
multiplied with an anchor only if that interval overlaps a window of scores that is still open.

Rows lie in the cell of their nearest reference, and an anchor skips the cells that cannot reach its windows.
Anchors and rows meet in bounded tiles, which return their best few rows and no pairs. The filter saves most
on clustered vectors, and next to nothing on vectors spread evenly over many dimensions.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.chance import ticket
from staylens.plans.arrays import as_lists, as_matrix, normalize_rows
from staylens.plans.joins import lookup_join
from staylens.plans.ordering import top_per_group
from staylens.plans.scratch import materialize
from staylens.plans.tiles import search_in_tiles

# Below this norm every inner product lies inside `ANY_SCORE`, and so fits 64 bits.
MAX_NORM = 2.0**31
UNBOUNDED_SCORE_RANGE = (-(2**62), 2**62)
# Rounding allowances: for a sum of two stored angles, and for a cosine times two norms.
ANGLE_TOLERANCE = 1e-5
COSINE_TOLERANCE = 1e-11
# The tightest bounds come from the references nearest to either side, so only these few are consulted.
NUM_PRUNING_REFERENCES = 2
# Rows are scored in batches that start at this size and grow, and the windows narrow after each.
INITIAL_BATCH_SIZE = 128
BATCH_GROWTH_FACTOR = 8

MATCH_SCHEMA = (
    "query_id bigint, variant bigint, window bigint, item_id bigint, score bigint"
)
# An anchor is known by its id, and by a hash in case that id has other rows too.
ANCHOR_KEYS = ["query_id", "variant"]


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """(item_id, label, is_anchor, vector) for the rows that take part."""
    scaled = F.transform(
        F.col("embedding").cast("array<double>"), lambda value: value * scale
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("item_id"),
        "label",
        is_anchor.alias("is_anchor"),
        scaled.alias("vector"),
    )
    # A null value makes the sum null, and NaN counts as larger than any number.
    squared = F.aggregate(
        "vector", F.lit(0.0), lambda total, value: total + (F.abs(value) + 1) ** 2
    )
    usable = rows.dropna(subset=["item_id", "label"]).filter(squared < MAX_NORM**2)
    return usable.withColumn(
        "vector", F.transform("vector", lambda value: F.floor(value))
    )


def compute_reference_angles(
    vectors: np.ndarray, references: Sequence[Sequence[int]]
) -> np.ndarray:
    """Each vector's angle to each reference, which is cut or padded to its length; a right angle for zero."""
    directions = np.zeros((len(references), vectors.shape[1]))
    for direction, reference in zip(directions, references, strict=True):
        direction[: len(reference)] = reference[: len(direction)]
    return np.arccos(
        (normalize_rows(vectors) @ normalize_rows(directions).T).clip(-1, 1)
    ).astype(np.float32)


def _with_angles(rows: DataFrame, count: int, seed: int) -> DataFrame:
    """Add norm, `angles` to the vectors of `count` random rows, and the nearest of these as `cell`."""
    drawn = (
        rows.orderBy(ticket("reference", seed, "item_id")).select("vector").take(count)
    )
    references = [row.vector for row in drawn]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            for length in np.unique(lengths):
                alike = batch.filter(lengths == length)
                vectors = as_matrix(alike["vector"])
                angles = compute_reference_angles(vectors, references)
                added = [
                    np.linalg.norm(vectors, axis=1),
                    as_lists(angles),
                    angles.argmin(axis=1),
                ]
                yield pa.record_batch(
                    [*alike.columns, *added],
                    [*alike.column_names, "norm", "angles", "cell"],
                )

    return rows.mapInArrow(
        measure,
        f"{rows.schema.toNullable().toDDL()}, norm double, angles array<float>, cell long",
    )


def compute_score_bounds(
    own: np.ndarray, others: np.ndarray, norms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers that enclose an anchor's score with each row.

    `own` holds the anchor's angles, `others` a line of the rows' angles for each of those references, and
    `norms` the products of the anchor's norm and the rows'.
    """
    narrowest = np.abs(others - own[:, None]).max(axis=0) - ANGLE_TOLERANCE
    widest = (
        math.pi - np.abs(others + own[:, None] - math.pi).max(axis=0) + ANGLE_TOLERANCE
    )
    lowest = np.floor(norms * (np.cos(np.minimum(widest, math.pi)) - COSINE_TOLERANCE))
    highest = np.ceil(norms * (np.cos(np.maximum(narrowest, 0)) + COSINE_TOLERANCE))
    return lowest.astype(np.int64), highest.astype(np.int64)


def top_k_in_windows(
    anchor: np.ndarray,
    vectors: np.ndarray,
    waiting: np.ndarray,
    bounds: tuple[np.ndarray, np.ndarray],
    windows: np.ndarray,
    k: int,
) -> list[tuple[int, int, int]]:
    """(window, row, score) for the `k` best `waiting` rows in each (floor, ceiling) window, ties by row.

    The most promising rows are scored first. Once a window has `k` rows, its floor rises to the last of them.
    """
    (lowest, highest), (floors, ceilings) = bounds, windows.T.copy()
    waiting = waiting[np.argsort(-highest[waiting])]
    size = INITIAL_BATCH_SIZE
    best: list[list[tuple[int, int]]] = [[] for _ in windows]
    while len(waiting):
        overlapping = (highest[waiting] >= floors[:, None]) & (
            lowest[waiting] <= ceilings[:, None]
        )
        batch, waiting = np.split(waiting[overlapping.any(axis=0)], [size])
        scores = vectors[batch] @ anchor
        size = size * BATCH_GROWTH_FACTOR
        for window, held in enumerate(best):
            inside = np.flatnonzero(
                (scores >= floors[window]) & (scores <= ceilings[window])
            )
            inside = inside[np.lexsort((batch[inside], -scores[inside]))[:k]]
            held[:] = sorted(
                [
                    *held,
                    *zip(
                        (-scores[inside]).tolist(), batch[inside].tolist(), strict=True
                    ),
                ]
            )[:k]
            if len(held) == k:
                floors[window] = -held[-1][0]
    return [
        (window, row, -cost) for window, held in enumerate(best) for cost, row in held
    ]


def _search_tile(
    anchors: pa.Table, rows: pa.Table, k: int, same_label: bool
) -> pa.Table:
    rows = rows.sort_by("item_id")
    ids, labels, norms = (
        rows[name].to_numpy() for name in ("item_id", "label", "norm")
    )
    vectors = as_matrix(rows["vector"], np.int64)
    angles = as_matrix(rows["angles"]).T.copy()
    near_rows = angles.mean(axis=1).argsort()[:NUM_PRUNING_REFERENCES]
    found = []
    described = anchors.select([*ANCHOR_KEYS, "label", "norm", "windows"]).to_pylist()
    for anchor, vector, own in zip(
        described,
        as_matrix(anchors["vector"], np.int64),
        as_matrix(anchors["angles"]),
        strict=True,
    ):
        consulted = np.append(near_rows, own.argsort()[:NUM_PRUNING_REFERENCES])
        bounds = compute_score_bounds(
            own[consulted], angles[consulted], anchor["norm"] * norms
        )
        eligible = np.flatnonzero(
            ids != anchor["query_id"] if same_label else labels != anchor["label"]
        )
        best = top_k_in_windows(
            vector, vectors, eligible, bounds, np.array(anchor["windows"]), k
        )
        found += [
            (anchor["query_id"], anchor["variant"], window, ids[row], score)
            for window, row, score in best
        ]
    return pa.table(
        list(np.array(found, np.int64).reshape(-1, 5).T),
        [*ANCHOR_KEYS, "window", "item_id", "score"],
    )


def _find_top_k_rows(
    anchors: DataFrame, rows: DataFrame, within: str, k: int
) -> DataFrame:
    """The `k` best rows, with their `rank`, for each of the anchors' `windows`.

    Within 'label' an anchor meets the other rows of its label, and within 'cell' those of other labels.
    """
    group = F.struct(F.size("vector").alias("length"), within)
    search = partial(_search_tile, k=k, same_label=within == "label")
    sides = (side.withColumn("group", group) for side in (anchors, rows))
    found = search_in_tiles(*sides, "group", search, schema=MATCH_SCHEMA)
    return top_per_group(
        found, [*ANCHOR_KEYS, "window"], [F.desc("score"), "item_id"], k, "rank"
    )


def _expand_to_candidate_cells(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """Each anchor once per `cell` in which a row might reach the floor of one of its windows."""
    extents = rows.groupBy(F.size("vector").alias("length"), "cell").agg(
        F.max(F.array_min("angles")).cast("double").alias("radius"),
        F.max("norm").alias("longest"),
    )
    narrowest = F.col("angles")[F.col("cell")] - F.col("radius") - ANGLE_TOLERANCE
    cosine = (
        F.greatest(F.cos(F.greatest(narrowest, F.lit(0))), F.lit(0)) + COSINE_TOLERANCE
    )
    reachable = F.exists(
        "windows",
        lambda window: F.ceil(F.col("norm") * F.col("longest") * cosine) >= window[0],
    )
    visits = lookup_join(
        anchors.withColumn("length", F.size("vector")), extents, "length"
    ).filter(reachable)
    return visits.select(*anchors.columns, "cell")


def _score_window(score: Column, percents: tuple[int, int]) -> Column:
    """The whole scores between two percentages of a score that is not negative, without overflow."""
    low, high = (score.cast("decimal(30, 0)") * percent for percent in percents)
    return F.array(
        F.call_function("div", low + 99, F.lit(100)),
        F.call_function("div", high, F.lit(100)),
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percents: tuple[int, int] = (50, 95),
    scale: int = 256,
    references: int = 16,
    seed: int = 0,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score of every mined triple.

    Each value x of `embedding` becomes floor(`scale` x), and a row's score is its inner product with the
    anchor; higher comes first, ties by lower vec_id. An anchor's positives are the first other rows of its
    `label`. Each gets the first rows of other labels that score between the two `percents` of its own score:
    close enough to teach, but not so close as to be mislabelled. A positive below zero therefore gets none.

    Rows take no part if vec_id, label, the vector or one of its values is null, or if the vector is not
    finite or too long for 64-bit scores. Only vectors of equal length meet, and zero or empty ones score 0.
    Rows that share a vec_id are never each other's positives; a repeated row is one anchor, but a candidate
    each time. Other columns are ignored, and an empty table gives no rows. `references` and `seed` shape the
    filter and do not affect the result.
    """
    if (
        not 0 <= percents[0] < percents[1] <= 100
        or min(positives, negatives, references) < 1
    ):
        raise ValueError(
            "The percentages must rise within 0 to 100, and the counts must be positive."
        )
    stored = materialize(
        _with_angles(
            _quantize_embeddings(embeddings, is_anchor, scale), references, seed
        )
    )
    rows = stored.drop("is_anchor")
    anchors = (
        stored.filter("is_anchor")
        .drop("is_anchor", "cell")
        .withColumnRenamed("item_id", "query_id")
    )
    anchors = materialize(
        anchors.withColumn("variant", F.xxhash64("label", "vector")).dropDuplicates(
            ANCHOR_KEYS
        )
    )

    unbounded = anchors.withColumn(
        "windows", F.array(F.lit(list(UNBOUNDED_SCORE_RANGE)))
    )
    nearest = _find_top_k_rows(unbounded, rows, "label", positives).filter("score >= 0")
    listed = F.sort_array(F.collect_list(F.struct("rank", "item_id", "score"))).alias(
        "positives"
    )
    paired = materialize(nearest.groupBy(*ANCHOR_KEYS).agg(listed))

    windows = F.transform(
        "positives.score", lambda score: _score_window(score, percents)
    ).alias("windows")
    asking = materialize(
        anchors.join(paired.select(*ANCHOR_KEYS, windows), ANCHOR_KEYS)
    )
    mined = _find_top_k_rows(
        _expand_to_candidate_cells(asking, rows), rows, "cell", negatives
    )
    positive = F.col("positives")[F.col("window")]
    return mined.join(paired, ANCHOR_KEYS).select(
        F.col("query_id").alias("anchor_id"),
        positive["item_id"].alias("positive_id"),
        "rank",
        F.col("item_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
