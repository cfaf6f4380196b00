"""A persisted two-level k-means (IVF) vector index, for large numbers of both queries and items.

With c cells there are about sqrt(c) regions (top-level clusters) of sqrt(c) cells each. Only the region
centroids are sent to all tasks; cell centroids are stored and shuffled with their items. A region too large
for one task is randomly sharded into districts, each with its own cells. Both levels are fitted on all rows.

A query first probes its nearest cells. Its k-th hit there bounds the distance to its true neighbours, and
another region or cell can contain one only if its boundary lies within that radius. Probing all of those
gives exact results. In high dimensions neighbours rarely lie directly across a boundary, so approximate
search uses only a fraction of the radius, the index's `reach`, which is calibrated at build time.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.chance import random_int_below, ticket
from staylens.functions.literals import nested_literal
from staylens.operators.vectors.kmeans import (
    closest,
    closest_centre,
    direction_sums,
    divide,
)
from staylens.operators.vectors.matching import (
    LISTED,
    NO_MATCHES,
    PACKED,
    TIE_TOLERANCE,
    HitFormat,
    Matches,
    candidate_matches,
    prune_matches,
    top_k_matches,
    merge_packed_hits,
    search_broadcast_queries,
    unit_vectors,
    limit_duplicate_vectors,
)
from staylens.plans.arrays import as_lists, as_matrix, row_blocks, normalize_rows
from staylens.plans.ordering import explode_ranked
from staylens.plans.scratch import materialize
from staylens.plans.sizing import limit, repartition_if_small, choose_partition_count
from staylens.plans.splits import sample_rows
from staylens.plans.tiles import HITS_SCHEMA, TILES_PER_TASK, search_in_tiles
from staylens.sources import files
from staylens.sources.tables import write_table
from staylens.vocabulary import SEED

TRAINING_PASSES = 3
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.97
QUERIES_PER_BLOCK = 4_000
MIN_TILE_ROWS = 1_000
# Maximum queries per lane (a batch of queries), and approximate number of vector elements per task.
MAX_LANE_ROWS = 50_000
VALUES_PER_TASK = 1 << 25
# Shuffle budget: the number of a district's vector elements allowed per query that probes it.
VALUES_PER_VISIT = 60
# If queries probe more additional regions than this on average, those are probed in two rounds.
MANY_REGIONS = 8

# A row with a null item_id holds the centroid of its cell.
ROW_SCHEMA = (
    "item_id bigint, vector array<float>, region bigint, district bigint, cell bigint"
)


def _cosine_to_euclidean(cosine: np.ndarray) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors, slightly overestimating it."""
    return np.sqrt(2 - 2 * (cosine - TIE_TOLERANCE))


def _boundary_distances(query_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each query's distance to the hyperplane between its nearest centroid and every centroid."""
    cosines = query_vectors @ centroids.T
    margins = cosines.max(axis=1, keepdims=True) - cosines
    return margins / _cosine_to_euclidean(
        centroids[cosines.argmax(axis=1)] @ centroids.T
    )


def _within_search_radius(
    distances: np.ndarray, min_scores: np.ndarray, reach: float
) -> np.ndarray:
    """Return a mask of boundaries within the search radius, which is unbounded for queries with too few hits."""
    return (
        distances
        <= np.where(
            np.isfinite(min_scores),
            reach * _cosine_to_euclidean(min_scores.clip(-1)),
            np.inf,
        )[:, None]
    )


def _select_nearest_clusters(
    distances: np.ndarray, sizes: np.ndarray, min_candidates: np.ndarray
) -> np.ndarray:
    """Return a mask of each query's nearest cells or regions, enough to hold `min_candidates` items."""
    order = distances.argsort(axis=1, kind="stable")
    mask = np.empty(distances.shape, bool)
    np.put_along_axis(
        mask,
        order,
        sizes[order].cumsum(axis=1) - sizes[order] < min_candidates[:, None],
        axis=1,
    )
    return mask


def _fit_regions(items: DataFrame, num_items: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit the top-level k-means and return the centroids and sizes of the non-empty regions."""
    num_regions = math.ceil(math.sqrt(num_items / limit(items, "cellRows")))
    sums = unit_vectors(sample_rows(items, "item_id", num_regions, num_items).toArrow())
    for _ in range(TRAINING_PASSES if num_regions > 1 else 1):
        centroids = normalize_rows(sums)
        cluster_stats = divide(items, centroids)
        sums = np.where(
            cluster_stats.sums.any(axis=1, keepdims=True), cluster_stats.sums, centroids
        )
    return (
        centroids[cluster_stats.sizes > 0],
        cluster_stats.sizes[cluster_stats.sizes > 0],
    )


def _fit_cells(cell_rows: int, district: pa.Table) -> pa.Table:
    """Fit k-means on a district and return its items with their `cell`, followed by the centroid rows."""
    items = district.sort_by("lot").drop_columns("lot")
    vectors = unit_vectors(items)
    centroids = vectors[: math.ceil(len(vectors) / cell_rows)].astype(np.float32)
    for _ in range(TRAINING_PASSES):
        sums = direction_sums(vectors, closest(vectors, centroids), len(centroids))
        centroids = np.where(
            sums.any(axis=1, keepdims=True), normalize_rows(sums), centroids
        ).astype(np.float32)
    centroid_rows = items.select(["region", "district"]).slice(0, len(centroids))
    centroid_rows = centroid_rows.append_column(
        "vector", as_lists(centroids)
    ).append_column("cell", [np.arange(len(centroids))])
    assigned_items = items.append_column(
        "cell", [closest(vectors, unit_vectors(centroid_rows))]
    )
    return pa.concat_tables(
        [assigned_items, centroid_rows], promote_options="permissive"
    )


def assign_cells(items: DataFrame) -> DataFrame:
    """Fit cells per district on (item_id, vector, region, district) and return `ROW_SCHEMA` rows."""
    cell_rows = limit(items, "cellRows")
    with_sort_key = items.withColumn("lot", ticket("cell", SEED, "item_id"))
    by_district = with_sort_key.repartition(
        choose_partition_count(items), "district"
    ).groupBy("district")
    return by_district.applyInArrow(
        lambda district: _fit_cells(cell_rows, district), ROW_SCHEMA
    )


def _cell_centroids(district: pa.Table) -> np.ndarray:
    return unit_vectors(district.filter(district["item_id"].is_null()).sort_by("cell"))


def search_district(
    reach: float, emit: Callable, queries: pa.Table, district: pa.Table
) -> pa.Table:
    """Probe each query's nearest cells until they cover `candidates` items, then the others within its radius.

    Hits scoring below a query's `bar` are dropped, since it already has enough better hits elsewhere.
    """
    centroids = _cell_centroids(district)
    items = district.filter(district["item_id"].is_valid()).sort_by("cell")
    item_vectors = unit_vectors(items)
    item_ids = items["item_id"].to_numpy()
    cell_offsets = np.searchsorted(
        items["cell"].to_numpy(), np.arange(len(centroids) + 1)
    )

    def search_batch(batch: pa.RecordBatch) -> pa.Table:
        query_vectors = unit_vectors(batch)
        k = batch["k"].to_numpy()
        min_scores = batch["floor"].to_numpy().copy()

        def probe_cells(
            mask: np.ndarray, matches: Matches, thresholds: np.ndarray
        ) -> Matches:
            chunks = [matches]
            for cell in np.flatnonzero(mask.any(axis=0) & (np.diff(cell_offsets) > 0)):
                query_idx, cell_slice = np.flatnonzero(mask[:, cell]), slice(
                    cell_offsets[cell], cell_offsets[cell + 1]
                )
                blocks = candidate_matches(
                    query_vectors[query_idx],
                    item_vectors[cell_slice],
                    item_ids[cell_slice],
                    k[query_idx],
                    thresholds[query_idx],
                )
                chunks += [(query_idx[row], *hit) for row, *hit in blocks]
            return top_k_matches([prune_matches(chunks, k)], k)

        distances = _boundary_distances(query_vectors, centroids)
        nearest_cells = _select_nearest_clusters(
            distances, np.diff(cell_offsets), batch["candidates"].to_numpy()
        )
        row, _, cosine = matches = probe_cells(nearest_cells, NO_MATCHES, min_scores)
        hit_counts = np.bincount(row, minlength=len(batch))
        has_k_hits = hit_counts == k
        min_scores[has_k_hits] = np.maximum(
            min_scores[has_k_hits], cosine[hit_counts.cumsum()[has_k_hits] - 1]
        )
        cutoffs = batch["bar"].to_numpy()
        extra_cells = (
            _within_search_radius(distances, min_scores, reach) & ~nearest_cells
        )
        matches = tuple(
            values[cosine >= cutoffs[row] - TIE_TOLERANCE] for values in matches
        )
        return emit(
            batch, probe_cells(extra_cells, matches, np.maximum(min_scores, cutoffs))
        )

    return pa.concat_tables(map(search_batch, queries.to_batches(QUERIES_PER_BLOCK)))


def search_districts(
    probes: DataFrame,
    rows: DataFrame,
    reach: float,
    max_district_size: int,
    dim: int,
    hit_format: HitFormat = LISTED,
) -> DataFrame:
    """Return the hits for each probe of a `district`.

    A district is shuffled once per lane of queries, so the lane size scales with the number of vectors in
    the largest district (`max_district_size`) and with their dimension (`dim`).
    """
    max_district_size = max(max_district_size, MIN_TILE_ROWS)
    tile_sizes = dict(
        lane_rows=min(max_district_size * dim // VALUES_PER_VISIT, MAX_LANE_ROWS),
        task_rows=min(2 * TILES_PER_TASK * max_district_size, VALUES_PER_TASK // dim),
    )
    emit, schema = hit_format
    search_fn = partial(search_district, reach, emit)
    items = rows.drop("region")
    return search_in_tiles(
        probes, items, "district", search_fn, whole=True, schema=schema, **tile_sizes
    )


def calibrate_search_radius(
    rows: DataFrame,
    sample_queries: DataFrame,
    hits: DataFrame,
    recall: float,
    regions: np.ndarray | None = None,
) -> float:
    """Return the smallest reach at which a small query sample achieves `recall` against its exact `hits`."""
    ground_truth = explode_ranked(
        hits.withColumn("floor", F.element_at("hits", -1)["score"]), "hits"
    )
    # Safe to broadcast: the row count is bounded by the number of sample queries times the search depth.
    ground_truth = F.broadcast(
        ground_truth.join(sample_queries, "query_id").select(
            "item_id", "vector", "floor"
        )
    )
    calibration_rows = rows.drop("vector").join(ground_truth, "item_id")
    calibration_rows = calibration_rows.unionByName(
        rows.filter("item_id IS NULL"), allowMissingColumns=True
    )

    def compute_required_reach(district: pa.Table) -> pa.Table:
        true_hits = district.filter(district["item_id"].is_valid())
        if not len(true_hits):
            return pa.table({"reach": np.empty(0)})
        query_vectors = unit_vectors(true_hits)
        row_idx = np.arange(len(true_hits))
        distances = _boundary_distances(query_vectors, _cell_centroids(district))[
            row_idx, true_hits["cell"].to_numpy()
        ]
        if regions is not None:
            distances = np.maximum(
                distances,
                _boundary_distances(query_vectors, regions)[
                    row_idx, true_hits["region"].to_numpy()
                ],
            )
        return pa.table(
            {"reach": distances / _cosine_to_euclidean(true_hits["floor"].to_numpy())}
        )

    reaches = (
        calibration_rows.groupBy("district")
        .applyInArrow(compute_required_reach, "reach double")
        .toArrow()["reach"]
        .to_numpy()
    )
    return math.ceil(100 * np.quantile(reaches, recall)) / 100 if len(reaches) else 1.0


def _region_district_ids(region_col: str, first_districts: list[int]) -> Column:
    offsets = nested_literal(first_districts, "array<bigint>")
    return F.sequence(offsets[F.col(region_col)], offsets[F.col(region_col) + 1] - 1)


@dataclass(frozen=True)
class CellIndex:
    """A persisted two-level k-means index for cosine nearest-neighbour search.

    Attributes:
        rows: The stored items and cell centroids.
        regions: The centroid of each region.
        sizes: The number of items in each region.
        first_districts: The first district ID of each region, followed by the total district count.
        reach: The fraction of the exact search radius to probe.
        depth: The maximum supported k.
        recipe: The build settings and a checksum of the items, if the index depends on nothing else.
    """

    rows: DataFrame
    regions: np.ndarray
    sizes: np.ndarray
    first_districts: list[int]
    reach: float
    depth: int
    recipe: dict | None = None

    @classmethod
    def build(
        cls,
        items: DataFrame,
        folder: str,
        depth: int,
        recall: float = TARGET_RECALL,
        sample_queries: DataFrame | None = None,
    ) -> "CellIndex":
        """Build an index of (item_id, vector) under `folder` for k up to `depth`. A recall of 1 is exact.

        The reach is calibrated at that depth on `CALIBRATION_QUERIES` rows of `sample_queries`, which should
        represent the expected queries. If it is omitted, the items themselves are used, and an existing
        index under `folder` with the same items and settings is reused.
        """
        spark = items.sparkSession
        items = materialize(
            repartition_if_small(limit_duplicate_vectors(items, depth), "item_id")
        )
        num_items, checksum = items.agg(
            F.count("*"), F.bit_xor(F.xxhash64("item_id", "vector"))
        ).first()
        size_limits = {
            name: limit(items, name) for name in ("cellRows", "districtRows")
        }
        fingerprint = (
            dict(size_limits, items=[num_items, checksum], depth=depth, recall=recall)
            if sample_queries is None
            else None
        )
        if (
            fingerprint
            and (existing := cls.load(spark, folder))
            and existing.recipe == fingerprint
        ):
            return existing
        regions, sizes = (
            _fit_regions(items, num_items)
            if num_items
            else (np.empty((0, 0)), np.empty(0, np.int64))
        )
        first_districts = [
            0,
            *np.cumsum(-(-sizes // limit(items, "districtRows"))).tolist(),
        ]

        district_ids = _region_district_ids("region", first_districts)
        assigned_items = items.withColumn("region", closest_centre("vector", regions))
        assigned_items = assigned_items.withColumn(
            "district",
            district_ids[
                random_int_below(F.size(district_ids), "district", SEED, "item_id")
            ],
        )
        files.write_json(spark, f"{folder}/cells.json", None)
        rows = write_table(assign_cells(assigned_items), f"{folder}/rows")

        reach = 1.0
        if recall < 1 and num_items:
            queries = (
                items.withColumnRenamed("item_id", "query_id")
                if sample_queries is None
                else sample_queries
            )
            num_queries = (
                num_items if sample_queries is None else sample_queries.count()
            )
            sample = sample_rows(
                queries, "query_id", CALIBRATION_QUERIES, num_queries, SEED + 1
            )
            sample = materialize(sample.withColumn("k", F.lit(depth + 1)))
            reach = calibrate_search_radius(
                rows, sample, search_broadcast_queries(sample, items), recall, regions
            )
        metadata = dict(
            regions=regions,
            sizes=sizes,
            first_districts=first_districts,
            reach=reach,
            depth=depth,
        )
        files.write_json(
            spark, f"{folder}/cells.json", dict(metadata, recipe=fingerprint)
        )
        return cls(rows, **metadata, recipe=fingerprint)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CellIndex | None":
        """Load the index under `folder`, or return None if there is no completed build."""
        if (metadata := files.read_json(spark, f"{folder}/cells.json")) is None:
            return None
        arrays = {name: np.array(metadata[name]) for name in ("regions", "sizes")}
        return cls(
            spark.read.schema(ROW_SCHEMA).parquet(f"{folder}/rows"), **metadata | arrays
        )

    def _further_regions(self) -> Column:
        """Return the regions to probe after the nearest: those within the radius or needed to cover `candidates`."""
        regions = self.regions
        sizes = self.sizes
        reach = self.reach

        def route_queries(
            query_vectors, nearest_region, min_scores, min_candidates
        ) -> pa.ListArray:
            distances = _boundary_distances(query_vectors, regions)
            mask = _within_search_radius(distances, min_scores, reach)
            needs_more = sizes[nearest_region] < min_candidates
            mask[needs_more] |= _select_nearest_clusters(
                distances[needs_more], sizes, min_candidates[needs_more]
            )
            mask[np.arange(len(query_vectors)), nearest_region] = False
            offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()]).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, np.nonzero(mask)[1])

        @F.arrow_udf("array<bigint>")
        def find_extra_regions(
            vector: pa.Array,
            nearest_region: pa.Array,
            min_score: pa.Array,
            min_candidates: pa.Array,
        ) -> pa.Array:
            columns = (
                normalize_rows(as_matrix(vector)),
                nearest_region.to_numpy(),
                min_score.to_numpy(),
                min_candidates.to_numpy(),
            )
            blocks = row_blocks(len(vector), len(regions))
            return pa.concat_arrays(
                [
                    route_queries(*(column[rows] for column in columns))
                    for rows in blocks
                ]
            )

        return find_extra_regions("vector", "region", "floor", "candidates")

    def _visit(self, probes: DataFrame) -> DataFrame:
        """Search every district of each probe's `region` and return the packed hits."""
        district = F.explode(
            _region_district_ids("region", self.first_districts)
        ).alias("district")
        district_probes = probes.select(
            "query_id", "vector", "k", "floor", "bar", "candidates", district
        )
        max_district_size = int((self.sizes / np.diff(self.first_districts)).max())
        return search_districts(
            district_probes,
            self.rows,
            self.reach,
            max_district_size,
            self.regions.shape[1],
            PACKED,
        )

    def search(self, queries: DataFrame, candidates: Column | int = 0) -> DataFrame:
        """Return (query_id, hits) for (query_id, vector, k), scoring at least `candidates` items per query."""
        if not len(self.regions):
            return queries.sparkSession.createDataFrame([], HITS_SCHEMA)
        depth_error = F.raise_error(
            f"This index serves at most {self.depth} neighbours per query."
        )
        assigned_queries = repartition_if_small(queries, "query_id").select(
            "query_id",
            "vector",
            F.when(F.col("k") > self.depth, depth_error)
            .otherwise(F.col("k"))
            .alias("k"),
            F.greatest(F.lit(candidates), "k").alias("candidates"),
            closest_centre("vector", self.regions).alias("region"),
            F.lit(-np.inf).alias("floor"),
            F.lit(-np.inf).alias("bar"),
        )
        assigned_queries = materialize(assigned_queries)
        initial_hits = self._visit(assigned_queries)
        is_sharded = self.first_districts[-1] > len(self.regions)
        # Materialize the hits separately for the next merge. Routing needs only the last hit's score.
        top_hits = materialize(
            merge_packed_hits(initial_hits, PACKED) if is_sharded else initial_hits
        )

        def with_score_threshold(
            query_df: DataFrame, threshold_col: str, hits: DataFrame
        ) -> DataFrame:
            scored = query_df.join(hits.select("query_id", "last"), "query_id", "left")
            return scored.withColumn(threshold_col, F.coalesce("last", "floor")).drop(
                "last"
            )

        routed_queries = materialize(
            with_score_threshold(assigned_queries, "floor", top_hits).withColumn(
                "further", self._further_regions()
            )
        )
        remaining_candidates = (
            F.col("candidates")
            - nested_literal(self.sizes.tolist(), "array<bigint>")[F.col("region")]
        )

        def probe_and_merge(
            query_df: DataFrame, regions: Column, hits: DataFrame, hit_format: HitFormat
        ) -> DataFrame:
            new_hits = self._visit(
                query_df.withColumn("candidates", remaining_candidates).withColumn(
                    "region", F.explode(regions)
                )
            )
            return merge_packed_hits(new_hits.unionByName(hits), hit_format)

        # Each region can return up to k hits. Probing a few first sets a score cutoff that prunes most of the rest.
        if (
            avg_probes := routed_queries.agg(F.avg(F.size("further"))).first()[0] or 0
        ) > MANY_REGIONS:
            first_round_size = math.ceil(math.sqrt(avg_probes))
            top_hits = materialize(
                probe_and_merge(
                    routed_queries,
                    F.slice("further", 1, first_round_size),
                    top_hits,
                    PACKED,
                )
            )
            remaining_regions = F.slice(
                "further", first_round_size + 1, len(self.regions)
            )
            routed_queries = materialize(
                with_score_threshold(routed_queries, "bar", top_hits).withColumn(
                    "further", remaining_regions
                )
            )
        return probe_and_merge(routed_queries, F.col("further"), top_hits, LISTED)
