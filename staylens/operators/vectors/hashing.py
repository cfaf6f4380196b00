"""Approximate cosine search with random-projection locality-sensitive hashing (LSH), which needs no training.

In each table, a vector's hash code records which side of each random hyperplane it lies on (Charikar, 2002).
Codes are stored in full, and a search uses a prefix whose length depends on the current item count
(Bawa et al., "LSH Forest", 2005). The index can therefore grow from empty to any size without rewriting
stored rows.

A query probes its own bucket first, then the buckets across its nearest hyperplanes (Lv et al.,
"Multi-Probe LSH", 2007). Its current k-th hit gives the probability that a true neighbour is in an unprobed
bucket, and probing stops once that probability is low enough. Queries are independent of each other.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.vectors import TOWER_DIMENSIONS
from staylens.operators.vectors.cells import TARGET_RECALL
from staylens.operators.vectors.matching import as_hits, best_matches, unit_vectors
from staylens.plans.arrays import as_lists, as_matrix, normalize_rows
from staylens.plans.ordering import top_per_group
from staylens.plans.scratch import materialize
from staylens.plans.sizing import limit
from staylens.plans.tiles import search_in_tiles
from staylens.sources import files
from staylens.vocabulary import SEED

NUM_HASH_TABLES = 4
CODE_BITS = 32
# Buckets probed per table in the first round, and the maximum growth factor per round.
INITIAL_PROBES = 4
PROBE_GROWTH = 16
# A logistic curve with this slope approximates the normal CDF, with slightly heavier tails.
LOGISTIC_SLOPE = 1.6


def multi_probe_sequence(
    margins: np.ndarray, num_probes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each table's `num_probes` lowest-cost buckets and their costs, in ascending order of cost.

    `margins` has one row per table, holding the query's signed distances from the hyperplanes in use.
    A bucket's cost is the sum of the absolute margins of the bits flipped to reach it.
    """
    buckets = np.zeros((len(margins), 1), np.int64)
    costs = np.zeros((len(margins), 1))
    for margin in margins.T[:, :, None]:
        buckets = np.hstack([2 * buckets + (margin > 0), 2 * buckets + (margin <= 0)])
        costs = np.hstack([costs, costs + np.abs(margin)])
        top_idx = costs.argsort(axis=1, kind="stable")[:, :num_probes]
        buckets = np.take_along_axis(buckets, top_idx, 1)
        costs = np.take_along_axis(costs, top_idx, 1)
    return buckets, costs


def miss_probabilities(
    margins: np.ndarray, costs: np.ndarray, cosine: float, dimensions: int
) -> np.ndarray:
    """Return the probability that all tables miss an item at `cosine`, after each `multi_probe_sequence` step.

    The item's projection onto a random normal is `cosine` times the query's margin, plus noise whose
    variance is the squared sine divided by the number of remaining dimensions.
    """
    logit_scale = (
        LOGISTIC_SLOPE * cosine * math.sqrt((dimensions - 1) / max(1 - cosine**2, 1e-9))
    )
    log_normalizer = np.logaddexp(0, -logit_scale * np.abs(margins)).sum(
        axis=1, keepdims=True
    )
    return (1 - np.exp(-logit_scale * costs - log_normalizer).cumsum(axis=1)).prod(
        axis=0
    )


def _search_bucket(queries: pa.Table, items: pa.Table) -> pa.Table:
    columns = (
        column.to_numpy()
        for column in (items["item_id"], queries["k"], queries["floor"])
    )
    return as_hits(
        queries, best_matches(unit_vectors(queries), unit_vectors(items), *columns)
    )


def _deduplicate_hits(partial_hits: DataFrame, max_k: int) -> DataFrame:
    """Return each query's top `max_k` distinct hits. Several tables may have returned the same item."""
    hits = partial_hits.select("query_id", F.inline("hits")).groupBy(
        "query_id", "item_id"
    )
    hits = hits.agg(F.min(F.struct("cost", "item_id", "score")).alias("hit"))
    top_hits = top_per_group(hits, ["query_id"], ["hit"], max_k)
    return top_hits.groupBy("query_id").agg(
        F.sort_array(F.collect_list("hit")).alias("hits")
    )


@dataclass(frozen=True)
class HashTables:
    """LSH tables defined by the unit normals of their hyperplanes, indexed by table and bit."""

    normals: np.ndarray

    @classmethod
    def random(
        cls,
        dimensions: int = TOWER_DIMENSIONS,
        num_tables: int = NUM_HASH_TABLES,
        seed: int = SEED,
    ) -> "HashTables":
        """Generate random hyperplanes, orthogonal within each table as far as the dimensionality allows."""
        shape = (num_tables, math.ceil(CODE_BITS / dimensions), dimensions, dimensions)
        rotations = np.linalg.qr(np.random.default_rng(seed).normal(size=shape))[0]
        return cls(rotations.reshape(num_tables, -1, dimensions)[:, :CODE_BITS])

    def save(self, spark: SparkSession, directory: str) -> None:
        files.write_json(spark, f"{directory}/planes.json", self.normals)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "HashTables | None":
        """Load the tables saved under `directory`, or return None if there are none."""
        saved_normals = files.read_json(spark, f"{directory}/planes.json")
        return cls(np.array(saved_normals)) if saved_normals else None

    def codes(self, vector: Column | str) -> Column:
        """Compute a vector's hash code in each table. The vector must be valid."""
        normals = self.normals
        bit_weights = 1 << np.arange(CODE_BITS)[::-1]

        @F.arrow_udf("array<bigint>")
        def encode(vectors: pa.Array) -> pa.Array:
            return as_lists((np.inner(as_matrix(vectors), normals) > 0) @ bit_weights)

        return encode(vector).alias("codes")

    def _next_buckets(self, prefix_bits: int, recall: float) -> Column:
        """Return the buckets to probe next, given a query's minimum score (`floor`) and probes per table (`opened`)."""
        normals = self.normals[:, :prefix_bits]
        num_tables, _, dimensions = normals.shape

        def select_buckets(
            margins: np.ndarray, min_score: float, num_probed: int
        ) -> np.ndarray:
            buckets, costs = multi_probe_sequence(
                margins, max(num_probed * PROBE_GROWTH, INITIAL_PROBES)
            )
            num_needed = None
            if math.isfinite(min_score):
                num_needed = 1 + np.count_nonzero(
                    miss_probabilities(margins, costs, min_score, dimensions)
                    > 1 - recall
                )
            return (
                buckets[:, num_probed:num_needed].T * num_tables + np.arange(num_tables)
            ).ravel()

        @F.arrow_udf("array<bigint>")
        def next_buckets(
            vectors: pa.Array, min_scores: pa.Array, probe_counts: pa.Array
        ) -> pa.Array:
            margins = (
                normals @ unit_vector
                for unit_vector in normalize_rows(as_matrix(vectors))
            )
            return pa.array(
                map(
                    select_buckets,
                    margins,
                    min_scores.to_pylist(),
                    probe_counts.to_pylist(),
                ),
                pa.list_(pa.int64()),
            )

        return next_buckets("vector", "floor", "opened")

    def search(
        self, queries: DataFrame, items: DataFrame, recall: float = TARGET_RECALL
    ) -> DataFrame:
        """Search items (item_id, vector, codes) for queries (query_id, vector, k); return (query_id, hits, opened).

        Each query gets k hits, or all items if there are fewer, and each true neighbour is included with a
        probability of about `recall` or higher. `opened` is the fraction of buckets probed. Only items in
        probed buckets are shuffled, and an oversized bucket is searched in full, split across several tasks.
        """
        num_tables = len(self.normals)
        max_k = queries.agg(F.max("k")).first()[0] or 1
        prefix_bits = min(
            (items.count() // limit(items, "cellRows")).bit_length(), CODE_BITS
        )
        bucket = F.shiftright("code", CODE_BITS - prefix_bits) * num_tables + F.col(
            "table"
        )
        bucketed_items = items.select(
            "item_id", "vector", F.posexplode("codes").alias("table", "code")
        )
        bucketed_items = bucketed_items.select(
            "item_id", "vector", bucket.alias("bucket")
        )

        def with_next_buckets(state: DataFrame) -> DataFrame:
            min_score = F.coalesce(
                F.try_element_at("hits", "k")["score"], F.lit(-np.inf)
            )
            state = state.withColumn("floor", min_score)
            return materialize(
                state.withColumn("buckets", self._next_buckets(prefix_bits, recall))
            )

        empty_hits = (
            F.array()
            .cast("array<struct<cost:double, item_id:bigint, score:double>>")
            .alias("hits")
        )
        state = with_next_buckets(
            queries.select(
                "query_id", "vector", "k", F.lit(0).alias("opened"), empty_hits
            )
        )
        while not state.filter(F.size("buckets") > 0).isEmpty():
            bucket_probes = state.select(
                "query_id", "vector", "k", "floor", F.explode("buckets").alias("bucket")
            )
            new_hits = search_in_tiles(
                bucket_probes, bucketed_items, "bucket", _search_bucket
            )
            merged_hits = _deduplicate_hits(
                new_hits.unionByName(state.select("query_id", "hits")), max_k
            )
            num_probed = F.col("opened") + (F.size("buckets") / num_tables).cast("long")
            updates = {
                "hits": F.slice(F.coalesce("hits", empty_hits), 1, "k"),
                "opened": num_probed,
            }
            state = with_next_buckets(
                state.drop("hits")
                .join(merged_hits, "query_id", "left")
                .withColumns(updates)
            )
        return state.select(
            "query_id", "hits", (F.col("opened") / 2**prefix_bits).alias("opened")
        )
