"""Tests for LSH search against brute force, with batch appends and streaming updates to the index."""

from itertools import product

import numpy as np
import pytest

from staylens.operators.vectors.growing import IncrementalIndex
from staylens.operators.vectors.hashing import (
    HashTables,
    miss_probabilities,
    multi_probe_sequence,
)
from staylens.operators.vectors.queries import knn_lsh
from staylens.streaming.commands import watch_vectors
from tests.support import (
    get_file_mtimes,
    to_sorted_tuples,
    l2_normalize,
    write_rows,
)


def test_buckets_are_probed_in_order_of_bit_flip_cost():
    margins = np.random.default_rng(0).normal(size=7)
    bucket_bits = np.array(list(product([False, True], repeat=7)))
    flip_costs = (bucket_bits != (margins > 0)) @ np.abs(margins)
    buckets, costs = multi_probe_sequence(margins[None], 20)
    assert buckets[0].tolist() == flip_costs.argsort()[:20].tolist()
    assert costs[0] == pytest.approx(np.sort(flip_costs)[:20])


@pytest.mark.parametrize("cosine", [0.3, 0.7, 0.95])
def test_predicted_miss_probability_matches_empirical_miss_rate(cosine):
    rng = np.random.default_rng(1)
    normals = HashTables.random().normals[:, :10]
    misses = []
    for query, noise in l2_normalize(rng.normal(size=(1500, 2, 24))):
        neighbour = cosine * query + (1 - cosine**2) ** 0.5 * l2_normalize(
            noise - noise @ query * query
        )
        buckets, costs = multi_probe_sequence(normals @ query, 1024)
        num_probes = 1 + np.count_nonzero(
            miss_probabilities(normals @ query, costs, cosine, 24) > 0.1
        )
        neighbour_buckets = (normals @ neighbour > 0) @ (1 << np.arange(10)[::-1])
        misses.append(not (buckets[:, :num_probes] == neighbour_buckets[:, None]).any())
    assert 0.02 < np.mean(misses) < 0.12


def test_skewed_bucket_is_fully_scanned_and_large_k_returns_all_items(
    spark, table, tmp_path, cluster_plans
):
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [1 + rng.normal(0, 0.01, (150, 24)), rng.normal(size=(150, 24))]
    ).astype("f")
    index = IncrementalIndex(spark, str(tmp_path))
    index.add(
        table(
            "hotel_vectors",
            [(n, n, None, None, vector.tolist()) for n, vector in enumerate(vectors)],
        )
    )
    results = index.neighbours(
        table(
            "vector_requests", [(1, [1.0] * 24, 120, None), (2, [-1.0] * 24, 999, None)]
        )
    )
    cosines = (l2_normalize(vectors) @ l2_normalize([1.0] * 24)).round(9)
    expected = [
        (1, rank, n)
        for rank, n in enumerate(np.argsort(-cosines, kind="stable")[:120], 1)
    ]
    expected += [
        (2, rank, n) for rank, n in enumerate(np.argsort(cosines, kind="stable"), 1)
    ]
    assert to_sorted_tuples(results.select("probe_id", "place", "hotel_id")) == expected


def test_streaming_index_keeps_latest_valid_vector_per_hotel_across_restarts(
    spark, table, tmp_path
):
    def make_row(row_idx, hotel_id, axis):
        return row_idx, hotel_id, None, None, [float(i == axis) for i in range(24)]

    def ingest_and_search(batch_name, *rows):
        write_rows(tmp_path / "inbox" / f"{batch_name}.parquet", "hotel_vectors", rows)
        watch_vectors(spark, str(tmp_path / "inbox"), index.location)
        return to_sorted_tuples(
            index.neighbours(probes).select("place", "hotel_id", "row_idx", "cosine")
        )

    index = IncrementalIndex(spark, str(tmp_path / "index"))
    probes = table("vector_requests", [(1, make_row(0, 0, 0)[4], 9, None)])
    assert index.neighbours(probes).count() == 0 and not (tmp_path / "index").exists()
    assert ingest_and_search("first", make_row(5, 1, 0), make_row(6, 2, 1)) == [
        (1, 1, 5, 1.0),
        (2, 2, 6, 0.0),
    ]
    late_row = make_row(2, 2, 0)
    update_row = make_row(7, 1, 3)
    zero_row = make_row(8, 2, None)
    null_id_row = make_row(9, None, 0)
    assert ingest_and_search(
        "second", late_row, update_row, update_row, zero_row, null_id_row
    ) == [(1, 2, 6, 0.0), (2, 1, 7, 0.0)]
    assert to_sorted_tuples(index.set_aside.read().select("row_idx", "reason")) == [
        (8, "zero"),
        (9, "no_hotel_id"),
    ]

    mtimes_before_replay = get_file_mtimes(index.location)
    index.add(table("hotel_vectors", [late_row, update_row, zero_row, null_id_row]))
    assert get_file_mtimes(index.location) == mtimes_before_replay
