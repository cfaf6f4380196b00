"""Tests for the stored city index: bucket pruning, lookup results and load counts."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from staylens.operators.index.cities import retrieve_city_documents
from staylens.operators.index.serving import (
    retrieve_nearest_documents,
    build_search_responses,
)
from staylens.operators.index.stored import SHORTLIST_DEPTH, SearchIndex, build_index
from staylens.sources.tables import read_table, write_table
from tests.support import get_file_mtimes, listing, to_sorted_tuples

# Cities for ids 1 to 600. A third are in Aldam, and id 1 has an invalid vector.
CITIES = ["Aldam" if n % 3 == 0 else f"Town{chr(97 + n % 20)}" for n in range(597)] + [
    " aldam",
    None,
    "",
]


@pytest.fixture
def index(spark, table, tmp_path):
    rows = [
        listing(7 * n, city_name=city, hotel_name=f"Inn {n}")
        for n, city in enumerate(CITIES, 1)
    ]
    vectors = table("hotel_vectors", [(1, None, "Inn 1", None, [1.0])])
    build_index(table("hotel_catalog", rows), vectors, str(tmp_path / "index"))
    return SearchIndex.open(spark, str(tmp_path / "index"))


def get_index_location(index):
    return str(Path(index.folder).parent)


def get_scanned_buckets(df):
    return {Path(path).parent.name for path in df.inputFiles() if "/documents/" in path}


def test_small_city_lookup_scans_one_bucket_and_large_city_spans_several(table, index):
    initial_mtimes = get_file_mtimes(index.folder)
    small_city_df = retrieve_city_documents(
        table("vector_requests", [(1, None, 2, "Townb")]), get_index_location(index)
    )
    assert to_sorted_tuples(small_city_df.select("place", "matches", "id")) == [
        (1, 20, 2),
        (2, 20, 42),
    ]
    assert (
        len(get_scanned_buckets(small_city_df)) == 1
        and len(get_scanned_buckets(index.section())) > 10
    )

    bucket_sizes = [
        size
        for _, size in index.section()
        .filter("city = 'Aldam'")
        .groupBy("bucket")
        .count()
        .collect()
    ]
    large_city_df = retrieve_city_documents(
        table("vector_requests", [(1, None, None, "Aldam")]), get_index_location(index)
    )
    assert (
        len(bucket_sizes) == len(get_scanned_buckets(large_city_df)) == 6
        and max(bucket_sizes) < 55
    )
    assert to_sorted_tuples(large_city_df.select("place", "id")) == list(
        enumerate(range(4, 598, 3), 1)
    )
    assert get_file_mtimes(index.folder) == initial_mtimes


def test_edge_case_lookups_match_reference_filter_regardless_of_batch(
    table, index, cluster_plans
):
    cases = [
        (None, 3),
        ("", 2**31 - 1),
        ("aldam", None),
        ("Aldam ", 5),
        ("Aldam", 0),
        ("Aldam", 2),
        ("Nix", 9),
    ]
    lookups = table(
        "vector_requests", [(n, None, k, city) for n, (city, k) in enumerate(cases)]
    )
    expected = []
    for probe_id, (destination, k) in enumerate(cases):
        ids = [
            n
            for n, city in enumerate(CITIES[1:], 2)
            if destination in (None, "", (city or "").strip())
        ]
        expected += [(probe_id, rank, len(ids), n) for rank, n in enumerate(ids[:k], 1)]

    def run_lookups(batch_df):
        return to_sorted_tuples(
            retrieve_city_documents(batch_df, get_index_location(index)).select(
                "probe_id", "place", "matches", "id"
            )
        )

    assert run_lookups(lookups) == expected
    assert run_lookups(lookups.filter("probe_id = 0")) == expected[:3]
    assert run_lookups(lookups.filter("probe_id > 5")) == []


@pytest.mark.parametrize(
    ("text", "k", "hits", "buckets"), [("townb", 3, 3, 1), ("aldam", 60, 60, 6)]
)
def test_search_scans_only_buckets_containing_hits(
    table, index, registry, text, k, hits, buckets
):
    search_log = table("search_log", [{"search_id": 1, "query_text": text}])
    lexicon = table("lexicon", [])
    responses = build_search_responses(
        search_log, get_index_location(index), lexicon, registry, k
    )
    ids = [n for n, city in enumerate(CITIES[1:], 2) if city == text.title()]
    assert to_sorted_tuples(responses.select("place", "id")) == list(
        enumerate(ids[:hits], 1)
    )
    assert len(get_scanned_buckets(responses)) == buckets and 3 < SHORTLIST_DEPTH < 60


def test_empty_catalogue_builds_index_with_no_results(spark, table, tmp_path):
    assert (
        build_index(
            table("hotel_catalog", []), table("hotel_vectors", []), str(tmp_path)
        ).count()
        == 0
    )
    probes = table("vector_requests", [(1, [1.0] * 24, 5, None)])
    assert retrieve_city_documents(probes, str(tmp_path)).count() == 0
    assert retrieve_nearest_documents(probes, str(tmp_path)).count() == 0
    assert set(SearchIndex.open(spark, str(tmp_path)).counts.values()) == {0}


def test_failed_overwrite_leaves_previous_table_readable(spark, tmp_path):
    path = str(tmp_path / "table")
    previous_df = write_table(spark.range(3), path)
    with pytest.raises(Exception, match="made-up failure"):
        write_table(
            spark.range(9).select(
                F.raise_error("made-up failure").cast("long").alias("id")
            ),
            path,
        )
    assert to_sorted_tuples(spark.read.parquet(path)) == [(0,), (1,), (2,)]
    assert to_sorted_tuples(write_table(previous_df.filter("id > 1"), path)) == [(2,)]
