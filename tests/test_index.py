"""Tests for the state of the stored indexes and the feature store across rebuilds and merges."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from staylens.operators.feature_store.daily import (
    write_all_partitions,
    overwrite_date_partition,
)
from staylens.operators.index.live import LiveIndex
from staylens.operators.index.serving import (
    retrieve_nearest_documents,
    build_search_responses,
)
from staylens.operators.index.stored import (
    IndexNotFound,
    build_index,
    read_index,
    read_rejected,
)
from tests.support import at, get_file_mtimes, listing, to_sorted_tuples


def test_vectors_are_joined_by_name_and_invalid_documents_are_rejected(
    spark, table, tmp_path, caplog
):
    names = (" Alpha", "Beta", "Gamma", None)
    listings = table(
        "hotel_catalog",
        [listing(10 * n, hotel_name=name) for n, name in enumerate(names)],
    )
    named_vectors = [
        ("Alpha", [0.0] * 24),
        ("Alpha ", [0.5] * 24),
        ("Beta", [1.0]),
        (None, [1.0] * 24),
    ]
    rows = [
        (n, None, name, None, vector) for n, (name, vector) in enumerate(named_vectors)
    ]
    vectors = table("hotel_vectors", rows)
    location = str(tmp_path / "index")

    documents = build_index(listings, vectors, location)
    assert to_sorted_tuples(documents.select("id", "tower_embedding")) == [
        (1, [0.5] * 24),
        (3, None),
        (4, None),
    ]
    assert to_sorted_tuples(read_rejected(spark, location).select("id", "status")) == [
        (2, "rejected_length")
    ]

    build_index(listings.filter("line_no = 10"), None, location)
    assert "without vectors" in caplog.text
    assert to_sorted_tuples(
        read_index(spark, location).select("id", "name", "tower_embedding")
    ) == [(1, "Beta", None)]
    assert read_rejected(spark, location).isEmpty()


def make_change(change_id, hotel_code, hour, kind="upsert", **fields):
    metadata = {
        "change_id": change_id,
        "change_kind": kind,
        "changed_at": at(hours=hour),
    }
    return metadata | {"hotel_code": hotel_code, "county_name": "Netherlands"} | fields


def test_merge_ignores_stale_changes_and_is_idempotent(spark, table, tmp_path):
    index = LiveIndex(spark, str(tmp_path))
    index.start(
        table("hotel_catalog", [listing(1), listing(2), listing(3), listing(4)])
    )
    initial_changes = [
        make_change(1, 1, 5, "delete"),
        make_change(2, 2, 5, county_name="Elsewhere"),
        make_change(3, 3, 5, "delete"),
    ]
    late_changes = [
        make_change(4, 1, 4),
        make_change(5, 2, 4),
        make_change(6, 3, 5),
        make_change(7, 9, 1),
    ]
    invalid_changes = [
        make_change(8, None, 9),
        make_change(9, 4, 9, "merge"),
        make_change(9, 4, 9, "merge"),
    ]
    index.merge(table("catalog_changes", initial_changes))
    index.merge(table("catalog_changes", late_changes + invalid_changes))
    assert to_sorted_tuples(index.documents().select("hotel_id", "change_id")) == [
        (3, 6),
        (4, None),
        (9, 7),
    ]
    rejected_df = index.set_aside.read().select("change_id", "reason")
    assert to_sorted_tuples(rejected_df) == [(8, "no_hotel_code"), (9, "unknown_kind")]

    paths_before_replay = sorted(tmp_path.rglob("*"))
    index.merge(
        table("catalog_changes", initial_changes + late_changes + invalid_changes)
    )
    assert sorted(tmp_path.rglob("*")) == paths_before_replay


def test_recomputing_one_date_overwrites_only_that_partition(spark, table, tmp_path):
    def make_impressions(*days):
        rows = [
            {"impression_id": n, "hotel_id": 1, "shown_at": at(days=day)}
            for n, day in enumerate(days)
        ]
        return table("impressions", rows)

    path = str(tmp_path / "store")
    write_all_partitions(make_impressions(0, 1, 2), path)
    overwrite_date_partition(
        make_impressions(-28, -27, 0, 0, 1, 1.99, 2, 2), path, date(2025, 3, 4)
    )
    features_df = spark.read.parquet(path).select("feature_date", "shown", "shown_28d")
    assert to_sorted_tuples(features_df) == [
        (date(2025, 3, 3), 1, 0),
        (date(2025, 3, 4), 2, 3),
        (date(2025, 3, 5), 1, 2),
    ]


def test_failed_rebuild_leaves_previous_index_readable(spark, table, tmp_path):
    def rebuild(name, **column_overrides):
        listings = table("hotel_catalog", [listing(1, hotel_name=name)]).withColumns(
            column_overrides
        )
        return build_index(listings, None, str(tmp_path))

    with pytest.raises(IndexNotFound):
        read_index(spark, str(tmp_path))
    for name in ("First", "Second"):
        rebuild(name)
    with pytest.raises(Exception, match="made-up failure"):
        rebuild("Broken", address=F.raise_error("made-up failure").cast("string"))
    assert to_sorted_tuples(read_index(spark, str(tmp_path)).select("name")) == [
        ("Second",)
    ]
    assert to_sorted_tuples(rebuild("Third").select("name")) == [("Third",)]


def test_search_falls_back_to_catalogue_without_index_or_classifier(
    table, tmp_path, registry
):
    search_log = table(
        "search_log", [{"search_id": 1, "query_text": "zand for 2 adults"}]
    )
    lexicon = table(
        "lexicon", [(word, 9, None, False, None) for word in ("sand", "for", "adults")]
    )
    listings = table(
        "hotel_catalog", [listing(5, city_name="Oud"), listing(7, city_name="Zand ")]
    )
    responses = build_search_responses(
        search_log,
        str(tmp_path / "nowhere"),
        lexicon,
        registry,
        fallback_listings=listings,
    )
    assert to_sorted_tuples(
        responses.select("destination", "guests", "tier", "id", "city")
    ) == [("Zand", 2, None, 2, "Zand")]


def test_successive_probes_reuse_index_without_rewriting_it(table, tmp_path):
    vectors = [[1.0] * 24, [1.0] * 12 + [-1.0] * 12]
    listings = table(
        "hotel_catalog", [listing(n, hotel_name=f"Inn {n}") for n in range(3)]
    )
    vectors_df = table(
        "hotel_vectors",
        [(n, None, f"Inn {n}", None, vector) for n, vector in enumerate(vectors)],
    )
    build_index(listings, vectors_df, str(tmp_path))
    initial_mtimes = get_file_mtimes(tmp_path)
    for n, vector in enumerate(vectors):
        results = retrieve_nearest_documents(
            table("vector_requests", [(1, vector, 1, None)]), str(tmp_path)
        )
        assert to_sorted_tuples(results.select("name")) == [(f"Inn {n}",)]
    assert get_file_mtimes(tmp_path) == initial_mtimes
