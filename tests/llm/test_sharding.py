"""Tests for shard balancing, duplicate grouping and slot assignment."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from staylens.llm import queries
from staylens.llm.sharding import assign_shards, pack, write_shards
from staylens.llm.tables import read_corpus
from tests.llm.support import EDGE_CASE_TEXTS, random_text, write_documents
from tests.support import to_sorted_tuples


def assert_contiguous_slots(assignments):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def max_shard_imbalance(assignments):
    loads = (
        assignments.assign(rows=1).groupby("shard")[["size", "tokens", "rows"]].sum()
    )
    return (loads / loads.mean() - 1).abs().max().max()


def test_pack_assigns_group_to_shard_with_best_matching_capacity():
    loads = np.array([[1.0, 3.0], [4.0, 1.0], [1.0, 1.0]])
    assert pack(loads, np.array([[4.0, 1.0], [2.0, 4.0]])).tolist() == [1, 0, 1]


def test_shards_are_balanced_and_duplicate_texts_are_colocated(spark, sample_dir):
    documents = read_corpus(spark, sample_dir)
    assignments = (
        queries.balanced_shards(spark, sample_dir).join(documents, "doc_id").toPandas()
    )
    assert (
        len(assignments) == 1000
        and set(assignments.shard) == set(range(40))
        and max_shard_imbalance(assignments) < 0.08
    )
    assert (assignments.groupby("text").shard.nunique() == 1).all()
    assert_contiguous_slots(assignments)


@pytest.mark.parametrize(
    ("copied", "groups_per_lane", "parts"),
    [("Gone", 300, [0]), ("the same text again" * 4, 50_000, [1, 2, 3])],
)
def test_skewed_group_is_split_by_byte_size_not_row_count(
    corpus, copied, groups_per_lane, parts
):
    documents = corpus(
        [copied] * 1000 + [random_text(seed, 1 + seed % 40) for seed in range(2000)]
    )
    assignments = assign_shards(documents, 8, groups_per_lane)
    assert to_sorted_tuples(assignments) == to_sorted_tuples(
        assign_shards(documents.repartition(5), 8, groups_per_lane)
    )
    assignments = assignments.toPandas()
    shard_bytes = assignments.groupby("shard")["size"].sum()
    duplicates = assignments[assignments.doc_id < 1000]
    assert (shard_bytes / shard_bytes.mean() - 1).abs().max() < 0.05
    assert (
        sorted(duplicates.groupby("shard").part.max()) == parts
        and assignments.part.sum() == duplicates.part.sum()
    )
    assert_contiguous_slots(assignments)


def test_balanced_shards_matches_reference_bin_packing(spark, tmp_path):
    texts = [
        random_text(seed, 20 + seed) for seed in range(40) for _ in range(1 + seed % 3)
    ]
    write_documents(tmp_path, texts)
    raw_loads = {
        text: ((len(text) + 16) * n, len(text.split()) * n, n)
        for text, n in Counter(texts).items()
    }
    scales = [
        math.sqrt(weight) / sum(column)
        for weight, column in zip((8, 1, 1), zip(*raw_loads.values()))
    ]
    loads = {text: np.multiply(load, scales) for text, load in raw_loads.items()}
    capacities = [sum(loads.values()) / 5 for _ in range(5)]
    expected = {}
    for text, load in sorted(loads.items(), key=lambda entry: -math.hypot(*entry[1])):
        best_shard = expected[text] = max(
            range(5), key=lambda shard: capacities[shard] @ load
        )
        capacities[best_shard] = (capacities[best_shard] - load).clip([-math.inf, 0, 0])
    assignments = queries.balanced_shards(spark, str(tmp_path), 5).select(
        "doc_id", "shard"
    )
    assert to_sorted_tuples(assignments) == [
        (doc_id, expected[text]) for doc_id, text in enumerate(texts)
    ]


def test_edge_case_long_and_duplicate_rows_are_sized_and_written(
    spark, corpus, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 200_000)]
    documents = corpus(texts).union(corpus(texts))
    assignments_df = assign_shards(documents, 3)
    assignments = assignments_df.toPandas()
    encoded_texts = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data))
        for doc_id, data in enumerate(encoded_texts)
    ]
    assert sorted(
        zip(
            assignments.doc_id, assignments["size"], assignments.text_crc32, strict=True
        )
    ) == sorted(expected * 2)
    assert_contiguous_slots(assignments)

    write_shards(documents, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_sorted_tuples(written_df.select("doc_id", "shard")) == to_sorted_tuples(
        assignments_df.select("doc_id", "shard")
    )


def test_empty_table_has_no_shard_assignments(corpus):
    assert assign_shards(corpus([]), 4).count() == 0
