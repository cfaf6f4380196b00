"""Test handling of null IDs and of duplicate IDs whose rows have different content."""

import pytest

import corpus_pipeline
from staylens.llm import queries
from staylens.llm.minhash import find_near_duplicates
from staylens.llm.range_join import find_cosine_duplicates
from staylens.llm.sharding import assign_shards, write_shards
from staylens.llm.tables import SCHEMAS, read_corpus
from tests.llm.support import collect_by_id, random_text
from tests.support import to_sorted_tuples, write_rows

A, B, C, D, E = (random_text(seed, 20) for seed in range(5))
# Document 2 transitively links 1 and 3. Document 4 has two texts that no other ID shares, one of them duplicated.
ROWS = [
    (1, A),
    (2, A),
    (2, B),
    (3, B),
    (4, C),
    (4, C),
    (4, D),
    (None, A),
    (None, E),
    (None, None),
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_ids")
    write_rows(
        data_dir / "documents.parquet",
        SCHEMAS["documents"],
        [(*row, "xx", "s", None) for row in ROWS],
    )
    write_rows(
        data_dir / "labels.parquet",
        SCHEMAS["labels"],
        [(2, 1, None), (4, 1, 0), (None, 1, 0)],
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        "piece_encodings",
        "quality_verdicts",
        "language_predictions",
        "personal_data_spans",
    ],
)
def test_row_wise_operators_return_one_result_per_row(spark, odd_dir, query):
    results = to_sorted_tuples(
        getattr(queries, query)(spark, odd_dir).drop("top_score", "bits_per_byte")
    )
    assert [row[0] for row in results] == [doc_id for doc_id, _ in ROWS]
    assert not any(None in row[1:] for row in results)


def test_cross_entropy_aggregates_rows_with_the_same_id(spark, odd_dir):
    scores = queries.cross_entropy_scores(spark, odd_dir).filter("score IS NOT NULL")
    assert to_sorted_tuples(scores.select("doc_id", "n_tokens")) == [
        (1, 21),
        (2, 42),
        (3, 21),
        (4, 63),
        (None, 42),
    ]


def test_duplicate_ids_merge_components_and_null_ids_stay_unlinked(spark, odd_dir):
    actual = find_near_duplicates(read_corpus(spark, odd_dir)).drop("n_shingles")
    components = {1: 1, 2: 1, 3: 1, 4: 4, None: None}
    assert to_sorted_tuples(actual) == [
        (doc_id, components[doc_id], components[doc_id] == doc_id) for doc_id, _ in ROWS
    ]


def test_deduplication_keeps_null_ids_and_distinct_texts_of_retained_ids(
    spark, odd_dir
):
    deduplicated = corpus_pipeline.drop_near_duplicates(
        spark, read_corpus(spark, odd_dir), odd_dir
    )
    expected = [(1, A), (4, C), (4, D), (None, A), (None, E), (None, None)]
    assert (
        sorted(
            to_sorted_tuples(deduplicated.select("doc_id", "text")), key=expected.index
        )
        == expected
    )


def test_source_mix_excludes_null_ids(spark, odd_dir):
    mixed = collect_by_id(queries.source_mix(spark, odd_dir))
    assert {doc_id: row.size for doc_id, row in mixed.items()} == {
        1: 20,
        2: 40,
        3: 20,
        4: 60,
    }
    assert (mixed[1].source_size, mixed[1].target) == (140, 210)
    assert 150 < sum(row.taken for row in mixed.values()) <= 210


def test_every_row_is_written_to_its_assigned_shard(spark, odd_dir, tmp_path):
    documents = read_corpus(spark, odd_dir)
    assignments = assign_shards(documents, 3)
    write_shards(documents, assignments, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert written.columns == [*documents.columns, "slot", "shard"]
    actual = written.selectExpr("doc_id", "crc32(coalesce(text, ''))", "shard")
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        assignments.select("doc_id", "text_crc32", "shard")
    )


def test_vectors_with_the_same_id_count_edges_separately_and_share_a_component(crowded):
    unit_x = [1.0, 0.0, 0.0]
    unit_y = [0.0, 1.0, 0.0]
    unit_z = [0.0, 0.0, 1.0]
    rows = [
        (1, unit_x),
        (2, unit_x),
        (2, unit_y),
        (2, unit_z),
        (3, [0.1, 1.0, 0.0]),
        (None, unit_x),
        (None, [1.0] * 3),
    ]
    actual = find_cosine_duplicates(
        crowded("embeddings", [(*row, None) for row in rows])
    )
    component_rows = [
        (1, 1, 1, True),
        (2, 0, 1, False),
        (2, 1, 1, False),
        (2, 1, 1, False),
        (3, 1, 1, False),
    ]
    assert to_sorted_tuples(actual) == [
        *component_rows,
        (None, 0, None, True),
        (None, 0, None, True),
    ]
