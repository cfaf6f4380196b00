"""Test per-source mixing targets and the weighted fair queueing schedule."""

import pytest
from pyspark.sql import functions as F

from staylens.functions.chance import ticket
from staylens.llm import mixing, queries
from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tests.support import to_sorted_tuples


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(table):
    sources = [
        ("a", 10, 5.0),
        ("b", 100, 2.0),
        ("c", 1000, 1.0),
        (None, 1000, 2.0),
        ("unweighted", 50, None),
    ]
    targets = mixing.compute_source_targets(
        table("source string, source_size bigint, weight double", sources), 700, 2
    )
    assert dict(targets.select("source", "target").collect()) == pytest.approx(
        {"a": 20, "b": 200, "c": 160, None: 320, "unweighted": 0}
    )


def test_schedule_matches_reference_queue_regardless_of_partitioning(crowded):
    sources = ["hot", "hot", "Z", "é", None, "a"]
    rows = [
        {"doc_id": i, "source": sources[i % 6], "text": random_text(i, i % 7)}
        for i in range(600)
    ]
    sizes = mixing.compute_document_sizes(crowded("documents", rows).repartition(7))
    targets, schedule = mixing.plan_mix(sizes)
    assert dict(targets.select("source", "weight").collect()) == {
        "Z": 5,
        "a": 2,
        "hot": 1,
        "é": 5,
        None: 2,
    }

    copies = mixing.with_targets(sizes, targets).withColumn(
        "epoch", F.explode(F.lit([0, 1]))
    )
    copies = copies.where("size > 0").withColumn(
        "lot", ticket("mix", 0, "doc_id", "epoch")
    )
    queue = copies.toPandas().sort_values(["epoch", "lot"])
    queue["finish"] = (
        queue.groupby("source", dropna=False)["size"].cumsum() / queue.target
    )
    queue = queue.sort_values(["finish", "doc_id"])
    selected = queue[queue["size"].cumsum() <= 1.5 * sum(i % 7 for i in range(600))]
    assert to_sorted_tuples(schedule.select("position", "doc_id")) == list(
        enumerate(selected.doc_id)
    )


def test_source_totals_are_within_tolerance_of_targets(spark, large_dir):
    mixed = queries.source_mix(spark, large_dir).toPandas()
    sources = mixed.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum")
    )
    assert len(mixed) == 10_000 and set(mixed.taken / mixed["size"]) <= {0, 1, 2}
    assert sources.target.sum() == pytest.approx(1.5 * mixed["size"].sum())
    assert (sources.taken / sources.target).between(0.95, 1.05).all()


def test_edge_case_rows_follow_schedule_order_and_preserve_columns(corpus):
    base_df = corpus([*EDGE_CASE_TEXTS, random_text(1, 200_000)])
    documents = base_df.union(base_df.where("doc_id = 3"))
    _, schedule = mixing.plan_mix(mixing.compute_document_sizes(documents), volume=2)
    scheduled_ids = [
        doc_id for _, doc_id in to_sorted_tuples(schedule.select("position", "doc_id"))
    ]
    mixed = mixing.apply_mix_schedule(documents, schedule)
    assert (
        sorted(scheduled_ids) == sorted([3, 4, 5, 6, 7] * 2)
        and mixed.columns == documents.columns
    )
    assert [row.doc_id for row in mixed.collect()] == [
        doc_id for doc_id in scheduled_ids for _ in range(1 + (doc_id == 3))
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_schedule_is_empty_when_corpus_has_no_words(corpus, texts):
    assert mixing.plan_mix(mixing.compute_document_sizes(corpus(texts)))[1].count() == 0
