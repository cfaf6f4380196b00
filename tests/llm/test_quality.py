"""Test rule-based metrics against SQL and hand-computed values, and the likelihood ratio on held-out labels."""

import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from staylens.llm import queries
from staylens.llm.quality import fit_log_ratios, evaluate_quality
from staylens.llm.tables import SCHEMAS, read_corpus, with_trusted_flag
from tests.llm.support import collect_by_id, random_text, stated, write_documents
from tests.support import assert_same_rows, to_sorted_tuples, write_rows

NEUTRAL_WEIGHTS = [0.0]


def test_metrics_match_hand_computed_values(corpus):
    expected = {
        None: (0, 0, 0, 0, 0, True),
        " \t\n\n": (0, 0, 0, 0, 0, True),
        "a <b>\n \na <b>\n \n😀 #": (5, 11, 5, 1, 0, True),
        "x x x x x": (5, 5, 0, 0, 0, True),
        "x x x x x x": (6, 6, 0, 0, 6, True),
        "a b c d e f g h i j": (10, 10, 0, 0, 0, False),
        "a b c d e f - a b c d e f": (13, 13, 0, 0, 12, True),
        "a b c d e a b c d e "
        + " ".join(map(str, range(10, 50))): (50, 90, 0, 0, 10, False),
        "a b c d e a b c d e "
        + " ".join(map(str, range(10, 49))): (49, 88, 0, 0, 10, True),
        "go on\n" * 150_000: (300_000, 600_000, 0, 149_999, 300_000, True),
    }
    rows = to_sorted_tuples(evaluate_quality(corpus(list(expected)), NEUTRAL_WEIGHTS))
    assert [row[1:7] for row in rows] == list(expected.values())
    assert all(kept != failed for *_, failed, kept, _ in rows)


def test_sample_metrics_match_reference_sql(spark, sample_dir):
    expected = stated(sample_dir, "base_quality_measures")
    assert_same_rows(
        queries.quality_verdicts(spark, sample_dir).select(expected.column_names),
        expected,
    )


def test_log_ratio_is_mean_over_unigrams_and_bigrams(corpus):
    # Every n-gram has an expected count of 0.5. The observed count is 1 for trusted n-grams and 0 for the rest.
    documents = corpus(["good text", "bad stuff"])
    rows = collect_by_id(
        evaluate_quality(
            documents, fit_log_ratios(documents, F.col("doc_id") == 0, smoothing=2.0)
        )
    )
    assert (rows[0].log_ratio, rows[1].log_ratio) == pytest.approx((0.1823, -0.2231))


def test_predictions_agree_with_held_out_labels(spark, large_dir):
    documents = read_corpus(spark, large_dir).repartition(4)
    labels = read_corpus(spark, large_dir, "labels")
    log_ratios = fit_log_ratios(
        with_trusted_flag(documents, labels.where("doc_id % 4 > 0")), F.col("trusted")
    )
    held_out = labels.where("doc_id % 4 = 0")
    predictions = evaluate_quality(documents.join(held_out, "doc_id"), log_ratios).join(
        held_out, "doc_id"
    )
    keep_rates = dict(
        predictions.where("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.15


def test_falls_back_to_rules_without_trusted_rows(corpus):
    base_df = corpus([random_text(1, 30), None])
    duplicated_df = base_df.union(base_df)
    predictions = evaluate_quality(
        duplicated_df,
        fit_log_ratios(duplicated_df, F.lit(None).cast("boolean"), buckets=64),
    )
    assert to_sorted_tuples(predictions.select("doc_id", "kept")) == [
        (0, True),
        (0, True),
        (1, False),
        (1, False),
    ]
    assert (
        evaluate_quality(
            corpus([]), fit_log_ratios(corpus([]), F.lit(True), buckets=64)
        ).count()
        == 0
    )


def test_query_matches_reference_likelihood_ratio(spark, tmp_path):
    # The vocabulary is small enough that the n-grams have no hash bucket collisions.
    texts = [
        " ".join(random_text(i, 12, "abcde" if i % 3 else "defgh").replace(" ", ""))
        for i in range(30)
    ]
    write_documents(tmp_path, texts)
    write_rows(
        tmp_path / "labels.parquet",
        SCHEMAS["labels"],
        [(doc_id, 1, 0) for doc_id in range(1, 30, 3)],
    )
    ngrams = [[*text.split(), *pairwise(text.split())] for text in texts]
    trusted_counts = Counter(sum(ngrams[1::3], []))
    corpus_counts = Counter(sum(ngrams, []))
    trusted_fraction = trusted_counts.total() / corpus_counts.total()
    expected_ratios = [
        sum(
            math.log(
                (trusted_counts[ngram] + 2)
                / (corpus_counts[ngram] * trusted_fraction + 2)
            )
            for ngram in doc_ngrams
        )
        / len(doc_ngrams)
        for doc_ngrams in ngrams
    ]
    actual = queries.quality_verdicts(spark, str(tmp_path)).sort("doc_id").toPandas()
    assert actual.log_ratio.tolist() == pytest.approx(expected_ratios, abs=1e-4)
    assert actual.kept.tolist() == [
        doc_id % 3 > 0 and not failed
        for doc_id, failed in enumerate(actual.base_failed)
    ]
