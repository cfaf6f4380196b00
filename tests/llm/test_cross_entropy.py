"""Tests for cross-entropy difference scoring against pure-Python reference bigram models."""

import math
from collections import Counter
from itertools import pairwise
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from staylens.llm import queries
from staylens.llm.cross_entropy import fit_and_score, fit_models, score_documents
from staylens.llm.tables import read_corpus
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, random_text, split_words


def reference_bigram_model(training_texts, vocabulary):
    def extract_bigrams(text):
        tokens = [
            word if word in vocabulary else "<other>" for word in split_words(text)
        ]
        return list(pairwise(["<edge>", *tokens, "<edge>"])) if tokens else []

    bigram_counts = Counter(
        bigram for text in training_texts for bigram in extract_bigrams(text)
    )
    unigram_counts = Counter(word for _, word in bigram_counts.elements())
    distinct_successors = Counter(context for context, _ in bigram_counts)

    def probability(context, word):
        unigram_prob = (unigram_counts[word] + 1) / (
            unigram_counts.total() + len(vocabulary) + 2
        )
        discounted_count = max(bigram_counts[context, word] - 1, 0)
        return (
            (discounted_count + distinct_successors[context] * unigram_prob)
            / unigram_counts[context]
            if unigram_counts[context]
            else unigram_prob
        )

    assert sum(
        probability("<edge>", word) for word in (*vocabulary, "<other>", "<edge>")
    ) == pytest.approx(1)
    return lambda text: fmean(
        -math.log2(probability(*bigram)) for bigram in extract_bigrams(text)
    )


@pytest.mark.parametrize("frequent_share", [1e-6, 0.002, 2.0])
def test_losses_match_reference_for_any_bigram_lookup_strategy(corpus, frequent_share):
    texts = [
        *(random_text(seed, 90, "ab" if seed < 12 else "abc") for seed in range(30)),
        random_text(0, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    documents = corpus(texts)
    rows = collect_by_id(
        score_documents(
            documents, fit_models(documents, F.col("doc_id") < 8, 1e-6, frequent_share)
        )
    )

    word_counts = Counter(word for text in texts[:8] for word in split_words(text))
    vocabulary = {word for word, count in word_counts.items() if count > 1}
    target_loss = reference_bigram_model(texts[:8], vocabulary)
    background_loss = reference_bigram_model(texts, vocabulary)
    for doc_id, text in enumerate(texts):
        if split_words(text):
            expected = (
                len(split_words(text)) + 1,
                target_loss(text),
                background_loss(text),
                target_loss(text) - background_loss(text),
            )
            assert rows[doc_id][1:] == pytest.approx(expected, abs=1e-5)
        else:
            assert rows[doc_id][1:] == (0, None, None, None)


def test_scores_are_independent_of_broadcast_thresholds(corpus):
    documents = corpus(
        [*(random_text(seed, 90, "abc") for seed in range(30)), *EDGE_CASE_TEXTS]
    )
    is_trusted = F.col("doc_id") < 8
    expected = collect_by_id(
        score_documents(documents, fit_models(documents, is_trusted, 0.0))
    )
    for word_share, frequent_share in [(0.01, 0.002), (2.0, 2.0)]:
        models = fit_models(documents, is_trusted, word_share, frequent_share)
        assert collect_by_id(score_documents(documents, models)) == expected
        assert len(models.vocabulary.common) <= 1 / word_share
        assert len(models.frequent_terms) <= 1 / frequent_share
    assert (
        collect_by_id(fit_and_score(documents.repartition(7), is_trusted, 0.01))
        == expected
    )


def test_rare_word_losses_match_reference_on_unseen_texts_across_arrow_batches(
    spark, corpus
):
    training_texts = [random_text(seed, 90, "abc") for seed in range(20)]
    unseen_texts = [
        *(random_text(seed, 40, "abcd") for seed in range(20, 30)),
        "nothing known",
    ]
    word_counts = Counter(
        word for text in training_texts[:8] for word in split_words(text)
    )
    vocabulary = {word for word, count in word_counts.items() if count > 1}
    target_loss = reference_bigram_model(training_texts[:8], vocabulary)
    background_loss = reference_bigram_model(training_texts, vocabulary)

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        models = fit_models(corpus(training_texts), F.col("doc_id") < 8, 0.01, 0.002)
        rows = collect_by_id(
            score_documents(corpus([*unseen_texts, "", None, ""]), models)
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(rows) == len(unseen_texts) + 3
    for doc_id, text in enumerate(unseen_texts):
        assert rows[doc_id][2:4] == pytest.approx(
            (target_loss(text), background_loss(text)), abs=1e-5
        )


def test_handles_no_trusted_documents_duplicate_rows_and_empty_input(corpus):
    documents = corpus(["a b a b"])
    duplicated = documents.union(documents)
    (row,) = score_documents(
        duplicated, fit_models(duplicated, F.lit(None).cast("boolean"))
    ).collect()
    assert (row.n_tokens, row.target_bits) == (10, 1.0)
    assert score_documents(corpus([]), fit_models(corpus([]), F.lit(True))).count() == 0


def test_low_quality_text_scores_worse_than_high_quality_text_outside_target_set(
    spark, large_dir
):
    labels = read_corpus(spark, large_dir, "labels").filter("quality = 0 OR toxic = 1")
    scores = queries.cross_entropy_scores(spark, large_dir).join(labels, "doc_id")
    median_by_quality = dict(scores.groupBy("quality").agg(F.median("score")).collect())
    assert median_by_quality[1] < median_by_quality[0]
