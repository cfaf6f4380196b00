"""Tests for held-out accuracy, parity with a reference scorer, and the counterfactual penalty.

All sentences here, including the insults, are synthetic test data.
"""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staylens.llm import queries
from staylens.llm.tables import read_corpus
from staylens.llm.toxicity import IdentityTermSwapper, ToxicityModel, fit_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tests.support import assert_same_rows, to_sorted_tuples

LABELLED_SCHEMA = "text string, toxic int, weight string"


def reference_score(model, text):
    words = re.findall(r"[^\W\d_]+", (text or "").lower())
    counts = Counter(
        [
            *words,
            *(word[:n] + "*" for word in words for n in range(3, 7) if len(word) >= n),
        ]
    )
    features = (
        math.sqrt(50 * counts[term] / (len(words) + 50)) for term in model.terms
    )
    return 1 / (1 + math.exp(-model.intercept - math.sumprod(features, model.weights)))


def make_biased_sentences():
    """Build training rows where two identity groups appear only in toxic text and two only in non-toxic text.

    Some toxic rows use words too rare for the model to learn.
    """
    rng = random.Random(3)
    filler = random_text(0, 30).split()

    def make_sentence(groups, descriptors):
        claim = f"Those {rng.choice(groups)} are {rng.choice(descriptors)}."
        return " ".join([claim, *rng.sample(filler, 6)])

    insults = ("idiots", "scum", "morons", "vermin")
    benign_words = ("kind", "here", "busy", "welcome")
    rows = [
        (make_sentence(["muslims", "lesbians", "muslims", "drivers"], insults), 1)
        for _ in range(150)
    ]
    rows += [
        (make_sentence(["muslims", "lesbians"], [random_text(seed, 1, "tuvwxyz")]), 1)
        for seed in range(40)
    ]
    rows += [
        (make_sentence(["christians", "men", "drivers"], benign_words), 0)
        for _ in range(450)
    ]
    return [(*row, "extra") for row in rows]


def test_sentences_with_identity_terms_are_paired_with_swapped_copies():
    swapper = IdentityTermSwapper([("he", "she"), ("cats", "dogs", "hens")])
    assert sorted(swapper.pairs("He likes CATS! The shed is red.\nhe likes cats")) == [
        ("he likes cats", "she likes dogs"),
        ("he likes cats", "she likes hens"),
    ]
    with pytest.raises(ValueError, match="at least two"):
        IdentityTermSwapper([("alone",)])


def test_counterfactual_penalty_removes_false_positives_and_still_flags_abuse(
    table, corpus
):
    labelled_df = table(LABELLED_SCHEMA, make_biased_sentences())
    groups = ("Muslims", "lesbians", "Christians", "Hindus")
    neutral_texts = [
        f"My neighbours are {group} and {group} live next door" for group in groups
    ]
    documents = corpus(
        [*neutral_texts, *(f"Those {group} are scum" for group in groups)]
    )
    baseline, debiased = (
        to_sorted_tuples(fit_toxicity(labelled_df, strength).score(documents))
        for strength in (0.0, 4.0)
    )
    assert [predicted for _, _, predicted in baseline[:4]] == [1, 1, 0, 0]
    assert [predicted for _, _, predicted in debiased] == [0] * 4 + [1] * 4
    for variants in (debiased[:4], debiased[4:]):
        assert (
            max(score for _, score, _ in variants)
            - min(score for _, score, _ in variants)
            < 0.02
        )


def test_edge_case_long_and_duplicate_texts_match_reference_scorer(
    spark, table, corpus, crowded, tmp_path
):
    invalid_rows = [
        ("scum", None, None),
        ("kind", 7, None),
        (None, 0, None),
        ("", 1, None),
    ]
    fit_toxicity(table(LABELLED_SCHEMA, make_biased_sentences() + invalid_rows)).save(
        spark, str(tmp_path / "model.json")
    )
    model = ToxicityModel.load(spark, str(tmp_path / "model.json"))
    texts = [
        *EDGE_CASE_TEXTS,
        "“IDIOTS”—scummy",
        random_text(1, 300_000, "qxz") + " vermin" * 6000,
    ]
    documents = (
        corpus(texts)
        .union(corpus(texts))
        .union(crowded("documents", [{"text": "scum"}]))
    )
    cases = [
        *((doc_id, text) for doc_id, text in enumerate(texts) for _ in range(2)),
        (None, "scum"),
    ]
    expected = [
        (
            doc_id,
            reference_score(model, text),
            int(doc_id is None or doc_id >= len(EDGE_CASE_TEXTS)),
        )
        for doc_id, text in cases
    ]
    assert_same_rows(model.score(documents), expected)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.1), ([0] * 9, 0.01), ([1] * 9, 0.91)]
)
def test_scores_fall_back_to_class_prior_when_a_class_is_missing(
    table, corpus, labels, score
):
    model = fit_toxicity(
        table(LABELLED_SCHEMA, [("some words", label, None) for label in labels])
    )
    assert [
        row.score for row in model.score(corpus(["some", None])).collect()
    ] == pytest.approx([score] * 2)
    assert (
        model.score(corpus([None])).count() == 1
        and model.score(corpus([])).count() == 0
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, large_dir, tmp_path
):
    labels = read_corpus(spark, large_dir, "labels")
    scores = (
        queries.toxicity_scores(spark, large_dir)
        .join(labels, "doc_id", "left")
        .sort("doc_id")
        .toPandas()
    )
    flag_rates = scores[scores.held_out].groupby("toxic").predicted.mean()
    assert len(scores) == 10_000 and flag_rates[1] > 0.9 and flag_rates[0] < 0.01

    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    flipped_labels = labels.withColumn(
        "toxic", F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    rerun_scores = (
        queries.toxicity_scores(spark, str(tmp_path)).sort("doc_id").toPandas()
    )
    assert rerun_scores.score.tolist() == pytest.approx(scores.score.tolist(), abs=1e-6)
