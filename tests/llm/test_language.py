"""Test cross-parsing against a substring search reference, and language ID accuracy on held-out documents."""

import math
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.llm import language, queries
from staylens.llm.blocks import to_ragged_bytes
from staylens.llm.tables import SCHEMAS, read_corpus
from tests.llm.support import random_text
from tests.support import assert_same_rows, to_sorted_tuples, write_rows


def reference_phrases(text, exemplar):
    phrase_count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in exemplar:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.text("abc ", min_size=1, max_size=80),
    st.lists(st.text("abcd ", max_size=40), min_size=1, max_size=5),
)
def test_phrase_counts_match_greedy_longest_match_parse(exemplar, texts):
    texts = [*texts, exemplar * 30, "".join(texts) * 40, "a" * 2000]
    chunks, bounds = language.to_chunk_matrix(*to_ragged_bytes(pa.array(texts)))
    phrase_counts = language.count_phrases(
        language.build_suffix_automaton(exemplar.encode()), chunks, bounds
    )
    assert phrase_counts.tolist() == [
        reference_phrases(text, exemplar) for text in texts
    ]


def test_texts_in_a_batch_are_normalized_independently():
    data, offsets = language.normalize_to_bytes(
        pa.array(["Él!! 42 va.", "", "?? x", "y"])
    )
    assert (data.tobytes().decode(), offsets.tolist()) == (
        "él va  xy",
        [0, 7, 7, 9, 10],
    )


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    documents = read_corpus(spark, sample_dir)
    predictions = queries.language_predictions(spark, sample_dir)
    joined = predictions.join(documents, "doc_id").toPandas()
    held_out = joined[joined.held_out]
    assert len(joined) == 1000 and joined.score.between(0, 1).all()
    assert len(held_out) > 200 and (held_out.lang == held_out.lang_pred).mean() > 0.97

    corrupted_lang = F.when(
        F.col("doc_id").isin(held_out.doc_id.tolist()), "xx"
    ).otherwise(F.col("lang"))
    documents.withColumn("lang", corrupted_lang).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_sorted_tuples(
        queries.language_predictions(spark, str(tmp_path))
    ) == to_sorted_tuples(predictions)


def test_edge_case_tied_long_and_duplicate_texts(crowded, corpus):
    training_rows = [
        (0, "abab" * 9, "ab"),
        (1, "cdcd" * 9, "cd"),
        (2, "cdcd", None),
        (3, None, "ef"),
        (4, "42", "ef"),
    ]
    automata = language.fit_automata(
        crowded("documents", [(*row, None, None) for row in training_rows])
    )
    documents = corpus([None, "", "12 !", "zzz", "CDCD" * 300_000, "abab", "abab"])
    predictions = documents.select(
        "doc_id", language.predict_language(documents, automata).alias("it")
    )
    rows = to_sorted_tuples(
        predictions.select("doc_id", "it.lang", F.col("it.score") > 0)
    )
    expected = [("und", False)] * 3 + [
        ("ab", False),
        ("cd", True),
        ("ab", True),
        ("ab", True),
    ]
    assert [row[1:] for row in rows] == expected

    filtered = language.filter_identified_language(documents, automata)
    assert filtered.columns == documents.columns
    assert to_sorted_tuples(filtered.select("doc_id", "lang", "found")) == [
        (4, "cd", "extra"),
        (5, "ab", "extra"),
        (6, "ab", "extra"),
    ]


def test_empty_table_fits_no_automata(corpus):
    assert language.fit_automata(corpus([])) == []
    assert language.filter_identified_language(corpus(["some words"]), []).count() == 0
    assert language.filter_identified_language(corpus([]), []).count() == 0


def test_phrase_can_span_multiple_chunks():
    exemplar = random_text(1, 900)
    chunked = language.to_chunk_matrix(
        *to_ragged_bytes(pa.array([exemplar[5:], "", exemplar[:1024], exemplar * 2]))
    )
    assert language.count_phrases(
        language.build_suffix_automaton(exemplar.encode()), *chunked
    ).tolist() == [1, 0, 1, 2]


def test_300_languages_match_reference_cross_parse(spark, tmp_path):
    # Repeat each text enough times that at least one copy lands in the training split.
    exemplars = {f"l{n:03d}": random_text(n, 20 + n % 9) for n in range(300)}
    labeled_texts = [(text, lang) for lang, text in exemplars.items() for _ in range(8)]
    texts = [
        random_text(seed, 150) + " " + exemplars["l299"].upper() * seed + "?!"
        for seed in range(4)
    ]
    rows = [(-1 - i, text, None) for i, text in enumerate(texts)] + [
        (i, *row) for i, row in enumerate(labeled_texts)
    ]
    write_rows(
        tmp_path / "documents.parquet",
        SCHEMAS["documents"],
        [(*row, None, None) for row in rows],
    )

    def reference_prediction(text):
        normalized = re.sub("[^a-z]+", " ", text.lower())
        costs = (
            (
                reference_phrases(normalized, exemplar)
                * (math.log2(len(exemplar)) + 8),
                lang,
            )
            for lang, exemplar in exemplars.items()
        )
        (best_cost, lang), (second_cost, _), *_ = sorted(costs)
        return lang, 1 - best_cost / second_cost

    actual = (
        queries.language_predictions(spark, str(tmp_path))
        .select("doc_id", "lang_pred", "score")
        .toArrow()
    )
    assert_same_rows(
        actual.sort_by("doc_id")[:4],
        sorted((doc_id, *reference_prediction(text)) for doc_id, text, _ in rows[:4]),
    )
    assert set(actual["lang_pred"].to_pylist()) == set(exemplars)
