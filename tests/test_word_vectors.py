"""Tests for word embeddings: co-occurrence counts, word similarity and semantic search over descriptions."""

import random
from collections import Counter

import numpy as np
import pytest

from staylens.operators.catalog import word_vectors
from staylens.operators.catalog.queries import (
    catalog_word_frequencies,
    word_vectors_train,
)
from tests.support import listing, to_sorted_tuples

RELATED_WORD_GROUPS = (
    "museum canal opera gallery",
    "beach dunes pier lighthouse",
    "forest heath orchard meadow",
    "station campus terminal stadium",
)


def test_cooccurrence_counts_match_reference(table, monkeypatch):
    monkeypatch.setattr(word_vectors, "WORDS_PER_COUNT", 50)
    texts = [
        random.Random(length).choices("abcdefg", k=length)
        for length in (0, 1, 2, 30, 400, 0, 7)
    ]
    expected = Counter(
        (word, text[context_pos])
        for text in texts
        for pos, word in enumerate(text)
        for context_pos in range(max(pos - 4, 0), min(pos + 5, len(text)))
        if context_pos != pos
    )
    counts_df = word_vectors.count_cooccurrences(
        table("words array<string>", [(text,) for text in texts]), 4
    )
    assert to_sorted_tuples(counts_df) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_related_catalog_words_are_nearest_neighbors(spark, large_dir):
    embeddings_df = word_vectors_train(spark, large_dir)
    frequent_words_df = catalog_word_frequencies(spark, large_dir).where(
        "occurrences >= 5"
    )
    assert to_sorted_tuples(embeddings_df.drop("embedding")) == to_sorted_tuples(
        frequent_words_df.select("word", "occurrences")
    )
    vectors = embeddings_df.toPandas().set_index("word").embedding
    norms = np.linalg.norm(np.stack(vectors), axis=1)
    assert np.allclose(norms[norms > 0], 1) and np.mean(norms == 0) < 0.01

    related_vectors = np.stack(vectors[" ".join(RELATED_WORD_GROUPS).split()])
    nearest = (related_vectors @ related_vectors.T - 2 * np.eye(16)).argmax(axis=1)
    assert (
        related_vectors.shape == (16, 384)
        and np.sum(nearest // 4 == np.arange(16) // 4) >= 15
    )


def test_semantic_search_finds_descriptions_without_query_word(
    table, registry, cluster_plans
):
    rng = random.Random(1)
    texts = [
        f"A room by the {' and '.join(rng.sample(RELATED_WORD_GROUPS[n % 4].split(), 3))}"
        for n in range(80)
    ]
    texts += ["DUNES", "Forest", None, "unheard", *["alone"] * 5]
    catalog_df = table(
        "hotel_catalog", [listing(n, description=text) for n, text in enumerate(texts)]
    )
    vector_by_word = dict(
        to_sorted_tuples(
            word_vectors.train_word_vectors(catalog_df, registry).words.drop(
                "occurrences"
            )
        )
    )
    vector_by_line = dict(
        to_sorted_tuples(word_vectors.load_description_vectors(registry))
    )
    assert "unheard" not in vector_by_word and not any(
        vector_by_word["alone"] + vector_by_line[82] + vector_by_line[83]
    )
    assert len(vector_by_line) == len(texts) and vector_by_line[80] == pytest.approx(
        vector_by_word["dunes"], abs=1e-6
    )

    queries_df = table(
        "text_id bigint, text string", [(1, "Lighthouse!"), (2, "unheard"), (3, None)]
    )
    hits_pdf = word_vectors.find_similar_descriptions(
        queries_df, registry, 21
    ).toPandas()
    assert set(hits_pdf.text_id) == {1} and set(hits_pdf.line_no) == {
        *range(1, 80, 4),
        80,
    }


def test_empty_catalog_produces_no_word_vectors(table, registry):
    assert (
        word_vectors.train_word_vectors(
            table("hotel_catalog", []), registry
        ).words.count()
        == 0
    )
