"""Test MinHash near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from staylens.llm import minhash, queries
from staylens.llm.minhash import drop_near_duplicates, find_near_duplicates
from staylens.llm.tables import read_corpus
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    random_text,
    split_words,
)
from tests.support import to_sorted_tuples


def brute_force_deduplicate(texts, threshold_percent):
    def to_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingles = {doc_id: to_shingles(text) for doc_id, text in texts.items()}

    def is_similar(left, right):
        smaller, larger = sorted((len(left), len(right)))
        overlap = (
            len(left & right) if 100 * smaller >= threshold_percent * larger else 0
        )
        return overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    components = reference_connected_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ],
    )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in sorted(shingles)
    ]


def make_near_threshold_texts():
    """Build transitive chains, pairs at the similarity threshold, and clusters just above or below it."""
    rng = random.Random(7)
    words = random_text(1, 400).split()

    def replace_random_words(text, num_edits):
        tokens = text.split()
        for _ in range(num_edits):
            tokens[rng.randrange(len(tokens))] = f"w{rng.random()}"
        return " ".join(tokens)

    chain = [" ".join(words[start : start + 104]) for start in range(0, 280, 7)]
    at_threshold = [
        " ".join(random_text(2, 104).split()[:length]) for length in (104, 89)
    ]
    below_threshold = [
        " ".join(random_text(3, 104).split()[:length]) for length in (104, 88)
    ]
    cluster = [
        replace_random_words(random_text(4, 150), rng.randint(1, 3)) for _ in range(150)
    ]
    short_texts = [
        "Two Words",
        "two\twords",
        "É",
        "é",
        "a a a a a",
        "a a a a a a",
        "a a a a",
    ]
    long_texts = [
        random_text(5, 60_000),
        replace_random_words(random_text(5, 60_000), 50),
    ]
    texts = [
        *chain,
        *at_threshold,
        *below_threshold,
        *cluster,
        *short_texts,
        *long_texts,
        *EDGE_CASE_TEXTS * 2,
        *[random_text(6, 40)] * 120,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [80, 85])
def test_near_threshold_texts_match_brute_force(corpus, percent):
    texts = make_near_threshold_texts()
    actual = find_near_duplicates(corpus(texts), percent / 100)
    assert to_sorted_tuples(actual) == brute_force_deduplicate(
        dict(enumerate(texts)), percent
    )


def test_small_tiles_and_shuffle_joins_match_brute_force(corpus, cluster_plans):
    texts = make_near_threshold_texts()
    actual = find_near_duplicates(corpus(texts), 0.85, block_shingles=3000)
    assert to_sorted_tuples(actual) == brute_force_deduplicate(
        dict(enumerate(texts)), 85
    )


def test_templated_pages_are_pruned_without_missing_duplicates(corpus, monkeypatch):
    def make_page(body):
        return f"{random_text(0, 180)} {body}"

    def spy(*args):
        captured.append(original_fn(*args))
        return captured[-1]

    captured, original_fn = [], minhash._loners
    monkeypatch.setattr(minhash, "_loners", spy)
    monkeypatch.setattr(minhash, "CROWDED_BUCKET", 20)
    texts = [make_page(random_text(100 + n, 25 + n % 20)) for n in range(200)]
    texts += [
        make_page(random_text(150, 35) + " edited"),
        make_page(random_text(300, 4)),
        *make_near_threshold_texts(),
    ]
    assert to_sorted_tuples(
        find_near_duplicates(corpus(texts))
    ) == brute_force_deduplicate(dict(enumerate(texts)), 85)
    assert set(range(200)) - {doc_id for doc_id, _ in captured[0].collect()} <= {
        0,
        1,
        2,
        3,
        50,
    }


def test_sample_matches_brute_force(spark, sample_dir):
    texts = dict(read_corpus(spark, sample_dir).select("doc_id", "text").collect())
    assert to_sorted_tuples(
        queries.text_duplicates(spark, sample_dir)
    ) == brute_force_deduplicate(texts, 85)


def test_keeps_one_row_per_cluster_and_preserves_columns(corpus):
    base_df = corpus(
        [
            random_text(1, 200),
            random_text(1, 200) + " more",
            random_text(2, 200),
            None,
            None,
        ]
    )
    documents = base_df.union(base_df.filter("doc_id < 2"))
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns and to_sorted_tuples(
        deduplicated.select("doc_id")
    ) == [(0,), (2,), (3,), (4,)]


def test_empty_table_returns_no_duplicates(corpus):
    assert find_near_duplicates(corpus([])).count() == 0
