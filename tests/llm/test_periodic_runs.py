"""Test suffix trees and periodic run detection against brute-force references."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm import queries
from staylens.llm.periodic_runs import find_runs, find_maximal_runs, compute_run_digests
from staylens.llm.suffix_trees import END_SYMBOL, SuffixTrees
from staylens.llm.tables import read_corpus
from tests.llm.support import EDGE_CASE_TEXTS, random_text, split_words
from tests.support import to_sorted_tuples

SHORT_TEXTS = st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=4)


def reference_runs(words, min_words=24, min_repeats=3):
    """Find runs by testing every period at every position, keeping the smallest period for each span."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            periods.setdefault((int(starts[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def reference_digests(doc_id, words):
    runs = reference_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = min(runs, key=lambda run: -run[1] / run[2], default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed = " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed)
    )
    return (doc_id, len(runs), *top_run_fields, *digests)


def concat_with_sentinels(texts):
    return [END_SYMBOL, *(symbol for text in texts for symbol in (*text, END_SYMBOL))]


@settings(max_examples=150, deadline=None, database=None)
@given(SHORT_TEXTS)
def test_suffix_trees_compute_common_prefix_lengths_and_suffix_ranks(texts):
    trees = SuffixTrees(np.array(concat_with_sentinels(texts)))
    offset = 1
    for text in texts:
        suffixes = [[*text[i:], END_SYMBOL] for i in range(len(text) + 1)]
        left, right = np.triu_indices(len(suffixes), 1)
        lcp_lengths = [
            len(os.path.commonprefix([suffixes[a], suffixes[b]]))
            for a, b in zip(left, right, strict=True)
        ]
        assert (
            trees.common_length(offset + left, offset + right).tolist() == lcp_lengths
        )
        ranks = trees.suffix_ranks()[offset : offset + len(suffixes)] - offset
        assert ranks.tolist() == [sorted(suffixes).index(suffix) for suffix in suffixes]
        offset += len(suffixes)


@settings(max_examples=300, deadline=None, database=None)
@given(SHORT_TEXTS)
def test_finds_each_run_once_without_crossing_text_boundaries(texts):
    expected, offset = [], 1
    for text in texts:
        expected += [
            (offset + start, length, period)
            for start, length, period in reference_runs(text, 2, 2)
        ]
        offset += len(text) + 1
    assert (
        list(
            zip(*find_maximal_runs(np.array(concat_with_sentinels(texts))), strict=True)
        )
        == expected
    )


def test_threshold_boundaries_and_nested_runs(corpus):
    texts = [
        "x " + "a " * 24 + "y",
        "a " * 23,
        "a b c d e f g h i\n" * 3,
        ("a " * 24 + "b ") * 3,
        "a A " * 12,
    ]
    assert to_sorted_tuples(
        find_runs(corpus(texts)).selectExpr(
            "doc_id", "n_words", "string(runs)", "collapsed"
        )
    ) == [
        (0, 26, "[{1, 24, 1}]", "x a y"),
        (1, 23, "[]", " ".join("a" * 23)),
        (2, 27, "[{0, 27, 9}]", "a b c d e f g h i"),
        (3, 75, "[{0, 24, 1}, {0, 75, 25}, {25, 24, 1}, {50, 24, 1}]", "a b"),
        (4, 24, "[{0, 24, 2}]", "a A"),
    ]


def test_edge_case_tied_and_duplicate_rows(corpus, crowded):
    previous, fibonacci = "a ", "a b "
    while len(fibonacci) < 1500:
        previous, fibonacci = fibonacci, fibonacci + previous
    texts = [
        *EDGE_CASE_TEXTS,
        fibonacci,
        "a b " * 24 + "c " * 24,
        "é \x00 " * 30,
        random_text(1, 40) + " " + random_text(1, 40),
    ]
    documents = (
        corpus(texts)
        .union(corpus(texts))
        .union(crowded("documents", [{"text": "z " * 30}]))
    )
    expected = [
        reference_digests(doc_id, split_words(text))
        for doc_id, text in enumerate(texts)
        for _ in range(2)
    ]
    assert to_sorted_tuples(compute_run_digests(find_runs(documents))) == [
        *expected,
        reference_digests(None, ["z"] * 30),
    ]


def test_long_texts_and_periods_are_not_truncated(corpus):
    passage = " ".join(map(str, range(70_000)))
    actual = find_runs(
        corpus(
            [
                f"start {passage} {passage} {passage} 0 end",
                "a " * 99_999 + "b " * 99_999,
            ]
        )
    )
    assert to_sorted_tuples(
        actual.selectExpr("doc_id", "string(runs)", "collapsed")
    ) == [
        (0, "[{1, 210001, 70000}]", f"start {passage} end"),
        (1, "[{0, 99999, 1}, {99999, 99999, 1}]", "a b"),
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    texts = sorted(read_corpus(spark, sample_dir).select("doc_id", "text").collect())
    expected = [reference_digests(doc_id, split_words(text)) for doc_id, text in texts]
    assert (
        to_sorted_tuples(compute_run_digests(queries.repeated_runs(spark, sample_dir)))
        == expected
    )


def test_empty_table_returns_no_rows_and_min_repeats_below_two_raises(corpus):
    assert compute_run_digests(find_runs(corpus([]))).count() == 0
    with pytest.raises(ValueError, match="at least twice"):
        find_runs(corpus([]), min_repeats=1)
