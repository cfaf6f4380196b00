"""Find and collapse periodic runs of words, such as those in spam or the output of looping text generators.

Every run contains a rotation of its period that is the longest Lyndon word at its position, under either the word
ordering or its reverse (Bannai et al., "The 'Runs' Theorem", 2017). Each position therefore yields two candidates.
These are extended right using the text's suffix tree and left using the reversed text's, in constant time
each. Periods of any length are found, and no shuffle is needed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.blocks import (
    map_blocks,
    lengths_to_offsets,
    concat_ranges,
    select_sanitized_text,
)
from staylens.llm.suffix_trees import END_SYMBOL, SuffixTrees, build_sparse_table

MIN_WORDS = 24
MIN_REPEATS = 3
# Suffix trees take on the order of a hundred bytes per word, so small blocks improve CPU cache locality.
TREE_BLOCK_BYTES = 1 << 17

RUN_FIELDS = ("start", "length", "period")
RUNS_SCHEMA = """
    doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
    collapsed string
"""


def _find_lyndon_words(
    ranks: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position but the last, and the end of its longest Lyndon word: the next suffix of lower rank."""
    positions = np.arange(len(ranks) - 1)
    ends = positions + 1
    ascents = np.flatnonzero(ranks[1:] > ranks[:-1])
    start_ranks, cursors = ranks[ascents], ascents + 1
    for level, range_minima in reversed(
        list(enumerate(build_sparse_table(ranks, max_length)))
    ):
        cursors += (range_minima.take(cursors, mode="clip") > start_ranks) << level
    ends[ascents] = cursors
    return positions, ends


def find_maximal_runs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and smallest period of every run of two or more periods, sorted by start and period.

    `symbols` must begin with `END_SYMBOL` and have another after each text.
    """
    text_ends = np.flatnonzero(symbols == END_SYMBOL)
    lengths = np.diff(text_ends, prepend=-1)
    forward_trees = SuffixTrees(symbols)
    reverse_trees = SuffixTrees(symbols[::-1])
    ranks = forward_trees.suffix_ranks()
    candidates = (
        _find_lyndon_words(order, int(lengths.max())) for order in (ranks, -ranks)
    )
    root_start, root_end = map(np.concatenate, zip(*candidates, strict=True))
    within_text = root_end < np.repeat(text_ends, lengths)[root_start]
    root_start = root_start[within_text]
    root_end = root_end[within_text]

    period = root_end - root_start
    right = forward_trees.common_length(root_start, root_end)
    left = reverse_trees.common_length(
        len(symbols) - root_start, len(symbols) - root_end
    )
    # A run has a Lyndon root in each of its periods, so deduplicate by keeping only the first.
    run_indices = np.flatnonzero((left + right >= period) & (left < period))
    start = (root_start - left)[run_indices]
    length = (left + period + right)[run_indices]
    period = period[run_indices]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _find_runs_in_block(
    block: pa.RecordBatch, min_words: int, min_repeats: int
) -> dict:
    tokens = pc.ascii_split_whitespace(block["text"])
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().filter(is_word)
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    text_starts = offsets + np.arange(len(offsets)) + 1
    word_positions = concat_ranges(text_starts[:-1], np.diff(offsets))
    symbols = np.full(text_starts[-1], END_SYMBOL, np.int32)
    symbols[word_positions] = (
        words.dictionary_encode().indices.to_numpy() + END_SYMBOL + 1
    )

    start, length, period = find_maximal_runs(symbols)
    long_enough = length >= np.maximum(min_words, min_repeats * period)
    start, length, period = start[long_enough], length[long_enough], period[long_enough]
    run_offsets = np.searchsorted(start, text_starts)
    start_in_text = start - np.repeat(text_starts[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays([start_in_text, length, period], RUN_FIELDS)

    repeat_starts, repeat_ends = (
        np.bincount(start + shift, minlength=len(symbols)) for shift in (period, length)
    )
    keep_mask = (repeat_starts - repeat_ends).cumsum()[word_positions] == 0
    remaining_words = pa.LargeListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
    )
    return {
        "doc_id": block["doc_id"],
        "n_words": np.diff(offsets),
        "runs": pa.ListArray.from_arrays(run_offsets.astype(np.int32), runs),
        "collapsed": pc.binary_join(remaining_words, pa.scalar(" ", words.type)),
    }


def find_runs(
    documents: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Return doc_id, n_words, runs and the `collapsed` text for every row.

    A run is a maximal span in which words `period` apart are identical, using the smallest such period.
    It is reported if its `length` is at least `min_words` and at least `min_repeats` periods. Runs may
    overlap or nest, and are sorted by `start` (a 0-based word index) and then by period. `collapsed` drops
    every word that falls after the first period of any run, and joins the rest with single spaces.

    A null or blank text has no words and no runs, and collapses to an empty string. Rows are processed independently,
    even if their ids are null or duplicated. Other columns are ignored, and empty input returns no rows. Texts
    are never split or truncated, so memory use grows with their word count.
    """
    if min_repeats < 2:
        raise ValueError("A run repeats its period at least twice.")
    process_block = partial(
        _find_runs_in_block, min_words=min_words, min_repeats=min_repeats
    )
    texts = select_sanitized_text(
        documents, F.col("doc_id").cast("long").alias("doc_id")
    )
    return map_blocks(texts, process_block, RUNS_SCHEMA, TREE_BLOCK_BYTES)


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the highest exact length / period ratio (the first on ties), or null if there are none."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_exponent)


def compute_run_digests(runs_df: DataFrame) -> DataFrame:
    """Summarize `find_runs` output: the run count, the most repeated run, and hashes of the runs and collapsed text."""
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%s,%s,%s\n", *(run[name] for name in RUN_FIELDS)),
    )
    return runs_df.withColumn("best", most_repeated_run("runs")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
