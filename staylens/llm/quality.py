"""Quality filtering by rules and by a likelihood ratio of hashed n-grams, in built-in functions only.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
Words and word pairs are hashed into a fixed number of buckets; one multinomial over the buckets is
counted on trusted documents and one on the whole corpus. Fitting shuffles only each task's bucket
counts, and judging shuffles nothing.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.literals import nested_literal
from staylens.llm.columns import (
    WORD_PATTERN,
    let,
    ngram_hashes,
    null_to_empty_string,
    word_hashes,
    words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]+"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20


def _unigram_bigram_features(hashes: Column) -> Column:
    return F.concat(hashes, ngram_hashes(hashes, 2))


def fit_log_ratios(
    documents: DataFrame,
    trusted: Column,
    buckets: int = 1 << 16,
    smoothing: float = 2.0,
) -> list[float]:
    """For each bucket, the log of its probability in the trusted documents over that in all of them.

    Both multinomials are mixed with the same share of a uniform one, worth `smoothing` trusted n-grams
    per bucket. So a bucket without evidence has ratio 0, and so have all if nothing is trusted. Rows
    where `trusted` is null are not trusted, and repeated rows count each time.
    """
    features = let(word_hashes(words("text")), _unigram_bigram_features)
    counts = (
        documents.select(trusted.alias("trusted"), "text")
        .select("trusted", F.explode(features).alias("feature"))
        .groupBy(F.pmod("feature", F.lit(buckets)))
        .agg(F.count_if("trusted"), F.count("*"))
        .collect()
    )
    trusted_total, corpus_total = (sum(row[side] for row in counts) for side in (1, 2))
    ratios = [0.0] * buckets
    for bucket, in_trusted, in_corpus in counts:
        expected = in_corpus * trusted_total / corpus_total
        ratios[bucket] = round(
            math.log((in_trusted + smoothing) / (expected + smoothing)), 4
        )
    return ratios


def _mean_log_ratio(hashes: Column, log_ratios: Sequence[float]) -> Column:
    table = nested_literal(list(log_ratios), "array<double>")
    total = F.aggregate(
        _unigram_bigram_features(hashes),
        F.lit(0.0),
        lambda so_far, feature: so_far + table[F.pmod(feature, len(log_ratios))],
    )
    return total / F.greatest(2 * F.size(hashes) - 1, F.lit(1))


def _count_repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more. Sorting puts equal windows side by side."""

    def repeated_starts(ranked: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["window"].isin(
                F.get(ranked, at - 1)["window"], F.get(ranked, at + 1)["window"]
            )

        return F.sort_array(F.filter(ranked, has_twin)["start"])

    def covered(starts: Column) -> Column:
        fresh = F.transform(
            starts, lambda start, at: F.least(start - F.get(starts, at - 1), width)
        )
        return F.aggregate(fresh, F.lit(0), lambda so_far, more: so_far + more)

    width = F.lit(REPEAT_WINDOW)
    placed = F.transform(
        windows, lambda window, at: F.struct(window.alias("window"), at.alias("start"))
    )
    all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_differ, 0).otherwise(
        let(let(F.sort_array(placed), repeated_starts), covered)
    )


def _count_duplicate_lines(text: Column) -> Column:
    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def evaluate_quality(
    documents: DataFrame, log_ratios: Sequence[float], threshold: float = -0.2
) -> DataFrame:
    """Measure and judge the whole `text` of each row; repeated rows get equal verdicts.

    Returns doc_id and:
      n_words, word_chars, n_symbols: words, their code points, and characters of `SYMBOLS`.
      n_dup_lines: lines with a word that equal an earlier line.
      n_repeat_words: words in five-word windows that the text has twice or more.
      base_failed: fewer than `MIN_WORDS` words, or more than `MAX_REPEAT_PERCENT` of them repeated.
      kept: not base_failed, and log_ratio at least `threshold`.
      log_ratio: the mean of `log_ratios` over the text's words and word pairs.

    A null or empty text has zeros throughout and fails the base rules. Other columns are ignored, and an
    empty table gives no rows.
    """

    def word_measures(found: Column) -> Column:
        def measured(hashes: Column) -> Column:
            return F.struct(
                F.size(found).alias("n_words"),
                F.length(F.concat_ws("", found)).alias("word_chars"),
                let(ngram_hashes(hashes, REPEAT_WINDOW), _count_repeated_words).alias(
                    "n_repeat_words"
                ),
                _mean_log_ratio(hashes, log_ratios).alias("log_ratio"),
            )

        return let(word_hashes(found), measured)

    text = null_to_empty_string("text")
    # Unpacking by a generator keeps a later filter on `kept` from computing the measures again.
    measures = documents.select(
        "doc_id",
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOL_PATTERN, ""))).alias(
            "n_symbols"
        ),
        _count_duplicate_lines(text).alias("n_dup_lines"),
        F.inline(F.array(let(words(text), word_measures))),
    )
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    measures = measures.withColumns({name: F.col(name).cast("long") for name in counts})
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    failed = (F.col("n_words") < MIN_WORDS) | repetitive
    kept = ~failed & (F.col("log_ratio") >= threshold)
    return measures.select(
        "doc_id", *counts, failed.alias("base_failed"), kept.alias("kept"), "log_ratio"
    )
