"""Symmetric delete (SymSpell) spelling correction, as a join between unknown words and the lexicon.

Two words within edit distance 2 become equal after deleting at most two letters from each. Joining on
these deletion variants finds every candidate without a cross join. The number of words that share a
variant is bounded by the alphabet, not by the size of the search log.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.plans.scratch import materialize
from staylens.plans.sizing import repartition_if_small

MAX_EDITS = 2

# Matches a whole space-delimited token of three or more lower-case ASCII letters.
CORRECTABLE_WORD_PATTERN = "(?<![^ ])[a-z]{3,}+(?![^ ])"


def _with_deletion_variants(words: DataFrame, word_col: str) -> DataFrame:
    """Return one row per deletion of up to two letters, hashed as `form`. A position past the end is a no-op."""
    length = F.length(word_col)
    with_first_pos = words.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), length + 1))
    )
    with_both_pos = with_first_pos.withColumn(
        "_second", F.explode(F.sequence("_first", F.greatest("_first", length)))
    )
    variant = F.overlay(
        F.overlay(word_col, F.lit(""), "_first", 1), F.lit(""), "_second", 1
    )
    return with_both_pos.select(*words.columns, F.xxhash64(variant).alias("form"))


def _transpositions(word: Column) -> Column:
    """Return an array of the word's variants with one pair of adjacent letters transposed."""
    positions = F.sequence(F.lit(1), F.greatest(F.length(word) - 1, F.lit(1)))
    return F.transform(
        positions,
        lambda pos: F.overlay(word, F.reverse(F.substr(word, pos, F.lit(2))), pos),
    )


def edit_distance(word: Column, other: Column) -> Column:
    """Return the Damerau-Levenshtein distance between two different words if it is 1 or 2, otherwise null.

    An edit is an insertion, deletion, substitution or adjacent transposition. Spark's `levenshtein` does
    not support transpositions, so cases where the first, last or both edits are one are checked separately.
    """

    def matches_after_swap_and_edit(source: Column, target: Column) -> Column:
        return F.exists(
            _transpositions(source),
            lambda swapped: F.levenshtein(swapped, target, 1) >= 0,
        )

    levenshtein = F.levenshtein(word, other)
    same_length = F.length(word) == F.length(other)
    return (
        F.when(levenshtein == 1, 1)
        .when(
            levenshtein == 2,
            F.when(
                same_length & F.array_contains(_transpositions(word), other), 1
            ).otherwise(2),
        )
        .when(
            (levenshtein == 3)
            & (
                matches_after_swap_and_edit(word, other)
                | matches_after_swap_and_edit(other, word)
            ),
            2,
        )
        .when(
            same_length
            & F.arrays_overlap(_transpositions(word), _transpositions(other)),
            2,
        )
    )


@dataclass(frozen=True)
class Speller:
    """Spelling corrector over the lexicon's a-z `words` (correction, frequency) and their deletion variants, `forms`."""

    words: DataFrame
    forms: DataFrame

    @classmethod
    def of(cls, lexicon: DataFrame) -> "Speller":
        alphabetic = lexicon.filter(F.col("word").rlike(r"\A[a-z]+\z"))
        words = alphabetic.select(F.col("word").alias("correction"), "frequency")
        return cls(
            words,
            _with_deletion_variants(
                repartition_if_small(words, "correction"), "correction"
            ),
        )

    def stored(self) -> "Speller":
        """Return a copy with the deletion variants materialized, for reuse across batches."""
        return Speller(self.words, materialize(self.forms))

    def unknown(self, words: DataFrame) -> DataFrame:
        """Return the rows whose `word` is not in the lexicon."""
        return words.join(
            self.words.select(F.col("correction").alias("word")), "word", "left_anti"
        )

    def corrections(self, unknown_words: DataFrame) -> DataFrame:
        """Return (word, correction, edits) for each distinct unknown word within `MAX_EDITS` of a lexicon word.

        Candidates are ranked by fewest edits, then highest frequency, then alphabetically.
        """
        # Skip words that are too long to match, as the number of variants is quadratic in word length.
        max_length = self.words.agg(F.max(F.length("correction"))).scalar()
        eligible_words = unknown_words.select("word").filter(
            F.length("word") <= max_length + MAX_EDITS
        )
        variants = _with_deletion_variants(repartition_if_small(eligible_words), "word")
        candidates = variants.join(self.forms.hint("shuffle_hash"), "form")
        sort_key = F.struct(
            F.coalesce(
                edit_distance(F.col("word"), F.col("correction")), F.lit(MAX_EDITS + 1)
            ).alias("edits"),
            F.bitwise_not("frequency").alias("rarity"),
            "correction",
        )
        best_matches = candidates.groupBy("word").agg(F.min(sort_key).alias("best"))
        return best_matches.select("word", "best.correction", "best.edits").filter(
            F.col("edits") <= MAX_EDITS
        )
