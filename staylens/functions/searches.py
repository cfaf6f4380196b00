"""Extraction of tokens, amenities, party size, price cap and date cues from normalised search text."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.literals import nested_literal
from staylens.functions.text import as_whole_words, find_all, extract_first_as
from staylens.vocabulary import (
    FLEXIBLE_DATE_PATTERNS,
    FIXED_DATE_PATTERNS,
    SEARCH_PHRASES,
)

# Characters that delimit tokens, and contraction suffixes that are stripped from them.
TOKEN_DELIMITERS = r' ,;:!?()\[\]{}<>"$%&@#*'
CONTRACTIONS = "n't|'s|'m|'d|'ll|'re|'ve"

PARTY_SIZE_PATTERN = r"(?<!\d)(\d++) ?(?:adults|guests|people)"
PRICE_CAP_PATTERN = r"(?:<|under) ?\$?(\d+)"


def tokens(text: Column | str) -> Column:
    """Extract alphanumeric tokens, stripping contractions ("don't" becomes "do") and dropping hyphenated words."""
    non_delimiter = f"[^{TOKEN_DELIMITERS}]"
    token_pattern = rf"(?<!{non_delimiter})([A-Za-z0-9]+?)(?:{CONTRACTIONS})?\.*+(?!{non_delimiter})"
    return F.regexp_extract_all(text, F.lit(token_pattern), 1)


def wanted_amenities(text: Column | str) -> Column:
    """Extract the distinct requested amenities in order of first mention; empty if there are none."""
    phrase_to_amenity = {
        phrase: name
        for name, phrases in SEARCH_PHRASES.items()
        for phrase in (name, *phrases)
    }
    amenity_lookup = nested_literal(phrase_to_amenity, "map<string,string>")
    mentions = find_all(
        F.lower(text), as_whole_words(f"(?:{'|'.join(phrase_to_amenity)})")
    )
    return F.array_distinct(
        F.transform(mentions, lambda phrase: amenity_lookup[phrase])
    )


def party_size(text: Column | str) -> Column:
    """Extract the first number followed by 'adults', 'guests' or 'people'; null if absent or on overflow."""
    return extract_first_as(text, PARTY_SIZE_PATTERN, "int")


def price_cap(text: Column | str) -> Column:
    """Extract the first number after '<' or 'under'; null if absent or on overflow."""
    return extract_first_as(text, PRICE_CAP_PATTERN, "int")


def count_cues(text: Column | str, patterns: Sequence[str]) -> Column:
    """Count the cue patterns that match as whole words.

    Most texts contain no cues, so one combined regex short-circuits the per-pattern checks.
    """
    lower_text = F.lower(text)

    def matches_whole_words(pattern: str) -> Column:
        return lower_text.rlike(as_whole_words(pattern))

    match_count = reduce(
        add, (matches_whole_words(pattern).cast("int") for pattern in patterns)
    )
    return F.when(
        matches_whole_words(f"(?:{'|'.join(patterns)})"), match_count
    ).otherwise(0)


def cue_score(text: Column | str) -> Column:
    """Return the number of flexible-date cues minus the number of fixed-date cues."""
    return count_cues(text, FLEXIBLE_DATE_PATTERNS) - count_cues(
        text, FIXED_DATE_PATTERNS
    )


def date_flexibility_label(score: Column) -> Column:
    """Return 'YES' (flexible dates) if the combined cue and grain score is non-negative, otherwise 'NO'."""
    return F.when(score >= 0, "YES").otherwise("NO")
