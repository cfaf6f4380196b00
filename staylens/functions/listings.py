"""Column expressions that derive values from the raw fields of a catalogue listing."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.literals import nested_literal, null_to_zero
from staylens.functions.masks import pack_bits
from staylens.functions.text import (
    as_whole_words,
    null_to_empty_string,
    extract_first_as,
    trim_whitespace,
)
from staylens.vocabulary import (
    FLAG_PATTERNS,
    LISTING_KEYWORDS,
    MOJIBAKE_PUNCTUATION,
    RATING_CLASSES,
    DEFAULT_RATING,
)

DECIMAL_PATTERN = r"\A([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\z"
# The headline is single-line text or just whitespace. Possessive quantifiers keep matching linear on long texts.
SUPPLIER_HEADLINE_PATTERN = (
    r"(?Uid)\AHeadLine\s*+:\s*+(?:.+?|(?<=[^\S\n]))Location\s*+:"
)
WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"


def rating_number(rating: Column | str) -> Column:
    """Return the star count used as a model feature. Matching is case-sensitive; unknown ratings map to 0."""
    stars_by_rating = nested_literal(
        {name: count for name, (count, _) in RATING_CLASSES.items()}, "map<string,int>"
    )
    return null_to_zero(F.try_element_at(stars_by_rating, trim_whitespace(rating)))


def _map_rating(rating: Column | str, field_index: int, data_type: str) -> Column:
    lookup = {
        name.lower(): fields[field_index] for name, fields in RATING_CLASSES.items()
    }
    mapped = F.try_element_at(
        nested_literal(lookup, f"map<string,{data_type}>"),
        F.lower(trim_whitespace(rating)),
    )
    return F.coalesce(mapped, F.lit(DEFAULT_RATING[field_index]).cast(data_type))


def stars(rating: Column | str) -> Column:
    """Return the star count shown in search results, ignoring case. Unknown ratings default to average."""
    return _map_rating(rating, 0, "int")


def rating_score(rating: Column | str) -> Column:
    """Return the score out of ten used to rank search results."""
    return _map_rating(rating, 1, "float")


def parse_coordinate(coords: Column | str, index: int) -> Column:
    """Parse latitude (index 0) or longitude (index 1) from 'lat|lon'; null unless it is a finite decimal."""
    text = trim_whitespace(F.split_part(coords, F.lit("|"), F.lit(index + 1)))
    coordinate = extract_first_as(text, DECIMAL_PATTERN, "double")
    return F.when(F.abs(coordinate) < float("inf"), coordinate)


def flag_regex(pattern: str) -> str:
    """Convert a pattern from `FLAG_PATTERNS` to a Java regex with Unicode-aware word boundaries."""
    stripped_pattern = pattern.replace(r"\b", "")
    return f"(?d){pattern if stripped_pattern == pattern else as_whole_words(stripped_pattern, WORD_CHAR_PATTERN)}"


def _contains_pattern(text: Column, pattern: str) -> Column:
    """Match the pattern, prefiltering by substring on its longest word so few rows reach the regex."""
    stripped_pattern = pattern.replace(r"\b", "")
    has_keyword = text.contains(max(re.findall(r"\w+", stripped_pattern), key=len))
    return (
        has_keyword
        if pattern.isalnum()
        else has_keyword & text.rlike(flag_regex(pattern))
    )


def amenity_conditions(facilities: Column | str) -> dict[str, Column]:
    """Map each of the twenty model amenities to a non-null condition for whether `facilities` mentions it."""
    text = F.lower(null_to_empty_string(facilities))
    return {
        name: reduce(or_, (_contains_pattern(text, pattern) for pattern in patterns))
        for name, patterns in FLAG_PATTERNS.items()
    }


def amenity_flag_columns(facilities: Column | str) -> list[Column]:
    """Return the twenty model amenities as 0/1 columns named amenity_NAME."""
    conditions = amenity_conditions(facilities)
    return [
        condition.cast("int").alias(f"amenity_{name}")
        for name, condition in conditions.items()
    ]


def amenity_keyword_conditions(facilities: Column | str) -> dict[str, Column]:
    """Map each of the ten index amenities to a condition for whether any keyword occurs as a substring."""
    text = F.lower(null_to_empty_string(facilities))
    return {
        name: reduce(or_, map(text.contains, keywords))
        for name, keywords in LISTING_KEYWORDS.items()
    }


def amenity_list(facilities: Column | str) -> Column:
    """Return the names of the index amenities matched in `facilities`, in vocabulary order."""
    names = [
        F.when(condition, name).otherwise("")
        for name, condition in amenity_keyword_conditions(facilities).items()
    ]
    return F.array_remove(F.array(*names), "")


def amenity_list_mask(facilities: Column | str) -> Column:
    """Return `amenity_list` as a bitmask, with bits in `LISTING_AMENITIES` order."""
    return pack_bits(amenity_keyword_conditions(facilities).values())


def clean_description(description: Column | str) -> Column:
    """Strip the supplier's headline, repair mojibake punctuation and normalise whitespace."""
    text = F.regexp_replace(trim_whitespace(description), SUPPLIER_HEADLINE_PATTERN, "")
    for mojibake, replacement in MOJIBAKE_PUNCTUATION.items():
        text = F.replace(text, F.lit(mojibake), F.lit(replacement))
    return F.trim(F.regexp_replace(text, r"(?U)(?! \S)\s+", " "))
