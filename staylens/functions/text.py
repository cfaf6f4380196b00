"""Unicode-aware trimming, case conversion and ASCII folding."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.literals import nested_literal
from staylens.vocabulary import ASCII_TRANSLITERATIONS, NULL_MARKERS

# The characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# No character beyond the first two Unicode planes decomposes to ASCII.
MAX_FOLDABLE_CODE_POINT = 0x1FFFF


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def normalize_match_key(text: Column | str) -> Column:
    """Trim and lowercase text for name matching. Blank values become null so they never match."""
    return F.lower(F.nullif(trim_whitespace(text), F.lit("")))


def has_text(text: Column | str) -> Column:
    """Return true if the text contains a non-whitespace character; never null."""
    return F.coalesce(F.rlike(text, F.lit(r"(?U)\S")), F.lit(False))


def null_to_empty_string(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def placeholder_to_null(text: Column) -> Column:
    """Replace values that exactly match a supplier's null marker, such as N/A, with null."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def find_all(text: Column | str, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def extract_first_as(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast group 1 of the first match to `data_type`; null if there is no match or the cast fails."""
    # A failed cast throws a costly exception inside the JVM, so convert non-matches to null first.
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).try_cast(data_type)


def as_whole_words(pattern: str, word_character: str = r"\w") -> str:
    """Add word-boundary lookarounds to a pattern, which must not contain top-level alternation.

    The literal prefix stays ahead of the lookbehind so the regex engine can skip directly to it.
    """
    prefix = re.match(r"[a-z ]*(?![?*+{])", pattern).group()
    return f"{prefix}(?<!{word_character}{prefix}){pattern.removeprefix(prefix)}(?!{word_character})"


def title_cased(lower_text: Column | str) -> Column:
    """Uppercase each letter not preceded by a letter, so 'nieuw-teldorp' becomes 'Nieuw-Teldorp'."""
    segments = find_all(lower_text, r"\p{L}+|\P{L}+")
    capitalised = F.transform(
        segments,
        lambda segment: F.concat(
            F.upper(F.left(segment, F.lit(1))), F.substr(segment, F.lit(2))
        ),
    )
    return F.array_join(capitalised, "")


@cache
def ascii_forms() -> dict[str, str]:
    """Map characters outside printable ASCII to their ASCII equivalents, if any, using NFKD decomposition."""
    translation_table = str.maketrans(
        ASCII_TRANSLITERATIONS | dict.fromkeys(WHITESPACE_CHARS, " ")
    )
    decomposable_chars = filter(
        unicodedata.decomposition, map(chr, range(0x80, MAX_FOLDABLE_CODE_POINT))
    )
    char_to_ascii = {}
    for char in (*WHITESPACE_CHARS, *ASCII_TRANSLITERATIONS, *decomposable_chars):
        transliterated = unicodedata.normalize("NFKD", char).translate(
            translation_table
        )
        if ascii_form := transliterated.encode("ascii", "ignore").decode():
            char_to_ascii[char] = ascii_form
    return char_to_ascii


def normalized(text: Column | str) -> Column:
    """Normalise text to lowercase printable ASCII with single spaces. Null becomes an empty string.

    Accents and ligatures are decomposed, and characters with no ASCII equivalent are dropped. Uppercase
    letters introduced by a replacement, such as EUR for the euro sign, are preserved. Decomposition is
    per character, so it is implemented as a map lookup that runs entirely in the JVM.
    """
    lower_text = F.lower(null_to_empty_string(text))
    ascii_lookup = nested_literal(ascii_forms(), "map<string,string>")
    folded_segments = F.transform(
        find_all(lower_text, "[ -~]+|[^ -~]"),
        lambda segment: F.when(F.ascii(segment).between(32, 126), segment).otherwise(
            F.try_element_at(ascii_lookup, segment)
        ),
    )
    ascii_text = F.when(
        lower_text.rlike("[^ -~]"), F.array_join(folded_segments, "")
    ).otherwise(lower_text)
    return F.trim(F.regexp_replace(ascii_text, "  +", " "))
