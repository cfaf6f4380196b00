"""Word and n-gram column expressions that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark may inline a plain column into a lambda, where it would be evaluated once per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty_string(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null returns an empty array."""
    return F.regexp_extract_all(null_to_empty_string(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text. Null returns 0."""
    return F.size(words(text)).cast("long")


def word_hashes(word_array: Column) -> Column:
    """Return a 64-bit hash of each word in the array."""
    return F.transform(word_array, lambda word: F.xxhash64(word))


def ngram_hashes(hashes: Column, n: int) -> Column:
    """Return a hash of each word n-gram. `hashes` must be bound by `let`."""
    first_hashes = F.slice(hashes, 1, F.greatest(F.size(hashes) - (n - 1), F.lit(0)))
    return F.transform(
        first_hashes,
        lambda first, i: F.xxhash64(first, *(hashes[i + k] for k in range(1, n))),
    )
