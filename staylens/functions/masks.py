"""Small sets encoded as integer bitmasks, so subset and intersection checks are cheap bitwise operations."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def pack_bits(conditions: Iterable[Column]) -> Column:
    """Build a bitmask with bit i set if condition i is true. Null conditions are treated as false."""
    bits = (
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(conditions)
    )
    return reduce(add, bits)


def names_to_bitmask(names: Column | str, vocabulary: Sequence[str]) -> Column:
    """Encode an array of names as a bitmask over `vocabulary`, ignoring unknown names."""
    return pack_bits(F.array_contains(names, name) for name in vocabulary)


def has_all_bits(mask: Column, required_mask: Column) -> Column:
    """Return true if every bit set in `required_mask` is also set in `mask`."""
    return mask.bitwiseAND(required_mask) == required_mask


def count_shared_bits(left: Column, right: Column) -> Column:
    """Count the bits set in both masks."""
    return F.bit_count(left.bitwiseAND(right))
