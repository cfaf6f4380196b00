"""Deterministic pseudo-random values derived from a seed and a row's key.

Unlike `rand`, these do not depend on row order or partitioning, so a task retried after an
executor failure produces the same values.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def ticket(salt: str, seed: int, *keys: Column | str) -> Column:
    """Hash the keys to a uniform 64-bit integer. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def random_int_below(
    bound: Column | int, salt: str, seed: int, *keys: Column | str
) -> Column:
    """Return a uniform integer in [0, `bound`), or null if `bound` is 0."""
    return F.try_mod(F.shiftrightunsigned(ticket(salt, seed, *keys), 1), F.lit(bound))


def splitmix64_sequences(seeds: np.ndarray, length: int) -> np.ndarray:
    """Generate a row of `length` uniform 64-bit integers for each seed using SplitMix64."""
    increments = np.arange(1, length + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = seeds.view(np.uint64)[:, None] + increments
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state = (state ^ state >> np.uint64(shift)) * np.uint64(multiplier)
    return state ^ state >> np.uint64(31)
