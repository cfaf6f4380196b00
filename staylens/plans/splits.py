"""Exact-size random holdout splits that avoid sorting or shuffling the rows."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from functools import reduce
from operator import eq, le, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.chance import random_int_below, ticket
from staylens.vocabulary import SEED

BITS_PER_PASS = 10


def quarter(rows: int) -> int:
    """Return a quarter of the row count, rounded up."""
    return -(-rows // 4)


def fifth(rows: int) -> int:
    """Return a fifth of the row count, rounded up."""
    return -(-rows // 5)


def ceil_tenth(rows: int) -> int:
    """Return a tenth of the row count, rounded up."""
    return -(-rows // 10)


def nearest_fifth(rows: int) -> int:
    """Return a fifth of the row count, rounded to the nearest integer."""
    return (rows + 2) // 5


def _compute_bucket_histograms(
    rows: DataFrame, group: Column, bucket: Column
) -> dict[Hashable, dict[int, int]]:
    """Return row counts as {stratum: {bucket: count}}."""
    histograms = defaultdict(dict)
    for label, bucket_id, count in rows.groupBy(group, bucket).count().collect():
        histograms[label][bucket_id] = count
    return histograms


def _find_rank(histogram: dict[int, int], rank: int) -> tuple[int, int]:
    """Return the bucket containing the row with this 1-based rank, and the row's rank within that bucket."""
    for bucket, count in sorted(histogram.items()):
        if rank <= count:
            return bucket, rank
        rank -= count
    raise ValueError("Cannot hold out more rows than there are.")


def held_out(
    rows: DataFrame,
    keys: Sequence[str],
    size: Callable[[int], int],
    stratum: str | None = None,
    seed: int = SEED,
    salt: str = "fold",
) -> Column:
    """Return a predicate that selects exactly `size(n)` of the n rows, overall or per stratum.

    `keys` must uniquely identify a row, and `stratum` must have low cardinality, like a class label.
    Each row's keys are hashed to 64 bits, and the rows with the lowest hashes are held out. The
    threshold is found by radix selection: each pass counts the remaining candidates by their next ten
    bits. The predicate references only the keys and the stratum, so it can split any table with those
    columns. Different salts give independent splits.
    """
    row_hash = ticket(salt, seed, *keys)
    group = F.col(stratum) if stratum else F.lit("all")

    def build_threshold_predicate(
        compare: Callable, value: Column, thresholds: dict
    ) -> Column:
        conditions = (
            group.eqNullSafe(label) & compare(value, threshold)
            for label, threshold in thresholds.items()
        )
        return reduce(or_, conditions, F.lit(False))

    shift = 64 - BITS_PER_PASS
    histograms = _compute_bucket_histograms(rows, group, F.shiftright(row_hash, shift))
    ranks = {
        label: size(sum(histogram.values())) for label, histogram in histograms.items()
    }
    thresholds = {}
    while True:
        for label in filter(ranks.get, histograms):
            thresholds[label], ranks[label] = _find_rank(
                histograms[label], ranks[label]
            )
        if shift == 0 or not thresholds:
            return build_threshold_predicate(le, row_hash, thresholds)
        candidates_df = rows.filter(
            build_threshold_predicate(eq, F.shiftright(row_hash, shift), thresholds)
        )
        has_few_candidates = all(
            histograms[label][threshold] <= 1 << BITS_PER_PASS
            for label, threshold in thresholds.items()
        )
        shift = 0 if has_few_candidates else max(shift - BITS_PER_PASS, 0)
        histograms = _compute_bucket_histograms(
            candidates_df, group, F.shiftright(row_hash, shift)
        )


def fold(is_held_out: Column, name: str) -> Column:
    """Return a 'fold' column set to `name` for held-out rows and 'train' otherwise."""
    return F.when(is_held_out, name).otherwise("train").alias("fold")


def sample_rows(
    rows: DataFrame, key: str, count: int, total_rows: int, seed: int = SEED
) -> DataFrame:
    """Return a seeded sample of at most `count` rows, for model initialization or calibration."""
    # Downsample first so that each partition does not send `count` rows to the final merge.
    candidates_df = rows.filter(
        random_int_below(total_rows, "thinning", seed, key) < 2 * count + 100
    )
    return candidates_df.orderBy(ticket("start", seed, key)).limit(count)
