"""Skew-resistant joins between a large fact table and a lookup table."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.plans.scratch import materialize
from staylens.plans.sizing import can_broadcast, get_shuffle_partitions


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `fact_df`, whose join keys may be heavily skewed, to a `lookup_df` with few rows per key.

    The lookup table is materialized and measured. Small tables use a broadcast join, others a salted join.
    `how` may be inner, left, left_semi or left_anti.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup_df = materialize(lookup_df)
    if can_broadcast(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), join_keys, how)
    return salted_join(fact_df, lookup_df, join_keys, how)


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts each hot key in proportion to its share of the fact rows.

    Only lookup rows for hot keys are replicated. A hot key holds more than one partition's share of the
    fact rows, so there are fewer hot keys than partitions and they are safe to broadcast. The fact table
    is read twice, so it is materialized first.
    """
    fact_df, num_partitions = materialize(fact_df), get_shuffle_partitions(fact_df)
    key_counts = fact_df.groupBy(*join_keys).count()
    key_fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    hot_keys = key_counts.select(
        *join_keys, F.ceil(key_fraction * num_partitions).alias("_ways")
    ).filter("_ways > 1")
    hot_keys = F.broadcast(materialize(hot_keys))
    num_salts = F.coalesce("_ways", F.lit(1))
    # Rows with a null join key never match, so they can be spread across all partitions.
    has_null_key = reduce(or_, (F.col(key).isNull() for key in join_keys))
    salt = F.pmod(
        F.xxhash64(*fact_df.columns),
        F.when(has_null_key, num_partitions).otherwise(num_salts),
    )
    salted_df = fact_df.join(hot_keys, join_keys, "left").withColumn("_salt", salt)
    replicated_df = lookup_df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_ways")
        .join(replicated_df.drop("_ways"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
