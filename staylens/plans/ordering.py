"""Top-k lists, row numbers and running totals that never sort a whole group in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.literals import nested_literal
from staylens.plans.scratch import materialize
from staylens.plans.sizing import get_shuffle_partitions

Columns = Sequence[Column | str]

STEPS_PER_CHUNK = 1024


def top_per_group(
    df: DataFrame, group_by: Columns, order_by: Columns, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1. `order_by` must not produce ties.

    Spark's window group limit trims each group to `k` rows in every map task, before the shuffle. It only
    applies up to a threshold on `k`; above that, a salted top-k pass runs first instead.
    """

    def take_top_k(candidates: DataFrame, partition_by: Columns) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(df)))
        df = take_top_k(df, [*group_by, salt]).drop(rank_col)
    return take_top_k(df, group_by)


def latest_per_key(
    df: DataFrame, keys: Columns, version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version."""
    newest_first = [F.desc(name) for name in version_cols]
    return top_per_group(df, keys, newest_first, 1, "_newest").drop("_newest")


def merge_ranked(
    partials: DataFrame, group_by: Sequence[str], array_col: str, k: int
) -> DataFrame:
    """Merge each group's sorted, non-empty arrays into one array of their `k` smallest elements.

    Only the `k` arrays with the smallest first elements can contribute, which bounds the data collected per group.
    """
    candidates = top_per_group(partials, group_by, [F.get(array_col, 0)], k, "_head")
    merged = F.sort_array(F.flatten(F.collect_list(array_col)))
    return candidates.groupBy(*group_by).agg(F.slice(merged, 1, k).alias(array_col))


def explode_ranked(df: DataFrame, array_col: str, rank_col: str = "place") -> DataFrame:
    """Explode a ranked array of structs into one row each, with the struct's fields and a 1-based rank."""
    other_cols = [name for name in df.columns if name != array_col]
    exploded_df = df.select(*other_cols, F.posexplode(array_col).alias("_at", "_entry"))
    return exploded_df.select(
        *other_cols, (F.col("_at") + 1).alias(rank_col), "_entry.*"
    )


def with_global_row_number(
    df: DataFrame, order_by: Columns, output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from `start`. `order_by` must not produce ties.

    Rows are range-partitioned and sorted, and only one count per partition is collected to compute offsets.
    """
    partitioned_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        partitioned_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_id, num_rows in partition_stats:
        offsets[partition_id] = start - min_id
        start += num_rows
    offset = F.get(nested_literal(offsets, "array<bigint>"), F.col("_range"))
    return partitioned_df.withColumn(output_col, F.col(output_col) + offset).drop(
        "_range"
    )


def with_row_number_by_key(
    df: DataFrame, key: str, output_col: str, start: int = 0
) -> DataFrame:
    """Apply `with_global_row_number` by a unique key. Suited to wide rows, as only the key column is sorted."""
    return df.join(
        with_global_row_number(df.select(key), [key], output_col, start), key, "left"
    )


def with_running_aggregates(
    df: DataFrame,
    group_col: str,
    order_by: Columns,
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace columns with their running sum or maximum within each group, including the current row.

    `aggregates` maps a column to `F.sum` or `F.max`, and `group_col` must not be null. Rows are
    range-partitioned by group and sort order, so a skewed group spans many tasks. A group's aggregate
    over earlier partitions is passed to each later one as a single carry-over row.
    """
    partitioned_df = df.repartitionByRange(group_col, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)

    def aggregate_over(window) -> dict[str, Column]:
        return {name: agg_fn(name).over(window) for name, agg_fn in aggregates.items()}

    # One row per partition: only its first and last groups can span other partitions.
    boundary_groups = partitioned_df.groupBy("_range").agg(
        F.array(F.min(group_col), F.max(group_col)).alias("_ends")
    )
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over_df = (
        partitioned_df.join(F.broadcast(boundary_groups), "_range")
        .filter(F.array_contains("_ends", F.col(group_col)))
        .groupBy("_range", group_col)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregates.items()))
        .withColumns(aggregate_over(preceding_window) | {"_opening": F.lit(True)})
    )
    running_window = (
        Window.partitionBy("_range", group_col)
        .orderBy(F.desc_nulls_last("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.unionByName(carry_over_df, allowMissingColumns=True)
        .withColumns(aggregate_over(running_window))
        .filter(F.col("_opening").isNull())
        .drop("_range", "_opening")
    )


def repeat_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row `count` times, numbering the copies from 0. Explodes in chunks to avoid one huge array."""
    last_index = count.cast("long") - 1
    chunks_df = df.filter(count > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), last_index, F.lit(STEPS_PER_CHUNK)))
    )
    indices = F.sequence(
        "_chunk", F.least(F.col("_chunk") + (STEPS_PER_CHUNK - 1), last_index)
    )
    return (
        chunks_df.repartition(*chunks_df.columns)
        .withColumn(index_col, F.explode(indices))
        .drop("_chunk")
    )
