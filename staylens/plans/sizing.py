"""Size estimates and thresholds for choosing between simple and scalable query plans.

Each limit can be overridden in the session config as spark.staylens.NAME.
"""

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

LIMITS = {
    # A materialized table is broadcast only if it is within all three limits.
    "broadcastBytes": 16 << 20,
    "broadcastUnpackedBytes": 64 << 20,
    "broadcastRows": 1_000_000,
    # Maximum rows from one side of a tile that a Python task holds in memory at once.
    "tileRows": 20_000,
    # Target vectors per cell and per district in the vector index. These affect the index layout, and
    # therefore which neighbours an approximate search returns.
    "cellRows": 250,
    "districtRows": 100_000,
    # Target documents per city bucket in the search index.
    "bucketRows": 200_000,
    # Texts and on-disk bytes per term-counting task.
    "countedTexts": 25_000,
    "countedBytes": 2 << 20,
}

# On-disk bytes per core below which a scan is unlikely to have an input split for every core.
BYTES_PER_CORE = 32 << 20
# Minimum on-disk bytes that justify a separate task.
BYTES_PER_TASK = 16 << 10
# On-disk bytes of training data per task for an iterative Spark ML estimator.
BYTES_PER_TRAINING_TASK = 64 << 20
# On-disk bytes of training data that justify another core when the gradient is small.
TRAINING_CORE_BYTES = 4 << 20
# Base in-memory size of any value, excluding the contents of a string, array or map.
VALUE_BYTES = 8

_uncompressed_size_cache: WeakKeyDictionary[DataFrame, tuple[int, int]] = (
    WeakKeyDictionary()
)


def limit(rows: DataFrame, name: str) -> int:
    """Return the named limit from the DataFrame's session config, defaulting to its value in `LIMITS`."""
    return int(rows.sparkSession.conf.get(f"spark.staylens.{name}", str(LIMITS[name])))


def get_total_cores(rows: DataFrame) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return rows.sparkSession.sparkContext.defaultParallelism


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the partition count for a large shuffle, at least one per core."""
    return max(
        get_total_cores(rows),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the on-disk size of the largest source table in the plan, or a very large value if unknown.

    The size comes from Spark's cached file listing, so this does not trigger a job.
    """
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def _estimate_uncompressed_bytes(value: Column, kind: DataType) -> Column | int:
    """Estimate a value's in-memory size, as an int for fixed-width types and as a Column otherwise."""
    if isinstance(kind, StringType | BinaryType):
        return VALUE_BYTES + F.coalesce(F.octet_length(value).cast("long"), F.lit(0))
    if isinstance(kind, StructType):
        return VALUE_BYTES + sum(
            _estimate_uncompressed_bytes(value[field.name], field.dataType)
            for field in kind
        )
    if isinstance(kind, MapType):
        key_bytes = _estimate_uncompressed_bytes(
            F.map_keys(value), ArrayType(kind.keyType)
        )
        return key_bytes + _estimate_uncompressed_bytes(
            F.map_values(value), ArrayType(kind.valueType)
        )
    if isinstance(kind, ArrayType):
        zero = F.lit(0).cast("long")
        element_bytes = F.aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_uncompressed_bytes(x, kind.elementType),
        )
        return VALUE_BYTES + F.coalesce(element_bytes, zero)
    return VALUE_BYTES


def can_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized lookup table is small enough to broadcast.

    Files can be highly compressed, so row count and uncompressed size are also checked. The job that
    measures them is skipped if rows are fixed-width and even one row per on-disk byte would fit.
    """
    input_bytes = estimate_input_bytes(materialized_df)
    if input_bytes > limit(materialized_df, "broadcastBytes"):
        return False

    def is_within_limits(rows: int, uncompressed_bytes: int | None) -> bool:
        max_rows = limit(materialized_df, "broadcastRows")
        max_bytes = limit(materialized_df, "broadcastUnpackedBytes")
        return rows <= max_rows and (uncompressed_bytes or 0) <= max_bytes

    row_bytes = sum(
        _estimate_uncompressed_bytes(materialized_df[field.name], field.dataType)
        for field in materialized_df.schema
    )
    if isinstance(row_bytes, int) and is_within_limits(
        input_bytes, input_bytes * row_bytes
    ):
        return True
    if materialized_df not in _uncompressed_size_cache:
        _uncompressed_size_cache[materialized_df] = (
            materialized_df.coalesce(1)
            .agg(F.count("*"), F.sum(F.lit(row_bytes)))
            .collect()[0]
        )
    return is_within_limits(*_uncompressed_size_cache[materialized_df])


def _get_small_input_partition_count(rows: DataFrame) -> int | None:
    input_bytes = estimate_input_bytes(rows)
    num_cores = get_total_cores(rows)
    return (
        min(num_cores, 1 + input_bytes // BYTES_PER_TASK)
        if input_bytes < num_cores * BYTES_PER_CORE
        else None
    )


def choose_partition_count(rows: DataFrame) -> int:
    """Return the partition count for expensive work: at most one per core, unless the input is large."""
    return _get_small_input_partition_count(rows) or get_shuffle_partitions(rows)


def repartition_if_small(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a small input across cores before expensive per-row work; return a large one unchanged.

    Keys must not be skewed. Omit them if the input was just shuffled by the same keys, or Spark
    will optimize the repartition away.
    """
    num_partitions = _get_small_input_partition_count(rows)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def partition_for_training(materialized_df: DataFrame) -> DataFrame:
    """Coalesce training data into a few large partitions, since each shuffles a gradient per iteration."""
    return materialized_df.coalesce(
        estimate_input_bytes(materialized_df) // BYTES_PER_TRAINING_TASK + 1
    )


def partition_for_small_gradient(materialized_df: DataFrame) -> DataFrame:
    """Like `partition_for_training`, but for small gradients: use all cores before growing partitions."""
    input_bytes = estimate_input_bytes(materialized_df)
    cores_to_use = min(
        input_bytes // TRAINING_CORE_BYTES, get_total_cores(materialized_df)
    )
    return materialized_df.coalesce(
        max(cores_to_use, input_bytes // BYTES_PER_TRAINING_TASK + 1)
    )
