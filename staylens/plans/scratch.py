"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage and gives the planner accurate size
statistics. If no checkpoint directory is set, the warehouse directory is used, which executors also share.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from staylens.sources import files

_scope_folders: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)
_materialized_tables: WeakSet[DataFrame] = WeakSet()


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    is_default_warehouse = warehouse_dir.startswith("file:") and warehouse_dir.endswith(
        "/spark-warehouse"
    )
    if (
        not checkpoint_dir
        and is_default_warehouse
        and not spark.sparkContext.master.startswith("local")
    ):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return (checkpoint_dir or warehouse_dir).rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory that is deleted when the enclosing `scratch_scope`, or else the application, exits."""
    scratch_dir = f"{_shared_folder(spark)}/staylens-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    if (scope_dirs := _scope_folders.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scope_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so long-running streams do not accumulate them."""
    scope_dirs: list[str] = []
    token = _scope_folders.set(scope_dirs)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for scratch_dir in scope_dirs:
            fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
            fs.delete(hadoop_path, True)


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path of the named output under `out_dir`, defaulting to a new scratch directory."""
    return f"{str(out_dir or create_scratch_dir(spark)).rstrip('/')}/{name}"


def materialize(rows: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, unless it is already materialized.

    Parquet buffers thousands of rows regardless of their size, so use a low `rows_per_file` for very large rows.
    """
    if rows in _materialized_tables:
        return rows
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    (
        writer.option("maxRecordsPerFile", rows_per_file) if rows_per_file else writer
    ).parquet(path)
    return mark_materialized(spark.read.schema(rows.schema).parquet(path))


def mark_materialized(table: DataFrame) -> DataFrame:
    """Mark a direct scan of an immutable table as materialized, so that `materialize` does not copy it."""
    _materialized_tables.add(table)
    return table
