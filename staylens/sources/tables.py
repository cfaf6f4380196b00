"""Read Parquet input tables from a data directory and write job outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans.scratch import materialize
from staylens.sources import files
from staylens.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at `path` with the declared schema of the named table."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from a data directory."""
    return read_parquet(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables from a data directory, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Store the rows in place of any earlier table at `path`, and return them as stored.

    An earlier table is left alone until all new rows have been computed into scratch space. So it outlasts
    a job that fails, unless that happens in the final plain copy, and the rows may be derived from it.
    """
    table_exists = files.exists(df.sparkSession, path)
    return overwrite_table(materialize(df) if table_exists else df, path, partition_by)


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like `write_table`, but without staging. Use only when nothing still reads the existing table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def fingerprint_table_files(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of a table's files without reading their contents."""
    if not files.exists(spark, path):
        return "missing"
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return str(
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )
