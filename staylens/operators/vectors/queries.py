"""Vector jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.vectors import table
from staylens.operators.vectors.growing import IncrementalIndex
from staylens.plans.scratch import output_path
from staylens.sources import files
from staylens.sources.tables import read_table, read_tables, write_table

SEGMENTS = 16


def _read_probes_and_vectors(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "vector_requests", "hotel_vectors")


def knn_lsh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add new hotel vectors to the stored LSH index and return each probe's approximate nearest neighbours."""
    probes, vectors = _read_probes_and_vectors(spark, data_dir)
    index = IncrementalIndex(
        spark, output_path(spark, out_dir, "hashed_vectors"), key="row_idx"
    )
    index.add(vectors)
    return index.neighbours(probes).select(
        "probe_id", "place", "row_idx", "hotel_id", "cosine"
    )


def vector_table_compact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest vector for each hotel with a contiguous row index."""
    compacted_df = table.compact_vectors(read_table(spark, data_dir, "hotel_vectors"))
    return write_table(compacted_df, output_path(spark, out_dir, "compact_vectors"))


def vector_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, wrong-dimension and non-finite vectors in the hotel and request tables."""
    probes, vectors = _read_probes_and_vectors(spark, data_dir)
    probe_defects = table.count_vector_defects(
        probes, "query_vector", "vector_requests"
    )
    return table.count_vector_defects(
        vectors, "embedding", "hotel_vectors"
    ).unionByName(probe_defects)


def city_vector_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean cosine similarity of hotels in the same city with that of hotels in different cities."""
    return table.compute_city_similarity(read_table(spark, data_dir, "hotel_vectors"))
