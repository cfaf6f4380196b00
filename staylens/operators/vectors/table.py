"""Compaction and data quality checks for an ingested vector table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.literals import null_to_empty_array
from staylens.functions.text import trim_whitespace
from staylens.functions.vectors import (
    TOWER_DIMENSIONS,
    dot_product,
    is_valid_vector,
    norm,
    vector_status,
)
from staylens.plans.ordering import with_global_row_number


def compact_vectors(vectors: DataFrame) -> DataFrame:
    """Return the latest row per hotel, renumbered from 0. Only ids are grouped and sorted, not the vectors."""
    latest_df = (
        vectors.filter("hotel_id IS NOT NULL")
        .groupBy("hotel_id")
        .agg(F.max("row_idx").alias("row_idx"), F.count("*").alias("deliveries"))
    )
    reindexed_df = with_global_row_number(
        latest_df.drop("hotel_id"), ["row_idx"], "new_row_idx"
    )
    return vectors.join(reindexed_df, "row_idx").select(
        "hotel_id",
        "new_row_idx",
        F.col("row_idx").alias("source_row_idx"),
        "hotel_name",
        "city",
        "embedding",
        "deliveries",
    )


def count_vector_defects(df: DataFrame, vector_col: str, source: str) -> DataFrame:
    """Count the vectors and their NaN, infinite and null elements, grouped by vector status."""
    defect_checks = {
        "nan_values": F.isnan,
        "infinite_values": lambda value: F.abs(value) == float("inf"),
        "null_values": F.isnull,
    }
    values = null_to_empty_array(vector_col)
    defect_counts = (
        F.sum(F.size(F.filter(values, check))).alias(name)
        for name, check in defect_checks.items()
    )
    grouped = df.groupBy(
        F.lit(source).alias("source"), vector_status(F.col(vector_col)).alias("status")
    )
    return grouped.agg(F.count("*").alias("vectors"), *defect_counts)


def compute_city_similarity(vectors: DataFrame) -> DataFrame:
    """Compute each city's mean cosine similarity over all same-city pairs and over all cross-city pairs.

    The pairwise cosines between two sets sum to the dot product of their summed unit vectors, so one
    vector sum per city gives the exact means without a self-join.
    """
    embedding = F.col("embedding")
    dim_indices = range(TOWER_DIMENSIONS)
    valid_df = vectors.filter(is_valid_vector(embedding)).select(
        trim_whitespace("city").alias("city"), embedding, norm(embedding).alias("norm")
    )
    city_totals = (
        valid_df.filter("city != ''")
        .groupBy("city")
        .agg(
            F.count("*").alias("vectors"),
            F.array(*(F.sum(embedding[i] / F.col("norm")) for i in dim_indices)).alias(
                "total"
            ),
        )
    )
    global_totals = city_totals.agg(
        F.struct(
            F.sum("vectors").alias("vectors"),
            F.array(*(F.sum(F.col("total")[i]) for i in dim_indices)).alias("total"),
        )
    ).scalar()
    count = F.col("vectors")
    same_city_sum = dot_product(F.col("total"), F.col("total"))
    cross_city_sum = (
        dot_product(F.col("total"), F.col("everywhere.total")) - same_city_sum
    )
    return city_totals.withColumn("everywhere", global_totals).select(
        "city",
        "vectors",
        F.try_divide(same_city_sum - count, count * (count - 1.0)).alias("same_city"),
        F.try_divide(cross_city_sum / count, F.col("everywhere.vectors") - count).alias(
            "cross_city"
        ),
    )
