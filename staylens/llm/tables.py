"""Corpus table schemas and readers, and joins that avoid shuffling document text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans.components import connected_components
from staylens.plans.joins import lookup_join
from staylens.plans.scratch import materialize
from staylens.plans.sizing import can_broadcast
from staylens.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of the tables in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def join_on_id(
    documents: DataFrame, attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a narrow `attributes` table that has few rows per doc_id.

    The table is broadcast if it is small enough, which avoids shuffling the document text.
    """
    attributes = materialize(attributes)
    return documents.join(
        F.broadcast(attributes) if can_broadcast(attributes) else attributes,
        "doc_id",
        how,
    )


def with_connected_components(df: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the lowest `key` reachable via the two-column `edges`, and a `kept` flag.

    A row is kept if its key equals its component_id. Rows with a null key get a null component_id and are kept.
    """
    roots = connected_components(edges, *edges.columns).withColumnRenamed("node", key)
    component_id = F.coalesce("root", key)
    component_columns = {
        "component_id": component_id,
        "kept": component_id.eqNullSafe(F.col(key)),
    }
    return (
        lookup_join(df, roots, key, "left").withColumns(component_columns).drop("root")
    )


def with_trusted_flag(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return doc_id, text and `trusted`, which is true for documents labelled high quality and not toxic."""
    trusted_labels = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    trusted_ids = (
        trusted_labels.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    )
    return join_on_id(documents.select("doc_id", "text"), trusted_ids, "left").fillna(
        {"trusted": False}
    )
