"""Two-tower jobs that run on the tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.catalog.features import feature_vector
from staylens.operators.inputs import load_domestic_features
from staylens.operators.towers import item_tower, query_tower
from staylens.operators.towers.joint import train_joint_towers
from staylens.operators.towers.moments import (
    Scaler,
    compute_feature_correlations,
    compute_feature_moments,
)
from staylens.operators.towers.offline_run import OfflineRun
from staylens.operators.vectors.cells import TARGET_RECALL
from staylens.plans.parallel import run_concurrently
from staylens.plans.scratch import materialize, output_path, create_scratch_dir
from staylens.plans.sizing import repartition_if_small
from staylens.plans.splits import fold, held_out, quarter
from staylens.sources import files
from staylens.sources.registry import open_registry
from staylens.sources.tables import read_table, read_tables, write_table
from staylens.vocabulary import SEED

logger = logging.getLogger(__name__)

# Key parameters and metrics for comparing runs.
SUMMARY_METADATA_KEYS = (
    "n_components",
    "explained_variance",
    "tfidf_max_features",
    "test_size",
    "random_state",
    "train_samples",
    "test_samples",
    "accuracy",
    "precision_macro",
    "recall_macro",
    "f1_macro",
)


def request_split_random(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Randomly split the requests, holding out exactly one quarter for validation."""
    requests = read_table(spark, data_dir, "trip_requests")
    validation = held_out(requests, ["request_id"], quarter, seed=seed)
    return requests.select("request_id", fold(validation, "validation"))


def item_features_standardize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise each hotel's 26 features, and save the means and standard deviations for later scoring."""
    features = materialize(load_domestic_features(spark, data_dir))
    scaler = Scaler.of(compute_feature_moments(features))
    files.write_json(
        spark, output_path(spark, out_dir, "feature_scaler.json"), vars(scaler)
    )
    return features.withColumn("values", feature_vector()).select(
        "line_no",
        F.col("values").cast("array<float>").alias("features"),
        scaler.column(F.col("values")).alias("standardized"),
    )


def item_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the 26 hotel features to help identify redundant ones."""
    return compute_feature_correlations(load_domestic_features(spark, data_dir))


def item_tower_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and register the item tower, and return its principal components."""
    registry = open_registry(spark, out_dir)
    version = item_tower.train_item_tower(
        load_domestic_features(spark, data_dir), registry
    )
    return item_tower.load_item_tower(registry, version).components(spark)


def item_embeddings_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every hotel's embedding using the registered item tower, fitting one first if none exists."""
    registry = open_registry(spark, out_dir)
    features = materialize(load_domestic_features(spark, data_dir))
    if not registry.versions(item_tower.MODEL_NAME):
        item_tower.train_item_tower(features, registry)
    path = output_path(spark, out_dir, "item_embeddings")
    return item_tower.write_embeddings(
        features, item_tower.load_item_tower(registry), path
    )


def two_tower_offline_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Run the incomplete or stale stages from raw catalogue to search index, or only the given stage."""
    pipeline = OfflineRun(spark, data_dir, out_dir or create_scratch_dir(spark))
    if stage:
        pipeline.run_stage(stage)
    else:
        pipeline.run()
    return pipeline.summary()
