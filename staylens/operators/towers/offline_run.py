"""Resumable offline pipeline from the raw catalogue to the search index.

Each stage reads only persisted data and writes a completion marker (its `receipt`) when it finishes.
The marker is cleared before the stage starts, so partial output never counts as complete. It also
records the upstream marker IDs and the input table fingerprints, so changing a table or rerunning an
upstream stage invalidates the downstream stages.
"""

import logging
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.catalog.queries import item_features_build
from staylens.operators.index.stored import build_index
from staylens.operators.inputs import load_domestic_listings
from staylens.operators.towers import query_tower
from staylens.operators.towers.item_tower import (
    load_item_tower,
    write_embeddings,
    train_item_tower,
)
from staylens.operators.towers.pairs import store_pairs
from staylens.sources import files
from staylens.sources.registry import open_registry
from staylens.sources.tables import fingerprint_table_files, read_table, table_path

logger = logging.getLogger(__name__)

# Stage -> (input tables, upstream stages), in execution order.
STAGES = {
    "item_features_build": (("hotel_catalog",), ()),
    "training_pairs_build": (("trip_requests",), ("item_features_build",)),
    "item_tower_fit": ((), ("item_features_build",)),
    "item_embeddings_build": ((), ("item_features_build", "item_tower_fit")),
    "query_tower_train": ((), ("training_pairs_build", "item_embeddings_build")),
    "search_index_build": (("hotel_catalog",), ("item_embeddings_build",)),
}
SUMMARY_SCHEMA = "stage_no int, stage string, row_count bigint, metric double"


class MissingInputError(FileNotFoundError):
    """Raised when a stage's input table or an upstream stage's output is missing."""


class OfflineRun:
    """Runs the pipeline on the tables in `data_dir` and writes all output under `out_dir`."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir
        self.registry = open_registry(spark, out_dir)
        self._table_state = cache(
            lambda table: fingerprint_table_files(spark, table_path(data_dir, table))
        )

    def _receipt_path(self, stage: str) -> str:
        return f"{self.out_dir}/receipts/{stage}.json"

    def _input_ids(self, stage: str) -> dict[str, str | None]:
        tables, upstream_stages = STAGES[stage]
        upstream_ids = {
            upstream: (self.receipt(upstream) or {}).get("id")
            for upstream in upstream_stages
        }
        return {table: self._table_state(table) for table in tables} | upstream_ids

    def receipt(self, stage: str) -> dict | None:
        """Return the stage's completion marker, or None if it has not finished or its inputs have changed."""
        marker = files.read_json(self.spark, self._receipt_path(stage))
        return marker if marker and marker["inputs"] == self._input_ids(stage) else None

    def run_stage(self, stage: str) -> None:
        """Run one stage, even if it has already completed."""
        if stage not in STAGES:
            raise ValueError(
                f"There is no stage {stage}; the stages are {', '.join(STAGES)}."
            )
        for path in (table_path(self.data_dir, table) for table in STAGES[stage][0]):
            if not files.exists(self.spark, path):
                raise MissingInputError(
                    f"Stage {stage} needs the table {path}, which does not exist."
                )
        self._table_state.cache_clear()
        input_ids = self._input_ids(stage)
        if missing := ", ".join(
            name for name, input_id in input_ids.items() if input_id is None
        ):
            raise MissingInputError(
                f"Stage {stage} needs the output of {missing}; run that first."
            )
        logger.info("Running stage %s", stage)
        files.write_json(self.spark, self._receipt_path(stage), None)
        marker = getattr(self, f"_{stage}")() | {
            "id": uuid.uuid4().hex,
            "inputs": input_ids,
        }
        files.write_json(self.spark, self._receipt_path(stage), marker)

    def run(self) -> None:
        """Run every stage that is incomplete or stale."""
        self._table_state.cache_clear()
        for stage in STAGES:
            if self.receipt(stage) is None:
                self.run_stage(stage)

    def summary(self) -> DataFrame:
        """Return one row per completed stage with its row count and quality metric, if any."""
        rows = [
            (stage_no, stage, marker["row_count"], marker.get("metric"))
            for stage_no, stage in enumerate(STAGES, 1)
            if (marker := self.receipt(stage))
        ]
        return self.spark.createDataFrame(rows, SUMMARY_SCHEMA)

    def _path(self, table: str) -> str:
        return f"{self.out_dir}/{table}"

    def _stored(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self._path(table))

    def _item_features_build(self) -> dict:
        return dict(
            row_count=item_features_build(
                self.spark, self.data_dir, self.out_dir
            ).count()
        )

    def _training_pairs_build(self) -> dict:
        requests = read_table(self.spark, self.data_dir, "trip_requests")
        pairs = store_pairs(
            requests, self._stored("item_features"), self._path("training_pairs")
        )
        return dict(row_count=pairs.count())

    def _item_tower_fit(self) -> dict:
        version = train_item_tower(self._stored("item_features"), self.registry)
        tower = load_item_tower(self.registry, version)
        return dict(
            row_count=len(tower.loadings),
            metric=tower.explained_variance,
            version=version,
        )

    def _item_embeddings_build(self) -> dict:
        tower = load_item_tower(
            self.registry, self.receipt("item_tower_fit")["version"]
        )
        embeddings = write_embeddings(
            self._stored("item_features"), tower, self._path("item_embeddings")
        )
        return dict(row_count=embeddings.count())

    def _query_tower_train(self) -> dict:
        pairs = self._stored("training_pairs")
        embeddings = self._stored("item_embeddings")
        scored = query_tower.train_query_tower(pairs, embeddings, self.registry)
        metric = self.registry.metrics(query_tower.MODEL_NAME)["validation_cosine"]
        return dict(row_count=scored.count(), metric=metric)

    def _search_index_build(self) -> dict:
        listings = load_domestic_listings(self.spark, self.data_dir)
        index = build_index(
            listings, self._stored("item_embeddings"), self._path("search_index")
        )
        embedding_coverage = F.avg(F.col("tower_embedding").isNotNull().cast("int"))
        return (
            index.agg(
                F.count("*").alias("row_count"), embedding_coverage.alias("metric")
            )
            .first()
            .asDict()
        )
