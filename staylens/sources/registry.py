"""A registry of versioned models with the parameters and metrics of their training runs.

Layout: ROOT/MODEL/vNNNNNN/ holds one run. Its `run.json` is written last, so an incomplete run is
never listed or loaded. Runs are immutable once written.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.plans.scratch import output_path
from staylens.sources import files

logger = logging.getLogger(__name__)

LOG_SCHEMA = (
    "model_name string, version int, entry string, kind string, entry_value double"
)

Metrics = Mapping[str, float | None]


class ModelNotFound(LookupError):
    """Raised when the registry has no completed run for the requested model or version."""


@dataclass(frozen=True)
class ModelRegistry:
    """A file-based model registry stored under one root directory."""

    spark: SparkSession
    root: str

    def _folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    def versions(self, name: str) -> list[int]:
        """Return the completed versions of a model, oldest first."""
        run_paths = files.glob_paths(self.spark, f"{self.root}/{name}/v*/run.json")
        completed_paths = (
            path for path in run_paths if files.read_json(self.spark, path) is not None
        )
        return [int(path.split("/")[-2].removeprefix("v")) for path in completed_paths]

    def register(
        self,
        name: str,
        save_fn: Callable[[SparkSession, str], None],
        params: Mapping[str, float],
        metrics: Metrics | Callable[[str], Metrics],
    ) -> int:
        """Register a run and return its new version. `save_fn` writes the model to a given directory.

        `metrics` may be a callable that takes that directory, to evaluate the saved model.
        """
        version = len(files.glob_paths(self.spark, f"{self.root}/{name}/v*")) + 1
        while not files.try_create_marker(
            self.spark, f"{self._folder(name, version)}/_CLAIMED"
        ):
            version += 1
        version_dir = self._folder(name, version)
        save_fn(self.spark, version_dir)
        metrics = metrics(version_dir) if callable(metrics) else metrics
        entries = [
            dict(
                model_name=name,
                version=version,
                entry=entry,
                kind=kind,
                entry_value=value,
            )
            for kind, values in (("param", params), ("metric", metrics))
            for entry, value in values.items()
        ]
        files.write_json(self.spark, f"{version_dir}/run.json", entries)
        logger.info("Registered %s version %d: %s", name, version, dict(metrics))
        return version

    def folder(self, name: str, version: int | None = None) -> str:
        """Return the directory of a model version, defaulting to the latest."""
        available_versions = self.versions(name)
        if not available_versions or version not in (None, *available_versions):
            model_label = name if version is None else f"{name} version {version}"
            raise ModelNotFound(
                f"No model {model_label} under {self.root}; train it first."
            )
        return self._folder(name, version or available_versions[-1])

    def _logged(
        self, kind: str, name: str, version: int | None
    ) -> dict[str, float | None]:
        entries = files.read_json(self.spark, f"{self.folder(name, version)}/run.json")
        return {
            row["entry"]: row["entry_value"] for row in entries if row["kind"] == kind
        }

    def params(self, name: str, version: int | None = None) -> dict[str, float | None]:
        """Return the parameters logged for a model version, defaulting to the latest."""
        return self._logged("param", name, version)

    def metrics(self, name: str, version: int | None = None) -> dict[str, float | None]:
        """Return the metrics logged for a model version, defaulting to the latest."""
        return self._logged("metric", name, version)

    def log(self) -> DataFrame:
        """Return the parameters and metrics of all completed runs, flagging each model's latest version."""
        run_paths = files.glob_paths(self.spark, f"{self.root}/*/v*/run.json")
        entries_df = self.spark.read.schema(LOG_SCHEMA).json(
            run_paths, mode="DROPMALFORMED"
        )
        latest_version = F.max("version").over(Window.partitionBy("model_name"))
        return entries_df.withColumn("is_latest", F.col("version") == latest_version)


def open_registry(spark: SparkSession, out_dir: str | None) -> ModelRegistry:
    """Open the registry under `out_dir`, or an empty one in a scratch directory if `out_dir` is None."""
    return ModelRegistry(spark, output_path(spark, out_dir, "models"))
