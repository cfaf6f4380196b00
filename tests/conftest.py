"""Shared fixtures for the Spark session and input tables."""

import os
from contextlib import chdir
from pathlib import Path

import pytest

from staylens.session import build_session
from staylens.sources.registry import open_registry
from tests.awkward import build_edge_case_tables
from tests.support import write_rows

# Low thresholds that force the cluster-scale plans (salted, tiled and indexed) even on tiny inputs.
CLUSTER_LIMITS = {
    "broadcastBytes": 0,
    "tileRows": 40,
    "cellRows": 12,
    "districtRows": 50,
    "bucketRows": 5,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Results must not depend on the session's time zone, so the tests use an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Start Spark outside the repository so that, as on a cluster, workers cannot import the package.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in build_edge_case_tables().items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@pytest.fixture
def cluster_plans(spark):
    for name, value in CLUSTER_LIMITS.items():
        spark.conf.set(f"spark.staylens.{name}", value)
    yield
    for name in CLUSTER_LIMITS:
        spark.conf.unset(f"spark.staylens.{name}")


@pytest.fixture
def table(spark, tmp_path_factory):
    """Return a factory that builds a Parquet-backed DataFrame from a schema (or input table name) and rows."""

    def make_table(schema, rows):
        path = tmp_path_factory.mktemp("table") / "rows.parquet"
        write_rows(path, schema, rows)
        return spark.read.parquet(str(path))

    return make_table


@pytest.fixture
def registry(spark, tmp_path):
    return open_registry(spark, str(tmp_path))
