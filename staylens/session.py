"""Build a Spark session with the recommended configuration for these jobs."""

from pyspark.sql import SparkSession

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER_CLASS = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming deduplication retains every ID it has seen, so keep state on disk instead of the heap.
    STATE_STORE_PROVIDER_KEY: ROCKSDB_PROVIDER_CLASS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Longer jobs generate more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of each column operation triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("staylens").config(
        map=DEFAULT_SPARK_CONF | (extra_conf or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
