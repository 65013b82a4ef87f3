"""SparkSession builder and default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only affect performance, never results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketch aggregations fall back to sorting above this many groups; years x fuels exceeds 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "512",
    # Streaming queries keep state for every key, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full job generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "wattledger",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session; `conf` overrides defaults. Omit `master` under `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
