"""SparkSession factory with the configuration the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Daily increments are small; this keeps AQE from coalescing them into a single partition.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A job uses a few hundred generated classes, and streams reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # The news stream keeps one state row per story, which would not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Listing fifty years of monthly partitions is faster on the driver than in a separate job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("afterbell")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**_SPARK_CONF, **(extra_conf or {})}).getOrCreate()
