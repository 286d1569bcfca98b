"""Spark session configuration for clipshelf jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join partitions, even if that adds a shuffle. Rows with a hot key are
    # similar and compress well, hence the low threshold.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Clean up checkpoints that are no longer referenced by any plan.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams that accept arbitrarily late data accumulate large state, so keep it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of each column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode: use few shuffle partitions, use all cores even on small data, and avoid a Spark job for file listing.
LOCAL_CONFIG = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SESSION_CONFIG``, overridden by ``config``.

    A local ``master`` also applies ``LOCAL_CONFIG``. If ``master`` is omitted, it is left to ``spark-submit``.
    Job results do not depend on this configuration.
    """
    builder = SparkSession.builder.appName("clipshelf").config(map=SESSION_CONFIG)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_CONFIG if master.startswith("local") else {}
        )
    return builder.config(map=dict(config or {})).getOrCreate()
