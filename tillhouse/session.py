"""Spark session configuration for the jobs. Defaults never override explicitly set configs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Set to false to stop the library from changing the session's configuration.
TUNING_SETTING = "spark.tillhouse.tuneSession"

# Minimum core counts to tune for: in any session, and on a cluster whose executors may not have started yet.
FEWEST_CORES, CLUSTER_CORES = 8, 64

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Keep all cores busy on shuffles that are small but expensive per row, such as writes to many directories.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A JSON object with duplicate keys is still well-formed; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Spark's default, INT96, has no min/max statistics, which prevents file skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

CLUSTER_DEFAULTS = {
    # AQE can coalesce small partitions, but cannot split large ones for windows or aggregations.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
}

STREAM_DEFAULTS = {
    # Streaming deduplication state grows too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run through the lakehouse layers generates far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every Column costs more than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    # Listing local files on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


def build_session(
    local_cores: int | None = None, configs: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local session with ``local_cores`` threads or, if omitted, use the master set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(map=STARTUP_SETTINGS)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    spark = builder.config(map=dict(configs or {})).getOrCreate()
    if local_cores is None:
        apply_default_configs(
            spark,
            CLUSTER_DEFAULTS
            | _defaults_for_cores(max(CLUSTER_CORES, _estimate_core_count(spark))),
        )
    apply_runtime_defaults(spark)
    return spark


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Apply ``RUNTIME_DEFAULTS`` and the defaults derived from the session's core count."""
    apply_default_configs(
        spark, RUNTIME_DEFAULTS | _defaults_for_cores(_estimate_core_count(spark))
    )


def apply_stream_defaults(spark: SparkSession) -> None:
    """Apply ``STREAM_DEFAULTS`` to the session. Call this before starting a streaming query."""
    apply_default_configs(spark, STREAM_DEFAULTS)


def _defaults_for_cores(cores: int) -> dict[str, str]:
    # Target size when splitting skewed or large partitions. Few cores imply little data, where a single
    # default-sized partition would become a straggler and leave the other cores idle.
    partition_size = f"{min(2 * cores, 128)}m"
    return {
        "spark.sql.shuffle.partitions": str(3 * cores),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": partition_size,
        # By default Spark lists files with one task per path. One task per core is as fast and far cheaper.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }


def _estimate_core_count(spark: SparkSession) -> int:
    uses_dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return max(
        CLUSTER_CORES if uses_dynamic_allocation else FEWEST_CORES,
        spark.sparkContext.defaultParallelism,
    )


def apply_default_configs(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply each default that is not already set on the session, unless tuning is disabled."""
    if spark.conf.get(TUNING_SETTING, "true").lower() == "false":
        return
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
