"""SparkSession setup with the recommended configuration for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    ARROW_BATCH_SETTING: "4m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "pagesift", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and shuffle partitions come from `spark-submit` or `settings`.

    The recommended settings do not affect results, so the library also works with any other session.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the recommended Arrow batch size unless the session already configures one.

    By default a Python worker receives 10,000 rows per batch, which is large when rows hold files or shingle sets.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, RECOMMENDED_SETTINGS[ARROW_BATCH_SETTING])
