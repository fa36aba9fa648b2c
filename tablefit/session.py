"""Spark session setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming state retains every ID seen and outgrows the heap, so use the RocksDB state store.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a Spark session. `settings` and `spark-submit` options override `SQL_DEFAULTS`."""
    options = {**STARTUP_DEFAULTS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
