"""Spark session setup for the CLI. Library functions use the caller's session."""

import contextlib
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {"spark.ui.enabled": "false"}
_SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default, INT96, has no Parquet statistics, preventing data skipping on ingest time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing a year of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Streaming state is never evicted, so store it on disk and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
DEFAULT_SETTINGS = _STARTUP_SETTINGS | _SQL_SETTINGS


def build_session(app_name: str) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``.

    SQL settings from ``spark-submit`` or the cluster defaults override the defaults here.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_STARTUP_SETTINGS)
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in _SQL_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextlib.contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block, skipping any that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
