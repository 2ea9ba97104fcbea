"""SparkSession creation and recommended configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streaming state grows with the number of requests, so store it on disk instead of the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **ROCKSDB_STATE_SETTINGS,
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is set by ``spark-submit``.

    The recommended settings do not affect results: every job also runs on an externally created session.
    """
    builder = SparkSession.builder.appName("riskframe").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, str | None]
) -> Iterator[None]:
    """Override session settings for the duration of a block. A value of ``None`` unsets the key."""

    def apply_settings(settings: Mapping[str, str | None]) -> None:
        for key, value in settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    previous_values = {key: spark.conf.get(key, None) for key in values}
    apply_settings(values)
    try:
        yield
    finally:
        apply_settings(previous_values)
