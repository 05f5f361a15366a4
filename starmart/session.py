"""Spark session defaults and scoped session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # A load or micro-batch generates more classes than the default cache size of 100, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Cap file listing parallelism. By default, a table with daily partitions gets one task per partition directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or start one. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("starmart").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
