"""Spark session configuration required by the library."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key instead of treating the document as invalid.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Lookup joins rely on AQE to split skewed partitions, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default encoding has no min/max statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Config key for the name token salt. Spark redacts configs with "secret" in their key from logs.
NAME_SALT_SETTING = "spark.repeatscan.secretNameSalt"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings. Called by every source table reader."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for settings that are not already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def start_session(app_name: str = "repeatscan") -> SparkSession:
    """Return a configured session. Master and resource settings come from ``spark-submit``."""
    return configure_session(SparkSession.builder.appName(app_name).getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Results are returned in input order. Threads inherit the caller's job groups and tags.
    """
    with ThreadPoolExecutor(max_workers=16) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return tuple(future.result() for future in futures)
