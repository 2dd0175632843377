"""Spark session configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect query results; any session produces the same rows.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no min/max statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A long-running stream would otherwise accumulate checkpoints from every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One load compiles more classes than the default cache holds, and every batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Per-session class loaders slow down compilation, and each stream has its own session.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing a Python call site for every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_AUTO_BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_CONF = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def build_session(
    app_name: str = "rowtide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Master and sizing come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like `overridden`, but only apply settings that the user has not already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    return overridden(spark, {key: settings[key] for key in unset_keys})


def use_adaptive_broadcasts_only(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the session's broadcast threshold only to AQE runtime statistics.

    The planner estimates a Parquet table's size from its compressed files. Highly compressible
    data can be hundreds of times larger once collected for a broadcast.
    """
    threshold = spark.conf.get(_AQE_BROADCAST_THRESHOLD_CONF, None) or spark.conf.get(
        _AUTO_BROADCAST_THRESHOLD_CONF
    )
    return overridden(
        spark,
        {
            _AQE_BROADCAST_THRESHOLD_CONF: threshold,
            _AUTO_BROADCAST_THRESHOLD_CONF: "-1",
        },
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on all items concurrently so that small tables do not leave the cluster idle.

    Jobs inherit the caller's job group and are cancelled with it. All jobs finish before this
    function returns or raises.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent zero-argument callables using `map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)
