"""Recommended Spark session configuration and helpers for running independent actions concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance and cleanup; they do not change results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One sketch per state or subcategory fits in memory, so avoid the default sort-based fallback at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Write valid and rejected rows concurrently to avoid sorting by output partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # Listing several years of monthly partitions is faster on the driver than in a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # A load generates more classes than the default codegen cache holds, and streams reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this bytecode size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # No job adds its own JARs, and per-session class loaders slow down compilation of generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_conf_lock = threading.Lock()
# Maps (session, config key) to (original value, reference count of active overrides).
_conf_overrides: dict[tuple[SparkSession, str], tuple[str, int]] = {}


def session_builder(app_name: str = "salesmart") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Set master, memory and shuffle partitions in ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. If contexts overlap, the last to exit restores the original value."""
    with _conf_lock:
        original_value, ref_count = _conf_overrides.get((spark, name)) or (
            spark.conf.get(name),
            0,
        )
        spark.conf.set(name, value)
        _conf_overrides[spark, name] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _conf_lock:
            _, ref_count = _conf_overrides.pop((spark, name))
            if ref_count > 1:
                _conf_overrides[spark, name] = original_value, ref_count - 1
            else:
                spark.conf.set(name, original_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small jobs can use cores left idle by large ones.

    Returns results in input order. Job groups are inherited, so cancelling the caller's group cancels every action.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply ``action`` to each item using :func:`run_concurrently` and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(action, item) for item in items)))
    )
