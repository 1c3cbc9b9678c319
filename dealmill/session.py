"""Helpers for creating a Spark session, running independent actions concurrently and caching expressions."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, wraps
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.utils import get_active_spark_context

T = TypeVar("T")

# Performance tuning only. These settings do not affect results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 8 << 20


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``DEFAULT_SPARK_CONF``, overridden by ``conf``. Omit ``master`` under spark-submit."""
    builder = SparkSession.builder.appName("dealmill").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit. Results are unaffected.

    Text columns fill the default 64 MB batches, and a task holds several copies of each batch, mostly off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _SMALL_BATCH_BYTES)


def built_once(build: Callable[[], T]) -> Callable[[], T]:
    """Cache a large expression for the lifetime of the SparkContext, since building it takes hundreds of JVM calls."""
    cached_build = lru_cache(maxsize=1)(lambda _: build())
    return wraps(build)(lambda: cached_build(get_active_spark_context()))


def run_concurrently(
    spark: SparkSession, actions: Mapping[Any, Callable[[], Any]]
) -> dict:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    if len(actions) < 2:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
