"""Spark session creation, temporary config overrides and concurrent job submission."""

from __future__ import annotations

import contextvars
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance tuning only; no job depends on these settings for correctness.
TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.Lock()
# Maps (session, config key) to the original value, followed by the override from each active context.
_settings_in_use: dict[tuple[SparkSession, str], list[str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for these jobs. Under spark-submit, leave `master` unset."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**TUNING_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. Each is restored when the last context using it, on any thread, exits."""
    with _settings_lock:
        for key, value in settings.items():
            _settings_in_use.setdefault(
                (spark, key), [spark.conf.get(key, None)]
            ).append(value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key, value in settings.items():
                values = _settings_in_use[spark, key]
                del values[-1 - values[::-1].index(value)]
                if values[-1] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, values[-1])
                if len(values) == 1:
                    del _settings_in_use[spark, key]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently to make use of idle cores.

    Returns their results in order. An error is raised only after every step has finished, so a
    retry never races with a write that is still running.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
    return [future.result() for future in futures]
