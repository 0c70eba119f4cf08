"""Spark session setup, with settings tuned for these jobs.

Results do not depend on these settings, so every job also runs in an externally created session.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Splits skewed join partitions even if that introduces an extra shuffle downstream.
FORCE_SKEW_SPLIT = "spark.sql.adaptive.forceOptimizeSkewedJoin"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    FORCE_SKEW_SPLIT: "true",
    # A megabyte of compressed JSON or HTML takes seconds to process, so split small files too.
    "spark.sql.files.openCostInBytes": "128k",
    # Iterative jobs checkpoint every step, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site per expression dominates the planning time of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build generates several hundred classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session adds its own JARs, so all can share one class loader and its compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the plan description after every stage, which is slow in verbose modes.
    "spark.sql.ui.explainMode": "simple",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("hoopmart")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        thread_targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
