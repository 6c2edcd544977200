"""Spark session setup."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_ACTIONS = 8

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Model training and streaming repeat stages, and cached generated code is already optimized.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also works with any other session.

    Precedence, highest first: ``settings``, ``spark-submit`` options, ``DEFAULT_SETTINGS``.
    """
    options = [
        *(settings or {}).items(),
        *([("spark.master", master)] if master else []),
    ]
    # SparkConf only picks up spark-submit options once Python is connected to the JVM.
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll([*DEFAULT_SETTINGS.items(), *options])
    )
    conf = SparkConf().setAll(options)
    for name, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(name, value)
    return SparkSession.builder.config(conf=conf).appName("cardsieve").getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a large workload."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def side_by_side(spark: SparkSession, *actions: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently using :func:`run_concurrently`."""
    return run_concurrently(spark, lambda action: action(), actions)
