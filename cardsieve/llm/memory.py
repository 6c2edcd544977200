"""Limits on Python worker memory, which is outside the executor heap and cannot spill to disk."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Task = Callable[..., Iterator[pa.RecordBatch]]


def returns_memory(task: Task) -> Task:
    """Decorate a batch generator to release unused memory to the OS when it finishes.

    Spark reuses Python workers and allocators retain freed memory, so a worker would otherwise stay
    at its peak memory usage. While the task runs, Arrow uses the same allocator as NumPy, so each
    can reuse memory freed by the other.
    """

    @wraps(task)
    def wrapper(*args: object) -> Iterator[pa.RecordBatch]:
        default_pool = pa.default_memory_pool()
        system_pool = pa.system_memory_pool()
        # PyArrow only releases memory from the current default pool.
        default_pool.release_unused()
        pa.set_memory_pool(system_pool)
        try:
            yield from task(*args)
        finally:
            system_pool.release_unused()
            pa.set_memory_pool(default_pool)
            default_pool.release_unused()

    return wrapper


@contextmanager
def batches_up_to(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Limit the Arrow batches sent to Python to ``n_bytes`` for actions run in this context.

    Rows are never split, so a batch ends with the row that reaches the limit. A lower session limit
    takes precedence, and the previous setting is restored on exit.
    """
    previous_limit = spark.conf.get(BATCH_BYTES_CONF, None)
    spark.conf.set(BATCH_BYTES_CONF, min(n_bytes, spark._jconf.arrowMaxBytesPerBatch()))
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(BATCH_BYTES_CONF)
        else:
            spark.conf.set(BATCH_BYTES_CONF, previous_limit)
