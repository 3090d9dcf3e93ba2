"""Helpers for limiting a task's memory usage and releasing freed memory to the OS.

Spark reuses Python workers across tasks, and their allocators retain freed memory. Unless it is
released, a worker holds the peak memory of every operator it has run, on top of the executor heap.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

Batches = Iterator[pa.RecordBatch]

_BATCH_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at a few megabytes, unless a limit is already configured.

    Spark's default of 10,000 rows amounts to tens of megabytes of documents. A task holds two
    copies off-heap and another in its Python worker. The setting is not restored afterwards because
    it is read at execution time.
    """
    if spark.conf.get(_BATCH_LIMIT_SETTING, None) is None:
        spark.conf.set(_BATCH_LIMIT_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Release unused pages from Arrow's memory pool and, where libc supports it, the C heap."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def releasing(task: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """Decorate a ``mapInArrow`` function to release unused memory before and after it runs."""

    @wraps(task)
    def wrapper(batches: Batches) -> Batches:
        release_memory()
        yield from task(batches)
        release_memory()

    return wrapper
