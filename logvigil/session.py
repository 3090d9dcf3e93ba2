"""Spark session setup for the CLI, and helpers for partitioning and parallelism."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # For long-running streams: coalesce small cached batches and clean up old checkpoints.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # For jobs with many steps: keep generated code cached and build query plans faster.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ROWS_PER_TASK = 2_000_000
_MIN_ROWS_PER_TASK = 15_000
_MAX_SMALL_TASKS = 16
_MAX_REPARTITION_FACTOR = 16

# Stored logs are compressed about 8x, so this gives about 512 MiB of uncompressed data per task.
_STORED_BYTES_PER_PARTITION = 64 * 2**20
# Spark pads part file numbers to five digits. Beyond that, names would not sort in row order.
_MAX_SHUFFLE_PARTITIONS = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults, overridden by ``settings``."""
    conf = SparkConf().setAppName("logvigil")
    conf.setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def tune_shuffle_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Increase the shuffle partition count based on input size, unless it was set explicitly.

    Adaptive query execution coalesces small partitions, but never adds any to an aggregation.
    """
    target = min(stored_bytes // _STORED_BYTES_PER_PARTITION, _MAX_SHUFFLE_PARTITIONS)
    if spark.conf.get(
        _SHUFFLE_PARTITIONS, None
    ) is None and target > shuffle_partitions(spark):
        spark.conf.set(_SHUFFLE_PARTITIONS, target)


@contextmanager
def fewer_shuffle_partitions(spark: SparkSession, at_most: int) -> Iterator[None]:
    """Temporarily cap the shuffle partition count. A stream keeps the value it started with."""
    previous = shuffle_partitions(spark)
    spark.conf.set(_SHUFFLE_PARTITIONS, min(previous, at_most))
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, previous)


def task_count(rows: int, rows_per_task: int = _ROWS_PER_TASK) -> int:
    """Return the number of partitions to use for a given row count.

    Training samples per partition, so this must not depend on cluster size, or models would too.
    """
    full_tasks = min(rows // rows_per_task, _MAX_SHUFFLE_PARTITIONS)
    return max(full_tasks, min(rows // _MIN_ROWS_PER_TASK, _MAX_SMALL_TASKS), 1)


def repartition_narrow_scan(
    rows: DataFrame, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan that would leave most cores idle, such as a single compressed file.

    Parsing or scoring costs several times as much as this shuffle. A scan with enough splits is
    returned unchanged. If ``rows`` is not a plain scan, pass its underlying scan as ``scan``.
    """
    num_splits = (rows if scan is None else scan).rdd.getNumPartitions()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(min(num_cores, num_splits * _MAX_REPARTITION_FACTOR))
        if 0 < 2 * num_splits < num_cores
        else rows
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], workers: int = 4
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
