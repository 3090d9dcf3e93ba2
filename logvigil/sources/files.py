"""File utilities for any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under a path or glob, or 0 if there are none."""
    file_system, hadoop_path = _resolve(spark, path)
    matches = file_system.globStatus(hadoop_path) or ()
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def mean_file_size(spark: SparkSession, folder: str) -> float:
    file_system, hadoop_path = _resolve(spark, folder)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getLength() / max(summary.getFileCount(), 1)


def require_absent(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists and will not be overwritten")


@contextmanager
def published(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path, and rename it to ``path`` once the write succeeds."""
    require_absent(spark, path)
    staging_path = posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_pending-{uuid.uuid4().hex}"
    )
    yield staging_path
    require_absent(spark, path)
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.rename(_resolve(spark, staging_path)[1], hadoop_path):
        raise OSError(f"could not rename {staging_path} to {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    with published(spark, path) as staging_path:
        file_system, hadoop_path = _resolve(spark, staging_path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
