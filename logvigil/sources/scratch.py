"""Scratch space that every executor can reach, under ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Parquet options for request strings. Repeated values are too far apart for Snappy's compression
# window, and their high cardinality overflows the default 1 MiB dictionary page.
TEXT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.page.size": str(4 * 2**20),
    "parquet.dictionary.page.size": str(16 * 2**20),
}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="logvigil-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if given, otherwise a unique path in scratch space."""
    return output or f"{get_checkpoint_folder(spark)}/logvigil-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to survive executor loss, preserving partitioning and order."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table, in scratch space by default, and read it back."""
    spark = rows.sparkSession
    path = resolve_output_folder(spark, path)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
