"""Readers for Parquet tables with declared schemas, and helpers for small lookup tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from logvigil.anomalies import STANDARD_CLASSES
from logvigil.schemas import TABLE_SCHEMAS
from logvigil.sources import files

KAFKA_SCHEME = "kafka://"
MAX_CLASSES = 1_000
BATCH_BYTES_PER_CORE = 512 * 2**20


def find_table(spark: SparkSession, source: str, name: str) -> str | None:
    """Return a table's path, or ``None``. ``source`` is a data folder or a direct Parquet path."""
    source = source.rstrip("/")
    return _find_table_in_folder(spark, source, name) or (
        source if source.endswith(".parquet") else None
    )


def _find_table_in_folder(spark: SparkSession, folder: str, name: str) -> str | None:
    if folder.startswith(KAFKA_SCHEME):
        raise FileNotFoundError(
            f"{folder} is a topic; name a folder that holds {name}.parquet"
        )
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return path if files.exists(spark, path) else None


def require_plain_files(spark: SparkSession, source: str, name: str) -> str:
    """Return ``source`` as a path to plain files, or raise if it contains any known table."""
    if any(find_table(spark, source, table_name) for table_name in TABLE_SCHEMAS):
        raise _missing_table_error(source, name)
    return source.rstrip("/")


def _missing_table_error(source: str, name: str) -> FileNotFoundError:
    return FileNotFoundError(f"{source} holds no table {name}.parquet")


def _require_table(spark: SparkSession, source: str, name: str) -> str:
    path = find_table(spark, source, name)
    if path is None:
        raise _missing_table_error(source, name)
    return path


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are read as null."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        _require_table(spark, source, name)
    )


def read_side_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a job's side input, which must be stored at ``<folder>/<name>.parquet``."""
    path = _find_table_in_folder(spark, folder, name)
    if path is None:
        raise _missing_table_error(folder, name)
    return read_table(spark, path, name)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None, whole_backlog: bool = False
) -> DataStreamReader:
    """Build a stream reader that limits micro-batches by file count, or else by bytes per core.

    ``whole_backlog`` disables the byte limit.
    """
    # By default, Spark would skip late-arriving files with modification times over a week old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    if whole_backlog:
        return reader
    num_cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE)


def stream_table(
    spark: SparkSession,
    source: str,
    name: str,
    files_per_batch: int | None = None,
    whole_backlog: bool = False,
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    reader = file_stream_reader(spark, files_per_batch, whole_backlog).schema(
        TABLE_SCHEMAS[name]
    )
    return reader.parquet(_require_table(spark, source, name), recursiveFileLookup=True)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that has size statistics for planning and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def load_class_names(spark: SparkSession, folder: str) -> dict[int, str]:
    """Load the mapping from class index to display name."""
    rows = collect_bounded(
        read_side_table(spark, folder, "class_names"), MAX_CLASSES, "classes"
    )
    return dict(sorted((row.class_index, row.category) for row in rows))


def training_classes(spark: SparkSession, source: str) -> dict[int, str]:
    """Return the data folder's ``class_names`` if present, otherwise the seven standard classes."""
    if files.exists(spark, f"{source}/class_names.parquet"):
        return load_class_names(spark, source)
    return STANDARD_CLASSES
