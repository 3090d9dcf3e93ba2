"""Readers and writers for the labelled training table, as Parquet or as CSV with a header."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logvigil.operators.csv_validation import (
    DECLARED_TYPES,
    apply_types,
    select_valid_rows,
    rejected_lines,
    split_csv_lines,
)
from logvigil.schemas import TABLE_SCHEMAS, TRAINING_FIELDS
from logvigil.session import repartition_narrow_scan
from logvigil.sources.scratch import resolve_output_folder, store
from logvigil.sources.tables import (
    find_table,
    read_side_table,
    read_table,
    require_plain_files,
)
from logvigil.sources.text_files import FAST_GZIP, number_lines, scan_lines

log = logging.getLogger(__name__)

# Standard CSV: quotes are escaped by doubling, whitespace is preserved, and comments are disabled.
_CSV_DIALECT = {
    "escape": '"',
    "emptyValue": "",
    "comment": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
}


def read_csv_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read numbered CSV lines from the ``labelled_csv_lines`` table or from plain files."""
    if find_table(spark, source, "labelled_csv_lines"):
        return repartition_narrow_scan(read_table(spark, source, "labelled_csv_lines"))
    folder = require_plain_files(spark, source, "labelled_csv_lines")
    return number_lines(scan_lines(spark.read, folder, "csv_file"), "csv_file")


def read_labelled(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``labelled_requests`` table, or parse CSV files once and return their valid rows.

    Rejected lines are written to scratch space, and a warning logs their count and path. Raises
    ``ValueError`` if all lines are rejected, for example when a raw log is passed by mistake.
    """
    if find_table(spark, source, "labelled_requests"):
        return read_table(spark, source, "labelled_requests")
    folder = require_plain_files(spark, source, "labelled_requests")
    parsed = split_csv_lines(read_csv_lines(spark, folder))
    validated = apply_types(parsed, DECLARED_TYPES | {"size": "bigint"})
    validated = store(
        validated.withColumn("value", F.when(F.isnotnull("reason"), F.col("value")))
    )
    if num_rejected := rejected_lines(validated).count():
        path = f"{resolve_output_folder(spark)}/rejected_lines.parquet"
        store(rejected_lines(validated), path)
        if select_valid_rows(validated).isEmpty():
            raise ValueError(f"no line of {folder} is a labelled request; see {path}")
        log.warning(
            "%d lines of %s were rejected and are left out; see %s",
            num_rejected,
            folder,
            path,
        )
    return select_valid_rows(validated)


def with_label_arrival_time(labelled: DataFrame, folder: str) -> DataFrame:
    """Add the first label arrival (``known_at``) and arrival count (``deliveries``), or nulls."""
    arrivals = read_side_table(labelled.sparkSession, folder, "label_arrivals").groupBy(
        "row_id"
    )
    arrival_stats = arrivals.agg(
        F.min("labelled_at").alias("known_at"), F.count("*").alias("deliveries")
    )
    return labelled.join(arrival_stats, "row_id", "left")


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_labelled_csv`` losslessly, including multiline fields.

    Unlike ``read_labelled``, this fails on a malformed row and reads each file in one task.
    """
    schema = StructType.fromDDL(TABLE_SCHEMAS["labelled_requests"])[1:]
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(path, header=True, multiLine=True, mode="FAILFAST")


def read_numbered_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read rows with ``read_labelled_csv`` and add a 1-based ``row_id`` in write order."""
    split_columns = [
        F.col("_metadata.file_path").alias("csv_file"),
        F.lit(0).alias("split_start"),
    ]
    numbered = number_lines(
        read_labelled_csv(spark, path).select(*split_columns, "*"), "csv_file"
    )
    return numbered.select((F.col("line_id") + 1).alias("row_id"), *TRAINING_FIELDS)


def csv_line() -> Column:
    """Format a row as the CSV line that ``write_labelled_csv`` would write."""
    return F.to_csv(F.struct(*TRAINING_FIELDS), _CSV_DIALECT)


def write_labelled_csv(
    labelled: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write the ten training columns as CSV files with headers. File names sort in row order."""
    writer = labelled.select(*TRAINING_FIELDS).write.options(
        **_CSV_DIALECT, **FAST_GZIP
    )
    writer.csv(path, header=True, compression=compression)


def write_labelled_table(labelled: DataFrame, folder: str) -> None:
    """Write ``labelled_requests.parquet`` with new row IDs that increase in row order."""
    numbered = labelled.select(
        F.monotonically_increasing_id().alias("row_id"), *TRAINING_FIELDS
    )
    numbered.write.parquet(f"{folder}/labelled_requests.parquet")
