"""Read access logs from ``access_lines``, plain files or an archive, and write them as text."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvigil.functions.log_lines import format_log_line
from logvigil.operators.parsing import parse_records, parse_timestamped_records
from logvigil.schemas import RECORD_FIELDS
from logvigil.session import repartition_narrow_scan
from logvigil.sources.tables import (
    file_stream_reader,
    find_table,
    read_table,
    require_plain_files,
    stream_table,
)
from logvigil.sources.text_files import FAST_GZIP, number_lines, scan_lines
from logvigil.sources.versioned import VersionedTable

_TABLE = "access_lines"

# An archive is partitioned by date. Lines without one are partitioned by parse failure reason.
ARCHIVE = "archive"
BAD_TIME = "bad_time"
NO_MATCH = "no_match"

# Fields that must be non-null to format a log line.
REQUIRED_LINE_FIELDS = ("ip", "time", "method", "path", "status")


def read_records(spark: SparkSession, source: str) -> DataFrame:
    """Read all parsed records. An archive avoids reparsing and allows column pruning."""
    archive = _find_archive(spark, source)
    if archive:
        return archive.read(set(archive.partitions) - {NO_MATCH}).select(*RECORD_FIELDS)
    return parse_records(read_log_lines(spark, source)).select(*RECORD_FIELDS)


def read_timestamped_records(spark: SparkSession, source: str) -> DataFrame:
    """Read the parsed records that have a valid timestamp."""
    if _find_archive(spark, source):
        return read_days(spark, source, date.min, date.max).select(*RECORD_FIELDS)
    return parse_timestamped_records(read_log_lines(spark, source)).select(
        *RECORD_FIELDS
    )


def read_days(
    spark: SparkSession, source: str, start_date: date, end_date: date
) -> DataFrame:
    """Read the records in an inclusive date range, with their source file and line number.

    For an archive, partitions outside the range are pruned.
    """
    start = start_date.isoformat()
    end = end_date.isoformat()
    archive = _find_archive(spark, source)
    if archive:
        date_partitions = set(archive.partitions) - {BAD_TIME, NO_MATCH}
        records = archive.read({day for day in date_partitions if start <= day <= end})
    else:
        records = parse_timestamped_records(read_numbered_lines(spark, source))
        records = records.filter(F.col("time").cast("date").between(start, end))
    return records.select("log_file", "line_no", *RECORD_FIELDS)


def _find_archive(spark: SparkSession, source: str) -> VersionedTable | None:
    try:
        return VersionedTable(spark, f"{source}/{ARCHIVE}")
    except FileNotFoundError:
        return None


def read_log_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read raw log lines as ``log_file`` and ``value`` columns."""
    return repartition_narrow_scan(_scan(spark, source).select("log_file", "value"))


def read_numbered_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read log lines with ``line_id`` and ``line_no``. Plain files require an extra pass."""
    return with_line_numbers(_scan(spark, source))


def read_fingerprinted_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read numbered lines for jobs that track files. Plain file names get a content fingerprint."""
    return with_line_numbers(_scan(spark, source), by_content=True)


def _scan(spark: SparkSession, source: str) -> DataFrame:
    if find_table(spark, source, _TABLE):
        return read_table(spark, source, _TABLE)
    if _find_archive(spark, source):
        raise FileNotFoundError(
            f"{source} holds an archive, but this job needs the raw lines"
        )
    return scan_lines(
        spark.read, require_plain_files(spark, source, _TABLE), "log_file"
    )


def stream_log_lines(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream log lines as files arrive. Apply ``with_line_numbers`` to each micro-batch."""
    if find_table(spark, source, _TABLE):
        return stream_table(spark, source, _TABLE, files_per_batch)
    folder = require_plain_files(spark, source, _TABLE)
    return scan_lines(file_stream_reader(spark, files_per_batch), folder, "log_file")


def with_line_numbers(lines: DataFrame, by_content: bool = False) -> DataFrame:
    """Add line numbers to lines from plain files. Lines from the table already have them."""
    numbered = (
        lines
        if "line_no" in lines.columns
        else number_lines(lines, "log_file", by_content)
    )
    return repartition_narrow_scan(numbered, scan=lines)


def write_log(records: DataFrame, path: str, compression: str | None = None) -> None:
    """Write records as log files without labels. File names sort in row order."""
    lines = records.dropna(subset=REQUIRED_LINE_FIELDS).select(format_log_line())
    lines.write.options(**FAST_GZIP).text(path, compression=compression)
