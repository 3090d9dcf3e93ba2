"""Archive parsed logs and their predictions in date-partitioned tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvigil.functions.lookups import lookup_class_name
from logvigil.functions.numbers import total
from logvigil.models.deployed import load_detectors
from logvigil.models.saved_forest import BINARY, MULTICLASS
from logvigil.operators.features import with_unix_time
from logvigil.operators.joins import lookup_join
from logvigil.operators.parsing import inspect_lines
from logvigil.schemas import RECORD_FIELDS
from logvigil.sources.logs import (
    ARCHIVE,
    BAD_TIME,
    NO_MATCH,
    read_days,
    read_fingerprinted_lines,
)
from logvigil.sources.scratch import resolve_output_folder, store
from logvigil.sources.tables import load_class_names
from logvigil.sources.versioned import VersionedTable


def archive_log_by_day(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Archive log lines by date, quarantine malformed lines, and summarise the whole archive.

    Returns one row per date or rejection reason. Jobs that read records can then use ``output`` as
    their ``source`` to avoid reparsing the log. A plain file is identified by its path and first
    line, so log rotation can safely reuse its name.
    """
    archive = archive_lines(
        read_fingerprinted_lines(spark, source), resolve_output_folder(spark, output)
    )
    client_stats = archive.groupBy("bucket", "log_file", "ip").agg(
        F.count("*").alias("lines"),
        F.min("time").alias("first"),
        F.max("time").alias("last"),
    )
    return client_stats.groupBy("bucket").agg(
        F.sum("lines").alias("line_count"),
        F.count_distinct("log_file").alias("file_count"),
        F.count_distinct("ip").alias("client_count"),
        F.min("first").alias("first_time"),
        F.max("last").alias("last_time"),
    )


def archive_lines(lines: DataFrame, output: str) -> DataFrame:
    """Append new lines to the archive in ``output`` and return the full archive.

    The partition column ``bucket`` holds the date or the rejection reason ('bad_time' or
    'no_match'). Only rejected lines retain their raw ``text``. Lines are deduplicated against the
    archive by file and line number, so a file can be re-ingested after it has grown.
    """
    incoming = _assign_buckets(lines)
    archive = VersionedTable(
        lines.sparkSession,
        f"{output}/{ARCHIVE}",
        incoming.schema,
        F.col("bucket"),
        rebalance=False,
    )
    if archive.partitions:
        incoming = store(incoming)
        dedup_keys = ["log_file", "line_no"]
        archived = archive.read(archive.partitions_of(incoming)).select(dedup_keys)
        existing = lookup_join(
            archived, incoming.select("log_file").distinct(), ["log_file"], "semi"
        )
        incoming = lookup_join(incoming, existing, dedup_keys, "anti")
    archive.append(incoming, archive.version + 1)
    return archive.read()


def _assign_buckets(lines: DataFrame) -> DataFrame:
    day = F.col("time").cast("date").cast("string")
    rejection_reason = F.when(F.col("is_record"), BAD_TIME).otherwise(NO_MATCH)
    return inspect_lines(lines).select(
        F.coalesce(day, rejection_reason).alias("bucket"),
        "log_file",
        "line_no",
        *RECORD_FIELDS,
        F.when(F.isnull("time"), F.col("value")).alias("text"),
    )


def backfill_log_scores(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    detectors: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Score a stored log with both deployed detectors and write the predictions by date.

    If ``first_day`` or ``last_day`` is given, every partition in that range is replaced, and dates
    with no log records are cleared. Otherwise, only dates present in the log are overwritten. Other
    partitions are unchanged. Returns a summary of all stored dates.
    """
    detectors = detectors or source
    models = load_detectors(spark, detectors, BINARY, MULTICLASS)
    class_names = load_class_names(spark, detectors)
    requests = (
        with_unix_time(read_days(spark, source, first_day, last_day))
        .withColumn("log_date", F.col("time").cast("date"))
        .fillna({"size": 0})
    )
    predictions = models.verdicts(
        requests, binary=BINARY, multiclass=MULTICLASS
    ).select(
        "log_date",
        "log_file",
        "line_no",
        "ip",
        "time",
        F.col("binary.prediction").alias("binary_prediction"),
        F.col("multiclass.prediction").alias("class_prediction"),
    )
    path = f"{resolve_output_folder(spark, output)}/verdicts"
    table = VersionedTable(
        spark, path, predictions.schema, F.col("log_date"), rebalance=False
    )
    if (first_day, last_day) == (date.min, date.max):
        table.overwrite(predictions, table.version + 1)
    else:
        days = [
            day
            for day in table.partitions
            if first_day <= date.fromisoformat(day) <= last_day
        ]
        table.replace(predictions, table.version + 1, days)

    summary = (
        table.read()
        .groupBy("log_date", F.col("class_prediction").alias("prediction"))
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("ip").alias("client_count"),
            total("binary_prediction").alias("binary_alerts"),
        )
    )
    category = lookup_class_name(F.col("prediction"), class_names).alias("category")
    return summary.select("log_date", "prediction", category, *summary.columns[2:])
