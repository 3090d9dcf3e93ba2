"""Parsing and profiling raw logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logvigil.functions.log_lines import WIRE_PATTERN
from logvigil.functions.lookups import lookup_value
from logvigil.operators.joins import lookup_join
from logvigil.operators.ordering import add_row_numbers
from logvigil.operators.parsing import inspect_lines, parse_records, to_wire_events
from logvigil.operators.reshape import unpivot_fields, with_share
from logvigil.schemas import PROFILE_FIELDS, RECORD_FIELDS, WIRE_FIELDS
from logvigil.sources.logs import (
    read_fingerprinted_lines,
    read_log_lines,
    read_numbered_lines,
    read_records,
)
from logvigil.sources.scratch import resolve_output_folder
from logvigil.sources.versioned import MergeableAggregation, VersionedTable

_PROFILE_SCHEMA = "field string, term string, requests bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"
_TERM_AGGREGATION = MergeableAggregation(
    ["field", "term"],
    {
        "requests": "sum(requests)",
        "first_seen": "min(first_seen)",
        "last_seen": "max(last_seen)",
    },
)


def parse_log_records(spark: SparkSession, source: str) -> DataFrame:
    """Parse log lines into the eight typed fields used for training, dropping unparseable lines.

    The timestamp is the local time as logged, without its UTC offset. An invalid time or size
    becomes null and the row is kept. Strings are neither decoded nor trimmed.
    """
    return parse_records(read_numbered_lines(spark, source)).select(
        "line_id", *RECORD_FIELDS
    )


def parse_wire_events(spark: SparkSession, source: str) -> DataFrame:
    """Parse log lines into the eight fields used for publishing, dropping unparseable lines."""
    return to_wire_events(read_numbered_lines(spark, source)).select(
        "line_id", *WIRE_FIELDS
    )


def parser_acceptance_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count, per log file, the lines dropped by the training and publishing parsers.

    Both drop lines silently, but not the same ones: publishing drops authenticated requests, and
    training drops indented lines and requests without a protocol.
    """
    lines = inspect_lines(read_log_lines(spark, source))
    is_record = F.col("is_record")
    is_wire_event = F.col("is_wire_event")
    return (
        lines.withColumn("is_wire_event", F.col("value").rlike(WIRE_PATTERN))
        .groupBy("log_file")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_record & is_wire_event).alias("both_accept"),
            F.count_if(is_record & ~is_wire_event).alias("record_only"),
            F.count_if(~is_record & is_wire_event).alias("wire_only"),
            F.count_if(~is_record & ~is_wire_event).alias("neither_accepts"),
            F.count_if(is_record & F.isnull("time")).alias("bad_time"),
            F.count_if(is_record & F.isnull("size")).alias("no_size"),
        )
    )


def log_value_pools(spark: SparkSession, source: str) -> DataFrame:
    """Index the distinct values of six log fields, as sampling pools for training rows."""
    terms = unpivot_fields(read_records(spark, source), PROFILE_FIELDS).distinct()
    pools = add_row_numbers(terms, ["term"], "pool_index", within=["field"])
    pool_size = lookup_value(
        F.col("field"), dict(pools.groupBy("field").count().collect()), "bigint"
    )
    return pools.select("field", "term", "pool_index", pool_size.alias("pool_size"))


def log_method_shares(spark: SparkSession, source: str) -> DataFrame:
    """Measure the relative frequency of each request method."""
    records = read_records(spark, source)
    return with_share(
        records.groupBy("method").agg(F.count("*").alias("requests")), "requests"
    )


def log_bounds(spark: SparkSession, source: str) -> DataFrame:
    """Return the record count, the range of response sizes and the latest timestamp."""
    return read_records(spark, source).agg(
        F.count("*").alias("records"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
        F.max("time").alias("last_time"),
    )


def merge_log_profile(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally merge a batch of log files into the stored value profile, and return it.

    The profile holds each field value's request count and when it was first and last seen. Earlier
    batches are neither read nor rewritten, and duplicate files are counted once. A plain file is
    identified by its path and first line, so log rotation may reuse its name.
    """
    return merge_into_profile(
        read_fingerprinted_lines(spark, source), resolve_output_folder(spark, output)
    )


def merge_into_profile(lines: DataFrame, output: str) -> DataFrame:
    """Merge the lines of whole log files into the profile in ``output``, skipping processed files.

    File names are profiled like any other field, so the list of merged files is committed
    atomically with the counts and a failure cannot leave them inconsistent.
    """
    partition_expr = F.when(F.col("field") == "log_file", "files").otherwise("values")
    path = f"{output}/profile"
    schema = StructType.fromDDL(_PROFILE_SCHEMA)
    table = VersionedTable(
        lines.sparkSession,
        path,
        schema,
        partition_expr,
        rebalance=False,
        fold=_TERM_AGGREGATION,
    )
    if table.partitions:
        merged_files = table.read(["files"]).select(F.col("term").alias("log_file"))
        lines = lookup_join(lines, merged_files, ["log_file"], "anti")
    table.append(_extract_term_occurrences(lines), table.version + 1)
    return table.read(["values"])


def _extract_term_occurrences(lines: DataFrame) -> DataFrame:
    return unpivot_fields(
        parse_records(lines), [*PROFILE_FIELDS, "log_file"], ["time"]
    ).select(
        "field",
        "term",
        F.lit(1).alias("requests"),
        F.col("time").alias("first_seen"),
        F.col("time").alias("last_seen"),
    )
