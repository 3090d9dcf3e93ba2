"""Parse raw log lines into typed rows. Malformed lines are dropped or flagged, never fatal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvigil.functions.log_lines import (
    RECORD_PATTERN,
    WHITESPACE,
    WIRE_PATTERN,
    extract_fields,
    drop_last_word,
)
from logvigil.functions.times import parse_local_time
from logvigil.operators.reshape import compute_once
from logvigil.schemas import WIRE_FIELDS


def _with_match(lines: DataFrame, pattern: str) -> DataFrame:
    """Add ``_match``: the left-trimmed line if it matches the pattern, otherwise null."""
    trimmed = F.ltrim("value", F.lit(WHITESPACE))
    return compute_once(lines, _match=F.when(F.col("value").rlike(pattern), trimmed))


def inspect_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_record`` and the parsed fields to every line. Unmatched lines get null fields."""
    fields = {"is_record": F.isnotnull("_match"), **extract_fields(F.col("_match"))}
    fields["time"] = parse_local_time(fields["time"])
    fields["path"] = drop_last_word(fields["path"])
    return _with_match(lines, RECORD_PATTERN).withColumns(fields).drop("_match")


def parse_records(lines: DataFrame) -> DataFrame:
    """Replace ``value`` with the eight training fields, dropping malformed lines."""
    return inspect_lines(lines).filter("is_record").drop("is_record", "value")


def parse_timestamped_records(lines: DataFrame) -> DataFrame:
    """Parse records, keeping only those with a valid timestamp."""
    records = parse_records(lines).withColumnRenamed("time", "_time")
    return (
        compute_once(records, time=F.col("_time")).drop("_time").dropna(subset="time")
    )


def to_wire_events(lines: DataFrame) -> DataFrame:
    """Replace ``value`` with the eight wire fields, dropping lines that cannot be published."""
    fields = dict(
        zip(WIRE_FIELDS, extract_fields(F.col("_match")).values(), strict=True)
    )
    events = _with_match(lines, WIRE_PATTERN).dropna(subset="_match")
    return events.withColumns(fields).drop("_match", "value")
