"""Strict CSV splitting, so validation can detect stray quotes that Spark's parser would repair."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_UNQUOTED_FIELD_PATTERN = r'[^",]*+'


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping before the first malformed field."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")),
        F.lit(rf"\G({_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN}),"),
        1,
    )


def has_valid_quoting(line: Column, fields: Column) -> Column:
    """Check whether ``split_raw_fields`` consumed the entire line."""
    return F.array_join(fields, ",") == line


def unquote(field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
