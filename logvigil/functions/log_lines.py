"""Match, parse and format lines in the combined access-log format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logvigil.functions.times import format_log_time

# RECORD_PATTERN (training) accepts any user and requires a protocol after the path. WIRE_PATTERN
# (publishing) accepts only anonymous requests, with an optional protocol and leading whitespace.
RECORD_PATTERN = (
    r'\A\S+ \S+ \S+ \[[^\]]+\] "\S+ [^"]+ \S+" \d{3} (?:\d+|-) "[^"]*" "[^"]*"'
)
WIRE_PATTERN = r'\A\s*\S+ - - \[[^\]]+\] "\S+ [^"]+" \d{3} (?:\d+|-) "[^"]*" "[^"]*"'
WHITESPACE = " \t\n\v\f\r"

# Formatting defaults for the parts of a log line that records do not store.
LOG_OFFSET = "+0330"
LOG_OFFSET_SECONDS = 12_600
LOG_PROTOCOL = "HTTP/1.1"


def extract_fields(line: Column) -> dict[str, Column]:
    """Extract the eight fields from a left-trimmed line that matches either pattern.

    ``time`` remains a string, and ``path`` is the full request target. Splitting on delimiters is
    much cheaper than running a regex per field, and unused fields are never evaluated.
    """
    from_time = _substring_after(line, " ", occurrence=3, followed_by="[")
    from_method = _substring_after(from_time, "]", followed_by=' "')
    from_target = _substring_after(from_method, " ")
    from_status = _substring_after(from_target, '" ')
    return {
        "ip": F.substring_index(line, " ", 1),
        "time": F.substring_index(from_time, "]", 1),
        "method": F.substring_index(from_method, " ", 1),
        "path": F.substring_index(from_target, '"', 1),
        "status": F.substring_index(from_status, " ", 1).try_cast("int"),
        "size": _split_part(from_status, " ", 2).try_cast("bigint"),
        "referrer": _split_part(from_status, '"', 2),
        "user_agent": _split_part(from_status, '"', 4),
    }


def drop_last_word(text: Column) -> Column:
    """Return the substring before the last space."""
    length = F.octet_length(text) - F.octet_length(F.substring_index(text, " ", -1)) - 1
    return _byte_substring(text, F.lit(1), length)


def _split_part(text: Column, delimiter: str, part_number: int) -> Column:
    return F.substring_index(
        F.substring_index(text, delimiter, part_number), delimiter, -1
    )


def _substring_after(
    text: Column, delimiter: str, occurrence: int = 1, followed_by: str = ""
) -> Column:
    prefix_length = F.octet_length(F.substring_index(text, delimiter, occurrence))
    return _byte_substring(text, prefix_length + (len(delimiter + followed_by) + 1))


def _byte_substring(
    text: Column, start: Column, length: Column | None = None
) -> Column:
    """Slice by byte offset, since character offsets are unreliable for invalid UTF-8."""
    return F.substr(text.cast("binary"), start, length).cast("string")


def bare_path(target: Column) -> Column:
    """Strip the trailing protocol from a request target to match the training format."""
    return F.regexp_replace(target, r" HTTP/\S*\z", "")


def is_url(text: Column) -> Column:
    """Check whether a string starts with ``http://`` or ``https://``, ignoring case."""
    return text.rlike(r"(?i)\Ahttps?://")


def format_log_line(utc_offset: str = LOG_OFFSET) -> Column:
    """Format a row's record columns as an access-log line."""
    size = F.coalesce(F.col("size").cast("string"), F.lit("-"))
    return F.concat_ws(
        " ",
        "ip",
        F.lit("- -"),
        F.concat(F.lit("["), format_log_time(F.col("time")), F.lit(f" {utc_offset}]")),
        _quote(F.concat_ws(" ", "method", "path", F.lit(LOG_PROTOCOL))),
        F.col("status").cast("string"),
        size,
        _quote(F.col("referrer")),
        _quote(F.col("user_agent")),
    )


def _quote(text: Column) -> Column:
    return F.concat_ws("", F.lit('"'), text, F.lit('"'))
