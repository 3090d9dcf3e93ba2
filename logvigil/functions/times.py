"""Parse, format and convert log timestamps independently of the session time zone.

Spark's built-in conversions between TIMESTAMP_NTZ, TIMESTAMP and strings use the session time zone,
which shifts or skips hours around daylight-saving transitions. These functions avoid that.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from logvigil.functions.numbers import floor_div

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_LOG_TIME = rf"\d\d/[A-Za-z]{{3}}/{_YEAR}:{_TIME_OF_DAY}"
_OFFSET = r"[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def epoch_micros(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds, interpreting it as UTC."""
    return F.call_function("div", timestamp_ntz - F.expr(_EPOCH), F.expr(_MICROSECOND))


def to_epoch_units(timestamp_ntz: Column, unit_micros: int) -> Column:
    """Convert a TIMESTAMP_NTZ to whole units (e.g. seconds) since the epoch, rounding down."""
    return floor_div(epoch_micros(timestamp_ntz), unit_micros)


def epoch_to_timestamp_ntz(epoch_units: Column, unit_micros: int = 1) -> Column:
    """Convert a number of units since the epoch to a TIMESTAMP_NTZ."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * (
        epoch_units.cast("long") * unit_micros
    )


def epoch_to_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(floor_div(epoch_seconds, DAY // SECOND).cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_to_date(F.unix_seconds(timestamp))


def _parse_log_time_prefix(text: Column) -> Column:
    # Avoid ``lower``: its first call on an executor takes seconds to load the Unicode case tables.
    month_name = F.translate(text.substr(4, 3), ascii_uppercase, ascii_lowercase)
    month = F.find_in_set(month_name, F.lit(_MONTHS)).cast("string")
    date_str = F.concat_ws("-", text.substr(8, 4), month, text.substr(1, 2))
    return F.concat_ws(" ", date_str, text.substr(13, 8)).try_cast("timestamp_ntz")


def parse_local_time(text: Column) -> Column:
    """Parse ``dd/MMM/yyyy:HH:mm:ss`` as a TIMESTAMP_NTZ, ignoring anything after a space."""
    return F.when(text.rlike(rf"\A{_LOG_TIME}(?: |\z)"), _parse_log_time_prefix(text))


def parse_offset_seconds(text: Column) -> Column:
    """Extract the UTC offset in seconds from a valid ``dd/MMM/yyyy:HH:mm:ss +hhmm`` string."""
    seconds = (
        text.substr(23, 2).try_cast("int") * 3600
        + text.substr(25, 2).try_cast("int") * 60
    )
    return F.when(text.substr(22, 1) == "-", -1).otherwise(1) * seconds


def parse_event_time(text: Column) -> Column:
    """Parse ``dd/MMM/yyyy:HH:mm:ss +hhmm`` as a TIMESTAMP, applying its UTC offset."""
    micros = (
        epoch_micros(_parse_log_time_prefix(text))
        - parse_offset_seconds(text).cast("long") * SECOND
    )
    return F.when(text.rlike(rf"\A{_LOG_TIME} {_OFFSET}\z"), F.timestamp_micros(micros))


def parse_csv_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six optional fractional-second digits."""
    pattern = rf"\A{_YEAR}-\d\d-\d\d {_TIME_OF_DAY}(?:\.\d{{1,6}})?\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def format_log_time(timestamp_ntz: Column) -> Column:
    """Format a TIMESTAMP_NTZ as ``dd/MMM/yyyy:HH:mm:ss``, truncating fractional seconds."""
    formatted = F.to_csv(
        F.struct(timestamp_ntz), {"timestampNTZFormat": "dd/MMM/yyyy:HH:mm:ss"}
    )
    return F.when(timestamp_ntz.isNotNull(), formatted)
