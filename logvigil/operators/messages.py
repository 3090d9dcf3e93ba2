"""Convert between wire events, broker messages and scoring rows, in batch or streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvigil.functions.log_lines import bare_path
from logvigil.functions.numbers import parse_integer
from logvigil.functions.payloads import (
    encode_payload,
    extract_payload,
    parse_message_json,
    decode_utf8,
)
from logvigil.functions.times import parse_offset_seconds, parse_event_time
from logvigil.operators.reshape import compute_once
from logvigil.schemas import WIRE_FIELDS

ALLOWED_DELAY_SECONDS = 10


def encode_messages(events: DataFrame, key_col: str = "line_no") -> DataFrame:
    """Replace the wire fields with a binary ``key`` (decimal digits) and ``value`` (JSON)."""
    encoded_cols = {
        "key": F.col(key_col).cast("string").cast("binary"),
        "value": encode_payload(),
    }
    return events.withColumns(encoded_cols).drop(*WIRE_FIELDS)


def decode_key_value(messages: DataFrame) -> DataFrame:
    """Decode each message's key and value as UTF-8 without parsing the payload."""
    return messages.select(
        "message_id",
        "topic",
        "partition_no",
        decode_utf8(F.col("key")).alias("key_text"),
        decode_utf8(F.col("value")).alias("value_text"),
        F.col("timestamp").alias("broker_time"),
    )


def decode_json(messages: DataFrame) -> DataFrame:
    """Add ``is_object`` and the wire fields as strings, which are null for malformed payloads."""
    digest = F.col("_digest")
    payload = extract_payload(F.col("_parsed"), digest)
    fields = {
        "is_object": payload.isNotNull(),
        **{name: payload[name] for name in WIRE_FIELDS},
    }
    hashed_df = messages.withColumn("_digest", F.md5("value"))
    parsed_df = compute_once(
        hashed_df, _parsed=parse_message_json(F.col("value"), digest)
    )
    return parsed_df.withColumns(fields).drop("_digest", "_parsed")


def flatten_events(messages: DataFrame) -> DataFrame:
    """Flatten each message into one event row, including malformed messages."""
    return (
        decode_json(messages)
        .withColumn("response_size", parse_integer(F.col("response_size")))
        .select(
            "message_id",
            "partition_no",
            decode_utf8(F.col("key")).alias("event_key"),
            F.col("topic").alias("event_topic"),
            F.col("timestamp").alias("event_timestamp"),
            *WIRE_FIELDS,
        )
    )


def to_requests(messages: DataFrame, strip_protocol: bool = False) -> DataFrame:
    """Add the detector input fields, dropping messages without a valid event time.

    A missing or invalid status or size defaults to 0. The path is unchanged unless
    ``strip_protocol`` is set, which normalises it to the training format. ``utc_offset`` is the
    sender's UTC offset in seconds.
    """
    return _cast_request_fields(decode_json(messages), messages.columns, strip_protocol)


def requests_of_events(events: DataFrame, strip_protocol: bool = False) -> DataFrame:
    """Convert the already decoded output of ``flatten_events`` to requests; see ``to_requests``."""
    wire_df = events.withColumn("response_size", F.col("response_size").cast("string"))
    return _cast_request_fields(
        wire_df, events.drop(*WIRE_FIELDS).columns, strip_protocol
    )


def _cast_request_fields(
    df: DataFrame, passthrough_cols: list[str], strip_protocol: bool
) -> DataFrame:
    timestamped_df = compute_once(df, event_time=parse_event_time(F.col("date_time")))
    path = F.col("request_arg")
    return timestamped_df.dropna(subset="event_time").select(
        *passthrough_cols,
        F.col("ip_address").alias("ip"),
        F.col("request_type").alias("method"),
        (bare_path(path) if strip_protocol else path).alias("path"),
        F.coalesce(parse_integer(F.col("status_code")), F.lit(0)).alias("status"),
        F.coalesce(parse_integer(F.col("response_size")), F.lit(0)).alias("size"),
        "referrer",
        "user_agent",
        "event_time",
        F.unix_seconds("event_time").alias("unix_time"),
        parse_offset_seconds(F.col("date_time")).alias("utc_offset"),
    )


def with_event_watermark(requests: DataFrame) -> DataFrame:
    """Set a watermark on ``event_time``. Only a downstream stateful operator drops late rows."""
    return requests.withWatermark("event_time", f"{ALLOWED_DELAY_SECONDS} seconds")
