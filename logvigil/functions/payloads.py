"""Serialize and parse JSON message payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logvigil.schemas import WIRE_FIELDS

PAYLOAD_SCHEMA = ", ".join(f"{field} string" for field in WIRE_FIELDS)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences."""
    return F.make_valid_utf8(data.cast("string"))


def encode_payload() -> Column:
    """Serialize a row's wire columns as a UTF-8 JSON object, including null fields."""
    return F.to_json(F.struct(*WIRE_FIELDS), {"ignoreNullFields": "false"}).cast(
        "binary"
    )


def parse_message_json(value: Column, digest: Column) -> Column:
    """Parse a message value for validation by ``extract_payload``.

    ``from_json`` stops after the first JSON value and would accept trailing garbage. Wrapping the
    value in an array between two sentinel objects forces the parser to validate every byte. The
    sentinels contain the value's hex ``digest``, so the value cannot close the array and forge them.
    """
    sentinel = F.concat(F.lit('{"seal":"'), digest, F.lit('"}'))
    wrapped = F.concat_ws(",", sentinel, value.cast("string"), sentinel)
    schema = f"values array<struct<{PAYLOAD_SCHEMA}, seal string>>, unreadable string"
    return F.from_json(
        F.concat(F.lit('{"values":['), wrapped, F.lit("]}")),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def extract_payload(parsed: Column, digest: Column) -> Column:
    """Return the eight wire fields as strings, or null unless the value was a single JSON object."""
    leading, payload, trailing = (F.get(parsed["values"], i) for i in range(3))
    has_valid_sentinels = (leading["seal"] == digest) & (trailing["seal"] == digest)
    return F.when(parsed["unreadable"].isNull() & has_valid_sentinels, payload)
