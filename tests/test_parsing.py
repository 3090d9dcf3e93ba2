import gzip
import random
import re

import pytest
from pyspark.sql import functions as F

from logvigil.functions.times import (
    epoch_micros,
    format_log_time,
    epoch_to_timestamp_ntz,
)
from logvigil.operators.messages import decode_key_value, flatten_events, to_requests
from logvigil.operators.parsing import parse_records, to_wire_events
from logvigil.plans.log_profile import parse_log_records
from logvigil.sources.logs import read_numbered_lines
from logvigil.sources.tables import constant_table
from logvigil.sources.topics import open_topic
from tests.awkward import EDGE_CASE_TIMES
from tests.helpers import (
    NOON,
    log_line,
    message,
    payload,
    collect_sorted_tuples,
    collect_tuples,
    write_table,
)

TAIL_PATTERN = r'" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"'
RECORD_REGEX = re.compile(
    r'(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+' + TAIL_PATTERN, re.ASCII
)
WIRE_EVENT_REGEX = re.compile(
    r'\s*(\S+) - - \[([^\]]+)\] "(\S+) ([^"]+?)' + TAIL_PATTERN, re.ASCII
)


@pytest.fixture(scope="module")
def mangled_lines():
    # Synthetic, deliberately corrupted lines for fuzzing the parsers.
    rng = random.Random(1)
    noise = ["", '" ', ' "', '] "', *'"[] \t\v\n-7é\U0001f6d2']
    lines = []
    for _ in range(20_000):
        line = log_line(
            ip="i", time="t z", request="G /p q H", size=5, referrer="r", agent="a"
        )
        for _ in range(rng.randint(1, 4)):
            position = rng.randrange(len(line) + 1)
            line = (
                line[:position]
                + rng.choice(noise)
                + line[position + rng.randint(0, 1) :]
            )
        lines.append(line)
    return lines


def matched_groups(pattern, lines):
    for line_id, line in enumerate(lines):
        if match := pattern.match(line):
            *head, status, size, referrer, agent = match.groups()
            yield line_id, *head, int(status), (
                None if size == "-" else int(size)
            ), referrer, agent


def test_record_fields_match_regex_groups(spark, mangled_lines):
    lines_df = constant_table(
        spark, enumerate(mangled_lines), "line_id bigint, value string"
    )
    expected = [
        row[:2] + row[3:] for row in matched_groups(RECORD_REGEX, mangled_lines)
    ]
    assert len(expected) > 1_000
    assert collect_sorted_tuples(parse_records(lines_df).drop("time")) == expected


def test_wire_event_fields_match_regex_groups(spark, mangled_lines):
    lines_df = constant_table(
        spark, enumerate(mangled_lines), "line_id bigint, value string"
    )
    assert collect_sorted_tuples(to_wire_events(lines_df)) == list(
        matched_groups(WIRE_EVENT_REGEX, mangled_lines)
    )


def test_parses_directory_of_text_files(spark, tmp_path):
    (tmp_path / "access.log").write_text(f"not a record\n{log_line(size='-')}\n")
    records_df = parse_log_records(spark, str(tmp_path)).drop("line_id")
    assert collect_tuples(records_df) == [
        ("192.0.2.1", NOON, "GET", "/a", 200, None, "-", "agent/1")
    ]


def test_lines_are_numbered_across_splits_directories_and_compression(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "500")
    setting("spark.sql.files.openCostInBytes", "10")
    lines = ["" if n % 50 == 0 else f"line {n}" for n in range(400)]
    (tmp_path / "web").mkdir()
    (tmp_path / "web" / "a.log").write_text("\n".join(lines))
    (tmp_path / "b.log").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "c.log.gz").write_bytes(gzip.compress("\n".join(lines).encode()))

    numbered_lines = read_numbered_lines(spark, str(tmp_path)).toPandas()

    assert list(numbered_lines.sort_values(["log_file", "line_no"]).line_id) == list(
        range(3 * 400)
    )
    for _, file_rows in numbered_lines.groupby("log_file"):
        assert sorted(zip(file_rows.line_no, file_rows.value, strict=True)) == list(
            enumerate(lines)
        )


def test_timestamp_ntz_conversions_ignore_session_time_zone(spark):
    times_df = constant_table(
        spark, [(timestamp,) for timestamp in EDGE_CASE_TIMES], "time timestamp_ntz"
    )
    time_col = F.col("time")
    assert collect_tuples(
        times_df.select(
            epoch_to_timestamp_ntz(epoch_micros(time_col)), format_log_time(time_col)
        )
    ) == [
        (timestamp, f"{timestamp:%d/%b/%Y:%H:%M:%S}") for timestamp in EDGE_CASE_TIMES
    ]


def test_format_log_time_propagates_null(spark):
    times_df = spark.range(2).select(
        epoch_to_timestamp_ntz(F.nullif("id", F.lit(1))).alias("time")
    )
    formatted_df = times_df.select(format_log_time(F.col("time")))
    assert collect_tuples(formatted_df) == [("01/Jan/1970:00:00:00",), (None,)]


def test_parsing_latin1_log_preserves_field_boundaries(spark, tmp_path):
    # Synthetic Latin-1 line.
    line = log_line(request="GET /caf\xe9 HTTP/1.1", referrer="\xf1", user="zo\xeb")
    (tmp_path / "access.log").write_bytes(line.encode("latin-1"))
    records_df = parse_log_records(spark, str(tmp_path))
    assert collect_tuples(
        records_df.select("time", "status", "size", "user_agent")
    ) == [(NOON, 200, 512, "agent/1")]


def test_message_decoding_tolerates_invalid_utf8(spark, tmp_path):
    # Synthetic messages with deliberately invalid UTF-8.
    rows = [
        message(0, b"\xff\xfe", key=b"\xc3"),
        message(1, payload().replace(b"/a", b"/\xff")),
    ]
    messages_df = open_topic(
        spark, write_table(tmp_path, "topic_messages", rows)
    ).read()
    for decode in (decode_key_value, flatten_events):
        assert len(decode(messages_df).toArrow().to_pylist()) == 2


def test_protocol_is_stripped_when_enabled(spark, tmp_path):
    source = write_table(tmp_path, "topic_messages", [message(0, payload())])
    assert (
        to_requests(open_topic(spark, source).read(), strip_protocol=True).first().path
        == "/a"
    )
