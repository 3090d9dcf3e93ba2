"""Tests for streaming console and table sinks, trigger intervals and write amplification."""

import json

import pytest
from pyspark.sql import functions as F

from logvigil.catalog import discover_jobs
from logvigil.plans.log_profile import merge_log_profile
from logvigil.sources.versioned import read_versioned_table
from logvigil.streaming.alerts import (
    start_binary_alerts,
    start_multiclass_alerts,
    start_scoring_service,
)
from logvigil.streaming.feeds import (
    message_quality_audit,
    start_event_feed,
    stream_event_feed,
)
from logvigil.streaming.runs import StreamRun, running_streams
from logvigil.streaming.traffic import (
    start_closed_minute_counts,
    stream_closed_minute_counts,
)
from tests.helpers import (
    at,
    remove_last_commit,
    log_line,
    message,
    payload,
    collect_sorted_tuples,
    stamp,
    stored_rows,
    collect_tuples,
    write_table,
)

JOBS = discover_jobs()


def write_messages(folder, payloads, first_id=0):
    rows = [
        message(message_id, value)
        for message_id, value in enumerate(payloads, first_id)
    ]
    return write_table(folder / "in", "topic_messages", rows)


def test_json_parsing_rejects_bracket_injection(spark, tmp_path):
    # Synthetic, deliberately malformed messages.
    valid_payload = payload()
    suffixes = [
        b'],"x":[1',
        b'],"complete":true}garbage',
        b"]}",
        b',{"seal":"x"}]}',
        b"," + valid_payload,
    ]
    payloads = [
        valid_payload + suffix
        for suffix in [*suffixes, b'],"values":[{},' + valid_payload]
    ]
    source = write_messages(
        tmp_path, [*payloads, b'{"ip_address":"\\x,"referrer":"a"}', payload(seal="x")]
    )
    events = stream_event_feed(spark, source).orderBy("message_id").collect()
    assert [event[-8:] == (None,) * 8 for event in events] == [True] * 7 + [False]
    outcomes_df = message_quality_audit(spark, source).select("outcome", "messages")
    assert collect_sorted_tuples(outcomes_df) == [("clean", 1), ("not_object", 7)]


@pytest.mark.parametrize(
    "name, titles",
    [
        ("stream_binary_alerts", ["binary_alerts"]),
        ("stream_events_and_alerts", ["binary_alerts", "events"]),
    ],
)
def test_console_sink_prints_all_rows_untruncated(
    spark, awkward_data, tmp_path, capsys, name, titles
):
    user_agent = "a" * 500
    for first_id in (0, 30):
        source = write_messages(
            tmp_path, [payload(status_code=500, user_agent=user_agent)] * 30, first_id
        )
    JOBS[name](spark, source, detectors=awkward_data, console=True)
    lines = [line.split(" ", 1) for line in capsys.readouterr().out.splitlines()]
    rows = [(title, json.loads(text)) for title, text in lines]
    printed_rows = [
        (title, row["message_id"], row["user_agent"]) for title, row in rows
    ]
    assert sorted(printed_rows) == [
        (title, n, user_agent) for title in titles for n in range(60)
    ]


@pytest.mark.parametrize(
    "name, option",
    [("stream_minute_traffic", "console"), ("stream_event_feed", "strip_protocol")],
)
def test_unsupported_option_is_rejected(spark, awkward_data, name, option):
    with pytest.raises(ValueError, match=f"{option} does not apply"):
        JOBS[name](spark, awkward_data, **{option: True})
    assert running_streams(spark) == {}


@pytest.mark.parametrize(
    "start, interval, seconds",
    [
        (start_event_feed, None, 5),
        (start_multiclass_alerts, None, 30),
        (start_binary_alerts, None, 0),
        (start_event_feed, "2 minutes", 120),
    ],
)
def test_live_jobs_use_expected_trigger_interval(
    spark, awkward_data, start, interval, seconds
):
    job = start(StreamRun(spark, awkward_data, live=True, interval=interval))
    trigger = job.queries[0]._jsq.streamingQuery().trigger()
    job.stop()
    assert trigger.intervalMs() == 1_000 * seconds


def test_alerts_are_emitted_only_after_events_are_written(
    spark, awkward_data, tmp_path, output
):
    source = write_messages(tmp_path, [payload(status_code=500)] * 3)
    options = {"output": output, "detectors": awkward_data, "interval": "0 seconds"}
    service = start_scoring_service(StreamRun(spark, source, live=True, **options))
    with service.stopped_on_error():
        events_query, alerts_query = service.queries
        service.catch_up()
        assert "from_json" not in alerts_query._jsq.explainInternal(False)
        events_query.stop()
        write_messages(tmp_path, [payload(status_code=500)] * 2, first_id=3)
        alerts_query.processAllAvailable()
        assert collect_tuples(service.result().select("events", "alerts")) == [(3, 3)]
    service.stop()
    resumed_df = start_scoring_service(StreamRun(spark, source, **options)).finish()
    assert collect_tuples(resumed_df.select("events", "alerts")) == [(5, 5)]


def test_final_run_flushes_open_windows_exactly_once(spark, tmp_path, output):
    timestamps = [
        "31/Dec/1969:23:58:30 +0000",
        "01/Jan/0001:00:00:00 +0000",
        stamp(at(0), "+0000"),
    ]
    for message_id, timestamp in enumerate([timestamps[2], *timestamps]):
        source = write_messages(tmp_path, [payload(date_time=timestamp)], message_id)
    for _ in range(2):
        stream_closed_minute_counts(
            spark, source, output=output, final=True, files_per_batch=1
        )
        closed_minutes_df = spark.read.parquet(f"{output}/closed_minutes")
        assert collect_sorted_tuples(
            closed_minutes_df.select(F.unix_seconds("minute_start"), "requests")
        ) == [
            (-62_135_596_800, 1),
            (-120, 1),
            (1_709_640_000, 2),
        ]
        remove_last_commit(output)


def test_live_minute_windows_close_as_event_time_advances(spark, tmp_path):
    source = write_messages(tmp_path, [payload(date_time=stamp(at(0)))])
    job = start_closed_minute_counts(StreamRun(spark, source, live=True))
    with job.stopped_on_error():
        assert job.catch_up().isEmpty()
        write_messages(tmp_path, [payload(date_time=stamp(at(70)))], first_id=1)
        assert collect_tuples(job.catch_up().select("requests")) == [(1,)]
    job.stop()


@pytest.mark.parametrize(
    "name, table, options",
    [
        ("stream_client_alert_upsert", "watch_list", {}),
        ("stream_alert_episodes", "episodes", {}),
        ("stream_rolling_client_rates", "busy_windows", {"min_requests": 1}),
    ],
)
def test_single_client_update_writes_few_rows(
    spark, awkward_data, tmp_path, output, name, table, options
):
    def ingest_batch(num_clients, first_id):
        payloads = [
            payload(ip_address=f"ip{n}", status_code=500) for n in range(num_clients)
        ]
        source = write_messages(tmp_path, payloads, first_id)
        result_df = JOBS[name](
            spark, source, output=output, detectors=awkward_data, **options
        )
        assert (
            read_versioned_table(spark, f"{output}/{table}").count()
            == result_df.count()
            >= 1_000
        )
        return stored_rows(f"{output}/{table}")

    initial_row_count = ingest_batch(1_000, first_id=0)
    assert 0 < ingest_batch(1, first_id=1_000) - initial_row_count <= 6


def test_incremental_profile_merge_writes_few_rows(spark, tmp_path, output):
    def ingest_batch(batch_name, num_clients):
        lines = [(n, batch_name, n, log_line(ip=f"ip{n}")) for n in range(num_clients)]
        merge_log_profile(
            spark,
            write_table(tmp_path / batch_name, "access_lines", lines),
            output=output,
        )
        return stored_rows(output)

    initial_row_count = ingest_batch("large", 1_000)
    assert ingest_batch("small", 1) - initial_row_count == 7
