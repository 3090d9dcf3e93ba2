"""Tests for streaming jobs across multiple micro-batches, shutdown and crash recovery."""

import json
import os
import random
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logvigil.catalog import discover_jobs
from logvigil.sources import files
from logvigil.sources.tables import constant_table
from logvigil.sources.topics import (
    Subscription,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from logvigil.sources.versioned import read_versioned_table
from logvigil.streaming.alerts import (
    start_multiclass_alerts,
    start_scoring_service,
    stream_binary_alerts,
)
from logvigil.streaming.clients import stream_alert_episodes
from logvigil.streaming.feeds import (
    message_quality_audit,
    start_topic_snapshot,
    stream_event_feed,
    stream_topic_snapshot,
)
from logvigil.streaming.runs import RunningJob, StreamRun, running_streams, stop_stream
from logvigil.streaming.traffic import approx_heavy_clients, stream_closed_minute_counts
from tests.helpers import (
    assert_matches_definition,
    at,
    remove_last_commit,
    message,
    payload,
    collect_sorted_tuples,
    stamp,
    collect_tuples,
    write_table,
)

JOBS = discover_jobs()
MESSAGE_JOBS = [
    "message_quality_audit",
    "stream_alert_context",
    "stream_alert_episodes",
    "stream_binary_alerts",
    "stream_client_alert_upsert",
    "stream_drop_replays",
    "stream_events_and_alerts",
    "stream_minute_traffic",
    "stream_multiclass_alerts",
    "stream_normalised_requests",
    "stream_rolling_client_rates",
    "stream_topic_snapshot",
]


@pytest.mark.parametrize(
    "name, second_table",
    [
        ("message_quality_audit", "outcome_counts"),
        ("stream_alert_context", "request_history"),
        ("stream_rolling_client_rates", "client_slices"),
    ],
)
def test_recovers_from_crash_between_table_commits(
    spark, awkward_data, output, monkeypatch, name, second_table
):
    original_write_text = files.write_text

    def fail_on_second_batch(session, path, text):
        if f"/{second_table}/" in path and int(Path(path).stem) == 1:
            raise OSError("storage is unreachable")
        original_write_text(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "write_text", fail_on_second_batch)
        JOBS[name](spark, awkward_data, output=output, files_per_batch=1)
    assert_matches_definition(
        JOBS[name](spark, awkward_data, output=output), name, awkward_data
    )


def test_late_alert_merges_episodes_across_midnight(
    spark, awkward_data, tmp_path, output
):
    def ingest_batch(*seconds):
        payloads = [
            payload(date_time=stamp(at(s), "+0000"), status_code=500) for s in seconds
        ]
        source = write_table(
            tmp_path / "in", "topic_messages", map(message, seconds, payloads)
        )
        episodes_df = stream_alert_episodes(
            spark, source, output=output, detectors=awkward_data
        )
        return sorted(row.alerts for row in episodes_df.collect())

    midnight = 12 * 3_600
    assert ingest_batch(midnight - 500, midnight + 700, midnight + 1_301) == [1, 1, 1]
    assert ingest_batch(midnight + 100) == [1, 3]


def test_snapshot_view_has_only_new_messages_when_starting_from_latest(
    spark, tmp_path, output
):
    def publish_message(message_id, partition):
        rows = [message(message_id, payload(), partition=partition)]
        return write_table(tmp_path / "in", "topic_messages", rows)

    def read_message_ids():
        return [
            row.message_id
            for row in spark.sql("FROM recent ORDER BY message_id").collect()
        ]

    source = publish_message(5, partition=0)
    options = {"output": output, "starting": "latest"}
    job = start_topic_snapshot(
        StreamRun(spark, source, live=True, **options), view="recent"
    )
    with job.stopped_on_error():
        assert read_message_ids() == []
        publish_message(1, partition=1)
        job.catch_up()
        assert read_message_ids() == [1]
    job.stop()
    publish_message(6, partition=0)
    stream_topic_snapshot(spark, source, view="recent", **options)
    assert read_message_ids() == [1, 6]


def test_service_queries_can_be_listed_and_stopped_by_name(spark, awkward_data, output):
    service = start_scoring_service(
        StreamRun(spark, awkward_data, output=output, live=True)
    )
    with service.stopped_on_error():
        events_query, alerts_query = service.queries
        assert running_streams(spark) == {
            events_query.id: events_query.name,
            alerts_query.id: alerts_query.name,
        }
        stop_stream(spark, events_query.name)
        assert running_streams(spark) == {alerts_query.id: alerts_query.name}
        with pytest.raises(LookupError):
            stop_stream(spark, events_query.name)
    service.stop()
    resumed_df = start_scoring_service(
        StreamRun(spark, awkward_data, output=output)
    ).finish()
    assert_matches_definition(resumed_df, "stream_events_and_alerts", awkward_data)


def test_run_supports_strip_protocol_and_custom_trigger_interval(spark, awkward_data):
    run = StreamRun(
        spark, awkward_data, live=True, interval="0 seconds", strip_protocol=True
    )
    job = start_multiclass_alerts(run)
    with job.stopped_on_error():
        paths = {row.path for row in job.catch_up().collect()}
    job.stop()
    assert "/a" in paths and "/a HTTP/1.1" not in paths


def test_query_failure_stops_all_queries_in_job(spark, awkward_data, output):
    run = StreamRun(spark, awkward_data, output=output, live=True)
    healthy_query = run.each_batch(
        "healthy", run.messages(), lambda batch_df, batch_id: None
    )
    failing_query = run.each_batch(
        "broken", run.messages(), lambda batch_df, batch_id: 1 / 0
    )
    with pytest.raises(StreamingQueryException):
        RunningJob([healthy_query, failing_query], run.messages).finish()
    assert running_streams(spark) == {}


def test_no_queries_start_when_detector_is_missing(spark, awkward_data, tmp_path):
    with pytest.raises(FileNotFoundError, match="saved_vocabulary"):
        start_scoring_service(
            StreamRun(spark, awkward_data, detectors=str(tmp_path), live=True)
        )
    assert running_streams(spark) == {}


@pytest.mark.parametrize("job", [stream_binary_alerts, stream_event_feed])
def test_console_sink_replaces_table_sink(spark, awkward_data, output, job):
    assert job(spark, awkward_data, output=output, console=True).count() == 0
    assert [folder.name for folder in Path(output).iterdir()] == ["checkpoints"]


def test_rejected_messages_preserve_raw_bytes(spark, tmp_path, output):
    # Synthetic, deliberately corrupted messages.
    payloads = [payload(), b"\xff{", payload(date_time="soon")]
    source = write_table(
        tmp_path / "in", "topic_messages", map(message, range(3), payloads)
    )
    message_quality_audit(spark, source, output=output)
    rejected_df = read_versioned_table(spark, f"{output}/rejected_messages")
    assert collect_sorted_tuples(
        rejected_df.select("message_id", "key", "value", "outcome")
    ) == [
        (1, b"0", payloads[1], "not_object"),
        (2, b"0", payloads[2], "bad_time"),
    ]


def test_minute_windows_are_emitted_once_and_evicted_from_state(
    spark, tmp_path, output
):
    noon_epoch_seconds = at().replace(tzinfo=timezone.utc).timestamp()

    def collect_minute_counts(counts_df):
        minute_offset = (F.unix_seconds("minute_start") - noon_epoch_seconds) / 60
        return collect_sorted_tuples(counts_df.select(minute_offset, "requests"))

    def ingest_batch(*seconds):
        payloads = [payload(date_time=stamp(at(s), "+0000")) for s in seconds]
        source = write_table(
            tmp_path / "in", "topic_messages", map(message, seconds, payloads)
        )
        result_df = stream_closed_minute_counts(spark, source, output=output)
        return collect_minute_counts(
            spark.read.parquet(f"{output}/closed_minutes")
        ), collect_minute_counts(result_df)

    assert ingest_batch(5, 69) == ([], [(0, 1), (1, 1)])
    assert ingest_batch(59, 70) == ([(0, 2)], [(0, 2), (1, 2)])
    assert ingest_batch(30, 300) == ([(0, 2), (1, 2)], [(0, 2), (1, 2), (5, 1)])


def test_heavy_hitters_are_detected_with_bounded_state(spark, tmp_path, output):
    rng, true_counts = random.Random(6), Counter()
    for batch_id in range(4):
        ips = [f"once-{batch_id}-{n}" for n in range(1_000)] + [f"burst-{batch_id}"] * (
            250 * batch_id
        )
        ips += [f"regular-{int(rng.paretovariate(0.6))}" for _ in range(1_000)]
        true_counts.update(ips)
        indexed_ips = enumerate([*ips, None], start=10_000 * batch_id)
        rows = [
            message(message_id, payload(ip_address=ip))
            for message_id, ip in indexed_ips
        ]
        source = write_table(tmp_path / "in", "topic_messages", rows)
        heavy_hitters = approx_heavy_clients(
            spark, source, output=output, min_share=0.05
        ).collect()
        remove_last_commit(output)

    total = true_counts.total()
    assert {ip for ip, n in true_counts.items() if n >= 0.05 * total} <= {
        row.ip for row in heavy_hitters
    }
    for row in heavy_hitters:
        assert row.total_requests == total and true_counts[row.ip] >= 0.045 * total
        assert 0 <= true_counts[row.ip] - row.request_estimate <= 0.005 * total
    assert read_versioned_table(spark, f"{output}/client_summary").count() == 200


def test_kafka_uri_is_parsed_into_connector_options(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/web")
    assert topic.reader_options(Subscription("latest", messages_per_batch=500)) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "web",
        "includeHeaders": "true",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
        "maxRecordsPerPartition": "1000000",
    }
    with pytest.raises(ValueError, match="servers/topic"):
        open_topic(spark, "kafka://one:9092")


def test_kafka_reader_is_rate_limited_unless_whole_backlog_is_set(spark):
    topic = open_topic(spark, "kafka://one:9092/web")
    assert "maxOffsetsPerTrigger" in topic.reader_options(Subscription())
    assert "maxOffsetsPerTrigger" not in topic.reader_options(
        Subscription(whole_backlog=True)
    )


def test_session_config_propagates_to_kafka_connector(spark, setting):
    setting("spark.logvigil.topic.kafka.security.protocol", "SSL")
    topic = open_topic(spark, "kafka://one:9092/web")
    for options in (topic.reader_options(Subscription()), topic.writer_options()):
        assert options["kafka.security.protocol"] == "SSL"


def test_scoring_kafka_topic_requires_detectors_folder(spark):
    with pytest.raises(
        FileNotFoundError, match="name a folder that holds saved_vocabulary"
    ):
        stream_binary_alerts(spark, "kafka://one:9092/web")


def test_messages_round_trip_through_kafka_record_format(spark):
    schema = "key binary, value binary, origin string"
    messages_df = constant_table(spark, [(b"7", b"{}", "a.log")], schema)
    metadata = {
        "topic": "web",
        "partition": 2,
        "offset": 3,
        "timestamp": datetime(2024, 3, 5),
    }
    records_df = to_kafka_records(messages_df).withColumns(
        {name: F.lit(v) for name, v in metadata.items()}
    )
    assert collect_tuples(from_kafka_records(records_df).drop("timestamp")) == [
        (3 * 65_536 + 2, "web", 2, b"7", b"{}", "a.log")
    ]
