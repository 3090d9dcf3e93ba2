"""Tests for serving trained detectors on the message stream."""

import pytest
from logvigil.definitions import load_sql_definition
from logvigil.models.detector import Detector
from logvigil.sources import files
from logvigil.streaming.refresh import start_detector_refresh, stream_detector_refresh
from logvigil.streaming.runs import StreamRun, running_streams
from tests.helpers import (
    remove_last_commit,
    labelled,
    message,
    payload,
    query,
    collect_sorted_tuples,
    write_table,
)


@pytest.fixture(scope="module")
def requests(data):
    sql = load_sql_definition("stream_normalised_requests")
    return query(data, sql).to_pandas().set_index("message_id")


def test_running_stream_switches_to_retrained_detector(spark, tmp_path, output):
    source = str(tmp_path / "in")

    def write_labels(first_id, count, anomalous):
        ids = range(first_id, first_id + count)
        write_table(
            source, "labelled_requests", [labelled(n, anomalous=anomalous) for n in ids]
        )

    def send_messages(*ids):
        write_table(source, "topic_messages", [message(n, payload()) for n in ids])

    def collect_predictions(df):
        return collect_sorted_tuples(
            df.select("message_id", "detector_version", "is_alert")
        )

    write_labels(0, count=20, anomalous=0)
    send_messages(1, 2)
    job = start_detector_refresh(StreamRun(spark, source, output=output, live=True))
    with job.stopped_on_error():
        job.catch_up()
        write_labels(100, count=200, anomalous=1)
        job.catch_up()
        send_messages(3)
        assert collect_predictions(job.catch_up()) == [
            (1, 0, False),
            (2, 0, False),
            (3, 1, True),
        ]
    job.stop()

    remove_last_commit(output)
    send_messages(4)
    resumed_df = stream_detector_refresh(spark, source, output=output)
    assert collect_predictions(resumed_df) == [
        (1, 0, False),
        (2, 0, False),
        (3, 1, True),
        (4, 1, True),
    ]


def test_detector_refresh_fails_to_start_without_labelled_examples(spark, tmp_path):
    write_table(tmp_path, "labelled_requests", [labelled(0, anomalous=None)])
    source = write_table(tmp_path, "topic_messages", [message(0, payload())])
    with pytest.raises(ValueError, match="no labelled examples"):
        start_detector_refresh(StreamRun(spark, source, live=True))
    assert running_streams(spark) == {}


def test_label_backlog_triggers_single_training_run(spark, tmp_path, output):
    for batch in range(3):
        write_table(
            tmp_path, "labelled_requests", [labelled(batch, ip=f"ip{batch}")] * 5
        )
    source = write_table(tmp_path, "topic_messages", [message(0, payload())])
    stream_detector_refresh(spark, source, output=output, files_per_batch=1)
    assert files.list_names(spark, f"{output}/detectors") == ["000002"]
    indexer = Detector.load(spark, f"{output}/detectors/000002").model.stages[0]
    assert list(indexer.labelsArray[0]) == ["ip0", "ip1", "ip2"]
