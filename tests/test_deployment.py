"""Tests for shadow evaluation of candidate detectors against the deployed ones."""

from collections import Counter

import pytest

from logvigil.definitions import load_sql_definition
from logvigil.plans.deployment import shadow_candidate_detectors
from tests.helpers import query, table_rows, write_table


def request_ids(data_dir):
    return query(data_dir, load_sql_definition("stream_normalised_requests"))[
        "message_id"
    ].to_pylist()


def predictions(data_dir, detector):
    alerts = query(
        data_dir, load_sql_definition(f"stream_{detector}_alerts")
    ).to_pylist()
    prediction_by_id = {
        alert["message_id"]: alert.get("prediction", 1) for alert in alerts
    }
    return [
        prediction_by_id.get(message_id, 0)
        for message_id in sorted(request_ids(data_dir))
    ]


def test_counts_all_prediction_transitions(spark, awkward_data, tmp_path):
    nodes = table_rows(awkward_data, "saved_forest_nodes")
    write_table(
        tmp_path,
        "saved_forest_nodes",
        [(*node, counts[::-1]) for *node, counts in nodes],
    )
    write_table(
        tmp_path, "saved_vocabulary", table_rows(awkward_data, "saved_vocabulary")[1:]
    )
    for table in ("class_names", "topic_messages"):
        candidate_dir = write_table(tmp_path, table, table_rows(awkward_data, table))
    expected = Counter(
        (name, *prediction_pair)
        for name in ("binary", "multiclass")
        for prediction_pair in zip(
            predictions(awkward_data, name),
            predictions(candidate_dir, name),
            strict=True,
        )
    )

    transitions = shadow_candidate_detectors(
        spark, awkward_data, candidate=candidate_dir
    ).collect()

    assert {row[:3]: row.requests for row in transitions} == expected
    assert any(row.deployed != row.candidate for row in transitions)


def test_trains_candidate_when_none_is_provided(spark, tiny_data):
    by_detector = (
        shadow_candidate_detectors(spark, tiny_data).toPandas().groupby("detector")
    )
    assert list(by_detector.requests.sum()) == [len(request_ids(tiny_data))] * 2
    assert list(by_detector.share.sum()) == pytest.approx([1, 1])
