"""Stream history lookups return all rows within a batch's time range and scan few others."""

import random

import pytest
from pyspark.sql import functions as F

from logvigil.sources.tables import constant_table
from logvigil.streaming import history as history_module
from logvigil.streaming.history import StreamHistory, coalesce_spans
from logvigil.streaming.runs import StreamRun
from tests.helpers import collect_tuples

DAY = 86_400


@pytest.fixture
def visits(spark):
    return lambda rows: constant_table(spark, rows, "ip string, second bigint")


@pytest.fixture
def history(spark, output, visits):
    return StreamHistory(
        StreamRun(spark, output, output=output), "visits", visits([]).schema, "second"
    )


def test_coalesce_spans_preserves_largest_gaps():
    spans = [(100, 110), (0, 10), (8, 20), (50, 55), (60, 61)]
    assert coalesce_spans(spans, 9) == [(0, 20), (50, 55), (60, 61), (100, 110)]
    assert coalesce_spans(spans, 2) == [(0, 61), (100, 110)]
    assert coalesce_spans(spans, 1) == [(0, 110)]


def test_lookup_returns_none_for_days_without_rows(history, visits):
    assert history.during(visits([("a", 0)])) is None
    history.table.append(visits([("a", DAY - 1)]), 0)
    assert history.during(visits([])) is None
    assert history.during(visits([("a", DAY + 60)]), reach=60) is None
    assert collect_tuples(history.during(visits([("b", DAY + 59)]), reach=60)) == [
        ("a", DAY - 1)
    ]


@pytest.mark.parametrize("stretches", [2, history_module.MAX_STRETCHES])
def test_client_lookup_returns_all_rows_in_range(
    history, visits, monkeypatch, stretches
):
    monkeypatch.setattr(history_module, "MAX_STRETCHES", stretches)
    rng = random.Random(4)
    batch_rows = [(rng.choice("ab"), rng.randint(-DAY, DAY)) for _ in range(60)] + [
        ("a", 0),
        ("b", -1),
    ]
    history_rows = {
        (ip, second + offset)
        for _, second in batch_rows
        for offset in (-61, -60, 60, 61)
        for ip in "ab"
    }
    history.table.append(visits(history_rows), 0)

    def rows_within(seconds):
        return {
            (ip, t)
            for ip, t in history_rows
            if any(ip == i and abs(t - s) <= seconds for i, s in batch_rows)
        }

    actual = collect_tuples(history.of_same_clients(visits(batch_rows), 60))
    assert len(actual) == len(set(actual))
    assert rows_within(60) <= set(actual) <= rows_within(120)


def test_batch_with_late_event_avoids_full_day_scan(spark, history, visits, setting):
    setting("parquet.page.row.count.limit", "1000")
    shuffled_day_df = spark.range(DAY).select(
        F.lit("a").alias("ip"), (F.col("id") * 7_919 % DAY).alias("second")
    )
    history.table.append(shuffled_day_df, 0)

    history_df = history.during(
        visits([("a", 80_000), ("a", 80_030), ("a", 5_000)]), reach=60
    )

    assert len(history_df.collect()) == 151 + 121
    scan = history_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < DAY / 10
