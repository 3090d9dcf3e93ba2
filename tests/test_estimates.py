import random
from datetime import date, timedelta

import numpy as np
import pytest

from logvigil.definitions import load_sql_definition
from logvigil.plans.estimates import (
    approx_feature_bins,
    approx_field_cardinalities,
    approx_rolling_distinct_clients,
    distinct_clients_between,
)
from logvigil.plans.evaluation import approx_binned_auc
from tests.helpers import (
    at,
    labelled,
    log_line,
    query,
    collect_sorted_tuples,
    stamp,
    collect_tuples,
    write_log_table,
    write_table,
)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_cardinalities_are_within_tolerance_and_ignore_duplicates(spark, tmp_path):
    lines = [
        log_line(
            f"ip{n}",
            request=f"GET /{n % 1_023} x",
            referrer="r" * (n % 2),
            agent=n % 1_024,
        )
        for n in range(60_000)
    ]
    estimates = collect_sorted_tuples(
        approx_field_cardinalities(spark, write_log_table(tmp_path, lines))
    )
    assert estimates == [
        ("ip", 60_000, approx_count(60_000), True),
        ("method", 60_000, 1, False),
        ("path", 60_000, 1_023, False),
        ("referrer", 60_000, 2, False),
        ("user_agent", 60_000, 1_024, True),
    ]
    estimates_with_duplicates = approx_field_cardinalities(
        spark, write_log_table(tmp_path, lines[::-3])
    )
    assert collect_sorted_tuples(estimates_with_duplicates) == [
        (field, 80_000, *rest) for field, _, *rest in estimates
    ]


def test_cardinalities_are_zero_without_valid_records(spark, tmp_path):
    estimates = approx_field_cardinalities(
        spark, write_log_table(tmp_path, ["free text"])
    )
    assert collect_tuples(estimates.drop("field")) == [(0, 0, False)] * 5


def test_bin_edges_approximate_exact_quantiles(spark, tmp_path):
    rng, num_rows = random.Random(4), 150_000
    columns = {
        "status": rng.choices([200, 304, 404], [90, 9, 1], k=num_rows),
        "size": [int(rng.paretovariate(0.9) * 100) for _ in range(num_rows)],
        "unix_time": range(num_rows),
    }
    values = zip(*columns.values(), strict=True)
    rows = [
        labelled(n, status=status, size=size, time=at(n)) for status, size, n in values
    ]
    write_table(tmp_path, "labelled_requests", rows[:100_000])
    source = write_table(
        tmp_path, "labelled_requests", [*rows[100_000:], labelled(-1, size=None)]
    )
    columns["unix_time"] = np.arange(num_rows) + np.datetime64(at(), "s").astype(int)

    bins = approx_feature_bins(spark, source).toPandas().sort_values("cut_no")

    for feature, values in columns.items():
        edges, values = bins[bins.feature == feature], np.sort(values)
        ranks = edges.cut_no / 1_024 * num_rows
        tolerance = 0.0005 * num_rows + 1
        assert list(edges.cut_no) == list(range(1, 1_024))
        assert (
            edges.cut_value.is_monotonic_increasing
            and edges.cut_value.isin(values).all()
        )
        assert (
            np.searchsorted(values, edges.cut_value, "left") <= ranks + tolerance
        ).all()
        assert (
            np.searchsorted(values, edges.cut_value, "right") >= ranks - tolerance
        ).all()


def test_returns_no_bins_without_valid_rows(spark, tmp_path):
    source = write_table(tmp_path, "labelled_requests", [labelled(0, time=None)])
    assert approx_feature_bins(spark, source).count() == 0


def test_counts_distinct_clients_by_day_week_and_date_range(spark, tmp_path, output):
    clients_by_day = {
        day: range(2_000 * day, 2_000 * day + 6_000) for day in (0, 1, 2, 6, 7, 20)
    }
    lines = [
        log_line(f"ip{n}", stamp(at(86_400 * day)))
        for day in clients_by_day
        for n in clients_by_day[day]
    ]

    def expected_count(first, last):
        return approx_count(
            len(
                {
                    n
                    for day in clients_by_day
                    if first <= day <= last
                    for n in clients_by_day[day]
                }
            )
        )

    daily_df = approx_rolling_distinct_clients(
        spark, write_log_table(tmp_path, lines), output=output
    )
    assert collect_sorted_tuples(daily_df) == [
        (
            at().date() + timedelta(day),
            6_000,
            expected_count(day, day),
            expected_count(day - 6, day),
        )
        for day in clients_by_day
    ]
    range_df = distinct_clients_between(spark, output, first_day=date(2024, 3, 7))
    assert range_df.first().clients == expected_count(2, 20)


def test_binned_auc_approximates_exact_auc(spark, data):
    exact = query(data, load_sql_definition("binary_model_auc")).to_pylist()
    assert {row.model: row[1:] for row in approx_binned_auc(spark, data).collect()} == {
        row["model"]: (
            row["positives"] + row["negatives"],
            pytest.approx(row["auc"], abs=0.002),
        )
        for row in exact
    }
