"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from logvigil.catalog import discover_jobs
from logvigil.operators.messages import to_requests
from logvigil.session import repartition_narrow_scan
from logvigil.sources.topics import open_topic
from tests.helpers import physical_plan

JOBS = discover_jobs()


def scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {
        column.partition(":")[0] for schema in schemas for column in schema.split(",")
    }


@pytest.mark.parametrize(
    "name, columns",
    [
        ("log_bounds", {"value"}),
        ("top_alerting_clients", {"value"}),
        ("split_train_test", {"row_id", "category"}),
        ("binary_model_metrics", {"model", "label", "prediction"}),
    ],
)
def test_scans_prune_unused_columns(spark, tiny_data, name, columns):
    assert scanned_columns(physical_plan(JOBS[name](spark, tiny_data))) == columns


@pytest.fixture
def all_plans(spark, tiny_data, monkeypatch):
    """Return a job runner that captures the physical plans of the result, checkpoints and writes."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def record_plan(df):
        plans.append(physical_plan(df))
        return df

    def run_job(name):
        record_plan(JOBS[name](spark, tiny_data))
        return "\n".join(plans)

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(record_plan(df)))
    )
    return run_job


def test_rate_features_scan_table_twice_with_column_pruning(all_plans):
    nodes = all_plans("request_rate_features").split("\n\n")
    scans = [scanned_columns(node) for node in nodes if "labelled_requests" in node]
    assert scans == [{"ip", "time", "status"}, {"row_id", "ip", "time"}]


def test_value_pools_skip_timestamp_parsing_and_shuffle_twice(all_plans):
    plans = all_plans("log_value_pools")
    assert "timestamp_ntz" not in plans
    assert re.findall(r"Arguments: (hash|range)partitioning", plans) == [
        "hash",
        "range",
    ]


@pytest.mark.parametrize("name", ["parse_log_records", "detect_cross_field_requests"])
def test_line_regex_is_evaluated_once(spark, tiny_data, name):
    assert physical_plan(JOBS[name](spark, tiny_data)).count("RLIKE(value") == 1


def test_filters_do_not_duplicate_json_parsing(spark, tiny_data):
    requests_df = to_requests(open_topic(spark, tiny_data).read())
    assert (
        physical_plan(requests_df.filter("status = 500 AND ip != path")).count(
            "from_json("
        )
        == 1
    )


def test_both_forests_score_in_one_pass_without_a_shuffle(spark, tiny_data):
    plan = physical_plan(JOBS["score_requests_batch"](spark, tiny_data))
    assert plan.count("forest_verdicts(") == 1 and "Exchange" not in plan
    assert (
        "PushedFilters: [IsNotNull(time), IsNotNull(status), IsNotNull(size)]" in plan
    )


def test_top_clients_applies_partial_limit_before_shuffle(spark, tiny_data):
    assert "10, Partial" in physical_plan(
        JOBS["top_alerting_clients"](spark, tiny_data)
    )


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_narrow_scan(df) is df
