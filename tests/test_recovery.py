"""Multi-stage jobs must recover their intermediate results after executor loss."""

import pytest

from logvigil.catalog import discover_jobs
from logvigil.operators.joins import BROADCAST_LIMIT_SETTING
from tests.helpers import assert_matches_definition, simulate_executor_loss

JOBS = discover_jobs()


@pytest.mark.parametrize(
    "name",
    [
        "alert_threshold_curve",
        "detect_slow_bursts",
        "export_replay_log",
        "link_attack_clients",
    ],
)
def test_results_are_unchanged_after_losing_all_executors(
    spark, awkward_data, setting, losses, name
):
    setting(BROADCAST_LIMIT_SETTING, "0")
    result_df = JOBS[name](spark, awkward_data)
    assert losses
    assert_matches_definition(result_df, name, awkward_data)
    simulate_executor_loss(spark)
    assert_matches_definition(result_df, name, awkward_data)
