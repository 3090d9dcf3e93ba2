import os

import pytest

from logvigil.session import build_session
from tests.awkward import write_edge_case_tables
from tests.helpers import simulate_executor_loss


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone that observes DST, with AQE partition coalescing disabled."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def tiny_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def setting(spark):
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def losses(spark, monkeypatch):
    """Simulate executor loss after every checkpoint or Parquet write, and record those calls."""
    calls = []

    def inject_loss_after(cls, method_name):
        original_method = getattr(cls, method_name)

        def wrapper(*args, **kwargs):
            result = original_method(*args, **kwargs)
            simulate_executor_loss(spark)
            calls.append(method_name)
            return result

        monkeypatch.setattr(cls, method_name, wrapper)

    inject_loss_after(type(spark.range(0)), "checkpoint")
    inject_loss_after(type(spark.range(0).write), "parquet")
    return calls
