import os

import pytest

from aerostrata.operators import layout
from aerostrata.session import build_session
from aerostrata.sources.lake import Lake
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession in a time zone far from UTC, to expose any dependence on the session time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.stage.maxConsecutiveAttempts": "20",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins so that small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def short_tasks(monkeypatch):
    """Lower ``ROWS_PER_TASK`` so that a few hundred rows are split across tasks like a large dataset."""
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 100, raising=False)


@pytest.fixture
def lake(tmp_path):
    """Paths for a temporary lake whose directories have not been created yet."""
    return Lake.under(str(tmp_path))


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic tables with about 15,000 flights."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Directory of realistic tables with about 150,000 flights, enough for model evaluation."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables with many ties, hot keys and malformed values."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Parametrize over the sample and edge-case tables, running the latter with large-table query plans."""
    if request.param == "awkward":
        request.getfixturevalue("many_tasks")
    return request.getfixturevalue(f"{request.param}_dir")
