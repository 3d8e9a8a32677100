"""Shared fixtures for the SparkSession and input data directories."""

import os

import pytest

from tests import panels
from wagepanel.session import build_session

pytest.register_assert_rewrite("tests.checks")

# The tests run thousands of tiny queries, each of which generates and loads its own classes.
_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "wagepanel-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark config values for the duration of a test."""
    original_conf = {}

    def apply_overrides(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large-table plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def small_panel():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_panel():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_panel(tmp_path_factory):
    panel_dir = tmp_path_factory.mktemp("awkward")
    return panels.write_panel(
        panel_dir,
        panels.make_dirty_skewed_waves(),
        **panels.make_edge_case_deliveries(),
    )


@pytest.fixture(scope="session")
def constant_panel(tmp_path_factory):
    """Write a panel of identical wage earners with values not exactly representable as doubles."""
    records = [
        panels.make_person_record(p05d01=1234.56, p02a03=33.3, p05c07b=1, p05h01a=0.7)
    ] * 7
    waves = dict.fromkeys(panels.PERIODS, records)
    return panels.write_panel(tmp_path_factory.mktemp("constant"), waves)


@pytest.fixture(scope="session")
def empty_panel(tmp_path_factory):
    return panels.write_panel(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def bare_panel(tmp_path_factory):
    """Write a panel with populated waves and empty lookup tables."""
    waves = dict.fromkeys(panels.PERIODS, panels.generate_worker_records(9, seed=0))
    lookups = dict.fromkeys(("code_labels", "wage_equations", "segment_centres"), [])
    return panels.write_panel(tmp_path_factory.mktemp("bare"), waves, **lookups)


@pytest.fixture
def data_dir(request):
    """Return the panel directory selected by indirect parametrisation."""
    return request.getfixturevalue(f"{request.param}_panel")
