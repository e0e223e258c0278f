import os

import pytest

from plumbline.runtime import build_session
from plumbline.sources.inputs import Inputs
from plumbline.sources.warehouse import Warehouse
from tests import awkward, build


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Deliberately far from UTC: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic, moderately sized input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables.")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return build.write_inputs(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return build.write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def awkward_inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def uncoalesced(configure):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def rows_per_task(monkeypatch):
    """Lower `ROWS_PER_TASK` so that a few thousand rows need more than one task per core, as a large table would."""
    monkeypatch.setattr("plumbline.runtime.ROWS_PER_TASK", 50)
    return 50
