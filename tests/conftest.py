import os
from pathlib import Path

import pytest

from sector_uptake.operators import joins, median
from sector_uptake.session import build_session
from tests import awkward_study
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, since results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **awkward_study.generate_tables()
    )


@pytest.fixture
def input_dir(tmp_path):
    return tmp_path / "in"


@pytest.fixture
def output_dir(tmp_path):
    return tmp_path / "out"


def lower_size_limits(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the code paths for large data."""
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 3)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(median, "MAX_BROADCAST_GROUPS", 0)


@pytest.fixture
def everything_is_large(monkeypatch):
    lower_size_limits(monkeypatch)
