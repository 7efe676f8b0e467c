import os
from pathlib import Path

import pytest

from molkin.schemas import INPUT_TABLES
from molkin.session import build_session
from molkin.sources.warehouse import Warehouse
from tests.helpers import LOW_LIMIT_SETTINGS, write_tables
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a fractional-hour UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tight_limits(spark):
    for setting, value in LOW_LIMIT_SETTINGS.items():
        spark.conf.set(setting, value)
    yield
    for setting in LOW_LIMIT_SETTINGS:
        spark.conf.unset(setting)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_TABLES, [])
    )
