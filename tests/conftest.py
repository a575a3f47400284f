import os
from pathlib import Path

import pytest

from fabgauge.session import build_session
from tests.odd_tables import write_fuzzed_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def plant_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session", params=["plain", "odd"])
def data_dir(request, plant_dir, tmp_path_factory) -> str:
    """Return the directory of the original plant tables or of a copy fuzzed with edge cases."""
    if request.param == "plain":
        return plant_dir
    return write_fuzzed_tables(plant_dir, tmp_path_factory.mktemp("odd"))
