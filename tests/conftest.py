from __future__ import annotations

import os
from pathlib import Path

import pytest

from feltwork.session import build_session, setting
from tests import scrambled


@pytest.fixture(scope="session")
def spark():
    """Create a session in a non-UTC time zone to expose any dependence on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def scrambled_dir(tmp_path_factory) -> str:
    return scrambled.write_random_tables(tmp_path_factory.mktemp("scrambled"))


@pytest.fixture
def many_slices(spark):
    """Disable AQE coalescing so that even tiny shuffles keep eight partitions and keys span partition boundaries."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@pytest.fixture
def raw(tmp_path):
    folder = tmp_path / "raw logs"
    folder.mkdir()
    return folder


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "tables")
