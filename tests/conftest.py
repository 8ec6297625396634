import os
from pathlib import Path

import pytest

from formbook import settings
from formbook.folders import Folder
from formbook.session import build_session
from tests.made_up import generate_skewed_league, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, which must not affect any result."""
    temp_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture(scope="session")
def cramped(spark):
    """Create a session that forces large-table code paths: groups are split and auto broadcast joins are disabled."""
    session = spark.newSession()
    session.conf.set(settings.BLOCK_ROWS_KEY, "32")
    session.conf.set(settings.TASK_ROWS_KEY, "200")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "cramped"])
def any_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_skewed_league(seed=7)
    )


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out"))
