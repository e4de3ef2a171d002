import os

import pytest

from hirelake.lake import Lake
from hirelake.operators import balance
from hirelake.schemas import TABLE_SCHEMAS
from hirelake.session import build_session
from tests.helpers import SMALL_GROUP_ROWS, write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset with daylight saving time exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=2,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(tables_root):
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir(tables_root):
    return os.path.join(tables_root, "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in TABLE_SCHEMAS}
    )


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def small_groups_are_heavy(monkeypatch):
    monkeypatch.setattr(balance, "HEAVY_GROUP_ROWS", SMALL_GROUP_ROWS)
