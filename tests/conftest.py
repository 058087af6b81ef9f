import os
from pathlib import Path

import pytest

from aneroid.operators.skew import MIN_SPLIT_ROWS_SETTING
from aneroid.session import local_session
from aneroid.sources.scratch import CHECKPOINT_CONF_KEY
from aneroid.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import make_arrow_table, write_source_file, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        CHECKPOINT_CONF_KEY: str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.log.level": "ERROR",
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # Split even tiny inputs into segments to exercise the code path for skewed stations.
        MIN_SPLIT_ROWS_SETTING: "1",
    }
    session = local_session(8, spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def fleet_dir() -> str:
    """Return the directory containing two weeks of data for a small fleet of stations."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables with ties, boundary values, duplicates and bad records."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def send(tmp_path):
    return lambda table, rows: write_source_file(
        tmp_path / table, make_arrow_table(table, rows)
    )
