"""Fixtures shared by all tests."""

import os
import uuid

import pytest

from hoopmart.session import get_session
from hoopmart.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession with a large UTC offset to expose time zone dependencies."""
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the folder containing the sample tables for each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")
