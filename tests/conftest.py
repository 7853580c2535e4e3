from __future__ import annotations

import os
from pathlib import Path

import pytest

from airshed.session import build_session
from tests.awkward_data import EdgeCaseData
from tests.builders import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a shared SparkSession. Its time zone observes DST to verify that results are timezone-independent."""
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("airshed-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample data at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def settings(spark):
    """Override Spark SQL settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(**overrides):
        for name, value in overrides.items():
            key = "spark.sql." + name.replace("_", ".")
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return EdgeCaseData(seed=1).tables()


@pytest.fixture(scope="session")
def awkward_data(spark, awkward_tables, tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("awkward"), **awkward_tables)
