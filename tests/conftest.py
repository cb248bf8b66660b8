from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pitchwire.session import get_or_create_session
from tests import awkward
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "1",
        "spark.driver.memory": "4g",
    }
    session = get_or_create_session("pitchwire tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return awkward.tables(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward_rows, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)
