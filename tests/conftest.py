"""Shared fixtures: one local Spark session and the test tables' folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1 (and odd,
a small copy with extra NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(sf: str) -> str:
    """The folder of one copy of the tables: sf0.001, sf0.01, sf0.1 or odd."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clickstar-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("clickstar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
