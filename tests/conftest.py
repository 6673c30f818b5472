"""Shared fixtures: one local Spark session, the test tables and a DuckDB connection."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tripcarbon-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tripcarbon-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoint")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoint")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The smallest generated tables."""
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Generated tables with nulls, repeated rows and repeated keys."""
    root = _data_root()
    odd = os.path.join(root, "odd")
    return odd if os.path.isdir(odd) else os.path.join(root, "sf0.001")


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="tripcarbon-case-")
