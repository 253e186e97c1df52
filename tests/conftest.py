"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root: str) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("civicflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    existing = os.environ.get("SPARK_CHECKPOINT_DIR")
    # A test session sets its own shared folder only where the environment names none.
    probe = builder.getOrCreate()
    if not probe.conf.get("spark.checkpoint.dir", None):
        probe.stop()
        builder = builder.config("spark.checkpoint.dir", existing or tempfile.mkdtemp(prefix="civicflow-ck-"))
        probe = builder.getOrCreate()
    probe.sparkContext.setLogLevel("ERROR")
    yield probe
    probe.stop()
