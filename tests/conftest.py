"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="policybook-tests-")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("policybook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_root()}/sf0.1"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="policybook-run-")
