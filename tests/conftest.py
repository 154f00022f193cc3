"""Shared fixtures: one local Spark session and DuckDB views of the test tables."""

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from samples import data_root, duck_for, sf_dir
from tidewater.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tidewater-tests-")
    session = build_session("local[8]", "tidewater-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
        "spark.driver.memory": "6g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def duck():
    return duck_for(sf_dir("sf0.01"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_for(os.path.join(data_root(), "odd"))
