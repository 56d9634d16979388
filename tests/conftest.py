"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="returnflow-tests-")
    builder = (SparkSession.builder.master("local[8]")
               .appName("returnflow-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.memory", "8g"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    """Folder with the smallest tables."""
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    """Folder with the sf0.01 tables."""
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    return sf_dir("odd")
