"""Shared fixtures: one local Spark session, the test data folder and the hand-made database."""

from __future__ import annotations

import os
import tempfile

import pytest
from helpers import HAND_ROWS
from pyspark.sql import SparkSession

from staffline.session import build_session
from staffline.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", 8, app_name="staffline-tests",
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="staffline-tests-")
        session.sparkContext.setCheckpointDir(folder)
        session.conf.set("spark.checkpoint.dir", folder)
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def hand(spark) -> dict:
    return {n: spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in HAND_ROWS.items()}
