"""Shared fixtures for the Spark session and the sample extract directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyhouse.operators.sizing import MIN_SPLIT_ROWS_SETTING
from tallyhouse.session import build_session, session_settings

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time, since no result may depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths: disable auto-broadcast joins and lower the hot key split threshold."""
    with session_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_SPLIT_ROWS_SETTING: "20"},
    ):
        yield


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_extracts() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_extracts() -> str:
    return _sample_folder("sf0.01")
