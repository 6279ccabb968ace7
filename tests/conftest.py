"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from wakeline.scaling.skew import MAX_GROUP_ROWS
from wakeline.session import build_session, session_settings

ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # An unusual UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["whole", "sliced"])
def either_path(request, spark):
    """Run a test on handwritten rows twice: with whole groups, then tiny slices and batches."""
    sliced_conf = {MAX_GROUP_ROWS: "4", ARROW_BATCH_ROWS: "3"}
    with session_settings(spark, sliced_conf if request.param == "sliced" else {}):
        yield
