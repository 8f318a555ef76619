"""Shared fixtures: one local Spark session and a scratch folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from storelens.session import local_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="storelens-tests-")
    session = local_session(
        app_name="storelens-tests",
        shuffle_partitions=8,
        extra={
            "spark.checkpoint.dir": checkpoints,
            "spark.sql.warehouse.dir": os.path.join(checkpoints, "warehouse"),
            "spark.sql.session.timeZone": "UTC",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
