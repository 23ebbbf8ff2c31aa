"""Shared fixtures: one local Spark session."""

from __future__ import annotations

import os
import tempfile

import pytest

from tamerlake.session import build_session


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="tamerlake-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "local[4]",
        shuffle_partitions=8,
        conf={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch}/derby",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
