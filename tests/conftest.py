"""Shared fixtures: one local Spark session and the folders of sample tables.

The folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from pricepulse.session import build_session


def data_dir(name: str) -> str:
    """Path of one sample-table folder (``sf0.01``, ``odd``, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="pricepulse-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    # Use the session's shared folder; only when none is configured, take a
    # fresh local one for the tests.
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricepulse-tests-"))
    yield session
    session.stop()
