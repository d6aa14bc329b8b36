"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01, sf0.1 and the odd copy comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from quarry.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return build_session(master="local[8]", shuffle_partitions=8, app_name="quarry-tests",
                         checkpoint_dir=checkpoint, warehouse_dir=warehouse)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    return os.path.join(data_root, request.param)


@pytest.fixture()
def tmp_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
