"""Test session: local Spark with a fresh checkpoint folder per run."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from sailleague.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, app_name="sailleague-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sailleague-test-"))
    yield session


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="sailleague-run-")
