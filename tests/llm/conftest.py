"""A local Spark session for the text jobs."""

from __future__ import annotations

import tempfile

import pytest

from shopline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app="shopline-text-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopline-text-ckpt-"))
    return session
