import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from firnline.session import build_session

    session = build_session(master="local[4]", shuffle_partitions=4,
                            extra={"spark.ui.showConsoleProgress": "false"})
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="firnline-test-"))
    yield session


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="firnline-test-run-")
