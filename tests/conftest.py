import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark():
    from tunesift.session import build_session

    scratch = tempfile.mkdtemp(prefix="tunesift-test-")
    session = build_session("local[4]", "tunesift-tests", 4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    from _util import folder

    return folder("sf0.001")


@pytest.fixture(scope="session")
def odd():
    from _util import folder

    return folder("odd")
