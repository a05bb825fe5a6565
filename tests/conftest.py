import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, odd...)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    from molarflow.session import build_session
    session = build_session("local[4]", app_name="molarflow-tests",
                            shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    # Uses spark.checkpoint.dir when the environment sets it; a local session
    # without one gets a temporary folder.
    from molarflow.session import checkpoint_root
    checkpoint_root(session)
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="molarflow-case-")
