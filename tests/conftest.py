import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from seqmark.session import build_session, ship_package

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", app_name="seqmark-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "ckpt"),
                                   "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    ship_package(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
