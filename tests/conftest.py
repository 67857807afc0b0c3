import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Python processes started by Spark (including the driver-side runner of
# stateful stream processors) import the package through PYTHONPATH.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (ROOT, os.environ.get("PYTHONPATH")) if p)


def _session(tmp_path_factory):
    from eddyline.session import build_session, ensure_checkpoint_dir

    session = build_session("eddyline-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, str(tmp_path_factory.mktemp("checkpoints")))
    return session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = _session(tmp_path_factory)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny():
    from tests.frames import scale_folder
    return scale_folder("sf0.001")


@pytest.fixture(scope="session")
def odd():
    from tests.frames import scale_folder
    return scale_folder("odd")
