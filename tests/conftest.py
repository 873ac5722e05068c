import os
import sys
import tempfile
import time

import pytest

sys.path.insert(0, os.path.dirname(__file__))
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from tessera.session import build_session
    session = build_session("tessera-tests", master="local[*]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="tessera-test-"),
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tessera-test-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def duck(tables_dir):
    from support import duck_for
    return duck_for(tables_dir)
