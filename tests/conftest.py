import shutil
import tempfile

import pytest

from paperlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="paperlens-test-ckpt-")
    session = build_session("paperlens-tests", master="local[4]",
                            **{"spark.sql.shuffle.partitions": "8",
                               "spark.default.parallelism": "4",
                               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()
    shutil.rmtree(ckpt, ignore_errors=True)


@pytest.fixture()
def tmp_dir():
    d = tempfile.mkdtemp(prefix="paperlens-test-")
    yield d
    shutil.rmtree(d, ignore_errors=True)
