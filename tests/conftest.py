import os
import tempfile

import pytest

from hubscope.session import build_session


def data_dir(name: str) -> str:
    """A folder of stored tables (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hubscope-test-")
    session = build_session("hubscope-tests", master="local[8]", extra_conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "hubscope.output.dir": os.path.join(scratch, "output"),
    })
    yield session
    session.stop()
