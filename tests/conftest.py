import os
import tempfile

import pytest

from revcast.session import build_session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = build_session("local[*]", app_name="revcast-tests", shuffle_partitions=8,
                            extra_conf={"spark.ui.showConsoleProgress": "false",
                                        "spark.checkpoint.dir": f"{scratch}/checkpoints",
                                        "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-")
