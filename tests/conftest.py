import os
import tempfile

import pytest

from forecourt.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("forecourt-tests", cores=4, shuffle_partitions=4)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def warehouse(spark):
    from forecourt.sources.tables import Warehouse
    return Warehouse.scratch(spark)
