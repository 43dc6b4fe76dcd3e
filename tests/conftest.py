from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import make_edge_case_tables
from tests.support.sessions import create_local_session, get_sample_dir
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_local_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session", params=["awkward", "sample"])
def data_dir(request: pytest.FixtureRequest, awkward_dir: str) -> str:
    return awkward_dir if request.param == "awkward" else get_sample_dir("sf0.01")
