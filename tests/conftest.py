import os

import pytest

from tablefit.runtime import BROADCAST_BYTES_CONF_KEY
from tablefit.session import start_session
from tests.odd_inputs import write_edge_case_inputs


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "tablefit tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Return a directory of small edge-case inputs with nulls, duplicates and malformed rows."""
    return write_edge_case_inputs(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["medium", "odd"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tight_budget(spark):
    """A broadcast budget so small that operators take the route they would on a huge table."""
    spark.conf.set(BROADCAST_BYTES_CONF_KEY, 4096)
    yield
    spark.conf.unset(BROADCAST_BYTES_CONF_KEY)
