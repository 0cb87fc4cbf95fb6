import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyloom.session import build_session, session_settings
from tests import awkward
from tests.support import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tallyloom tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


def sample_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data folder {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the directory of a survey dataset with no lines or responses."""
    tables = awkward.tables() | {"survey_lines": [], "survey_responses": []}
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["small", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return the sample or edge-case data directory, forcing large-data query plans for the latter."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
