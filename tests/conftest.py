import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import folders

pytest.register_assert_rewrite("tests.support.compare")

# The tests run thousands of tiny jobs, so query planning and codegen dominate the runtime.
FAST_STARTUP_CONFIG = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session in a time zone far from UTC to catch dates computed in session time."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Kiritimati")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config(map=FAST_STARTUP_CONFIG)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return folders.write_folder(
        tmp_path_factory.mktemp("awkward"), folders.edge_case_tables()
    )


@pytest.fixture(scope="session")
def single_dir(tmp_path_factory) -> str:
    return folders.write_folder(
        tmp_path_factory.mktemp("single"), folders.single_row_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return folders.write_folder(
        tmp_path_factory.mktemp("empty"), folders.settings_tables()
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize over the data directories with enough rows to train a model."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["sample", "awkward", "single", "empty"])
def any_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
