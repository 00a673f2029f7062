import logging
import os

import pytest
from pyspark.sql import DataFrame

from tests.odd_tables import write_edge_case_tables, write_tables
from tillscope.session import build_session, temporary_settings
from tillscope.sources.tables import Tables, create_local_dataframe


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_settings() -> dict[str, str]:
    """Settings that disable automatic broadcast joins and partition coalescing so jobs run as they do at scale."""
    return {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


@pytest.fixture
def large_input(spark, large_settings):
    with temporary_settings(spark, large_settings):
        yield


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_folder() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def odd(spark, odd_folder) -> Tables:
    return Tables(spark, odd_folder)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""

    def create_dataframe(schema, rows) -> DataFrame:
        return create_local_dataframe(spark, rows, schema)

    return create_dataframe


@pytest.fixture
def reported(caplog):
    """Capture the library's log records at INFO level and above."""
    caplog.set_level(logging.INFO, logger="tillscope")
    return caplog
