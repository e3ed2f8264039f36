from __future__ import annotations

import os

import pytest

from doorward.jobs import all_queries
from doorward.operators.lookup import BROADCAST_LIMIT_SETTING
from doorward.session import SHARED_DIR_SETTING, build_session, default_settings
from tests.awkward import EdgeCaseGenerator
from tests.samples import write_data_dir

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=1g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(SHARED_DIR_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["recorded", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes the given rows to a new data directory."""
    return lambda **rows_by_table: write_data_dir(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def job(spark, tables):
    """Return a function that runs a job by name on tables containing only the given rows."""
    return lambda name, **rows_by_table: all_queries()[name](
        spark, tables(**rows_by_table)
    )


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins so that every join uses its large-table strategy."""
    with default_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
