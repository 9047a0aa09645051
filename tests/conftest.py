from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import Row, SparkSession

from castmart.registry import Query
from castmart.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session tuned for many small jobs, in a non-UTC time zone that must not affect results."""
    session = build_session(
        "castmart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of small synthetic tables that cover edge cases."""
    data_dir = tmp_path_factory.mktemp("hostile")
    made_up.write_tables(data_dir, made_up.generate_edge_case_tables(seed=1))
    return str(data_dir)


@pytest.fixture(scope="session")
def unbroadcast(spark: SparkSession) -> SparkSession:
    """A session with automatic broadcast joins disabled, to simulate cluster-scale tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["sample", "hostile"])
def any_dir(request: pytest.FixtureRequest, data_root: Path, hostile_dir: str) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return hostile_dir if request.param == "hostile" else str(data_root / "sf0.01")


@pytest.fixture
def answer(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Callable:
    """A function that runs a named query on the given table rows; omitted tables are empty."""

    def run_query(query: Query, **tables: made_up.Rows) -> list[Row]:
        data_dir = tmp_path_factory.mktemp("tables")
        made_up.write_tables(data_dir, tables)
        return query(spark, str(data_dir)).collect()

    return run_query
