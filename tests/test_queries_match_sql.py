"""Test that every query with reference SQL returns the same results as that SQL."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from castmart.registry import discover_queries, read_query_sql
from tests import made_up
from tests.compare import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if read_query_sql(query)]


@pytest.fixture(scope="module")
def outcome(request: pytest.FixtureRequest) -> Iterator[Callable]:
    """Run a test's selected cases in a thread pool, since each mostly waits on small Spark jobs."""
    futures: dict[tuple[str, str], Future] = {}

    def run_case(case: pytest.Item, check: Callable[[str], None]) -> None:
        for item in request.session.items:
            if item.function is case.function:
                key = item.originalname, item.callspec.params["name"]
                if key not in futures:
                    futures[key] = pool.submit(check, key[1])
        futures[case.originalname, case.callspec.params["name"]].result()

    pool = ThreadPoolExecutor(max_workers=4)
    yield run_case
    pool.shutdown(cancel_futures=True)


def sql_checker(spark: SparkSession, data_dir: str) -> Callable[[str], None]:
    def assert_query_matches_sql(query_name: str) -> None:
        query = QUERIES[query_name]
        assert_matches_sql(query(spark, data_dir), read_query_sql(query), data_dir)

    return assert_query_matches_sql


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, data_root, outcome, request, name):
    outcome(request.node, sql_checker(spark, str(data_root / "sf0.01")))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_adversarial_data_without_broadcast_joins(
    unbroadcast, hostile_dir, outcome, request, name
):
    outcome(request.node, sql_checker(unbroadcast, hostile_dir))


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_for_empty_tables(spark, tmp_path, outcome, request, name):
    made_up.write_tables(tmp_path, {})

    def assert_empty_result(query_name: str) -> None:
        assert QUERIES[query_name](spark, str(tmp_path)).collect() == []

    outcome(request.node, assert_empty_result)
