"""Test that every query with a reference SQL statement matches DuckDB's result for that statement."""

import inspect
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tallyloom.plans import (
    basics,
    headline,
    ingestion,
    languages,
    modelling,
    questionnaire,
    respondents,
    salaries,
    statements,
    streams,
)
from tallyloom.session import session_settings
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, physical_plan

QUERIES = {
    name: function
    for module in (
        basics,
        headline,
        ingestion,
        languages,
        modelling,
        questionnaire,
        respondents,
        salaries,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def check(
    spark: SparkSession, name: str, data_dir: str, settings: dict[str, str]
) -> None:
    session = spark.newSession()
    with session_settings(session, settings):
        result_df = QUERIES[name](session, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
        )
        assert_matches_sql(result_df, statements.build_statement(name), data_dir)


@pytest.fixture(scope="module")
def running_checks(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Submit all selected checks to a thread pool, since a single small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "running_checks" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for case in cases:
        name, survey = case["name"], case["survey"]
        settings = LARGE_DATA_SETTINGS if survey == "awkward" else {}
        futures[name, survey] = pool.submit(
            check, spark, name, request.getfixturevalue(f"{survey}_dir"), settings
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("survey", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", statements.names())
def test_query_matches_reference_sql(running_checks, name, survey):
    running_checks[name, survey].result()


@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - set(statements.names()) - {"salary_drivers"})
)
def test_query_without_reference_sql_returns_no_rows_for_empty_survey(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_salary_drivers_explained_share_is_zero_for_empty_survey(spark, empty_dir):
    assert {
        row.explained_share
        for row in modelling.salary_drivers(spark, empty_dir).collect()
    } == {0}
