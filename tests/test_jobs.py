"""Test each job against its reference SQL on the supplied, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import SparkSession

from markbook.plans.directory import JOBS
from tests.support.compare import assert_same_rows, query_duckdb

PARALLEL_JOBS = 6


def expected_sql(job_name: str) -> str | None:
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module), job_name.upper(), None)
        if find_spec(module)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if expected_sql(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a (columns, rows) future per selected case. Jobs run concurrently because small ones leave most cores idle."""

    def run_job(job_name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
        result_df = JOBS[job_name](spark, data_dir)
        return result_df.columns, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, results, name, folder):
    columns, rows = results[name, folder].result()
    quoted_columns = [f'"{column}"' for column in columns]
    assert_same_rows(
        rows,
        query_duckdb(
            request.getfixturevalue(folder), expected_sql(name), quoted_columns
        ),
    )
    if folder == "odd_dir":
        assert rows, "two empty results prove nothing"


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_returns_no_rows_for_empty_input(results, name, folder):
    _, rows = results[name, folder].result()
    assert rows == []
