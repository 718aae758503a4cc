"""Tests that jobs with exact, deterministic results match their reference SQL definitions."""

from pathlib import Path

import pytest

from saldera.jobs import JOBS
from saldera.statements import load_statement, statement_files
from tests.support import assert_matches_sql, connect_duckdb

JOBS_WITH_SQL = [name for name in JOBS if name in statement_files()]
EXPECTED_JOB_COLUMNS = dict(
    entry.split(": ")
    for entry in (Path(__file__).parent / "job_columns.txt").read_text().splitlines()
)


def assert_job_matches_sql(spark, job_name, data_dir):
    assert_matches_sql(
        JOBS[job_name](spark, data_dir).toArrow(),
        connect_duckdb(data_dir),
        load_statement(job_name),
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_expected_schema_and_no_rows(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_JOB_COLUMNS[name]
    assert (
        result_df.filter("NOT passed") if name == "run_checks" else result_df
    ).collect() == []
