"""Every job with a SQL statement returns the same rows as DuckDB over the same tables."""

import importlib

import pytest

from tests.compare import diff, duckdb_over

AREAS = ["extract", "history", "training", "serving", "feature", "ingest", "evaluation", "lifecycle"]
CASES = [
    (area, name)
    for area in AREAS
    for name in importlib.import_module(f"nextproduct.plans.{area}_sql").STATEMENTS
]


@pytest.fixture(scope="module")
def connections(small_dir, odd_dir):
    return {"small": (small_dir, duckdb_over(small_dir)), "odd": (odd_dir, duckdb_over(odd_dir))}


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("area,name", CASES)
def test_job_matches_statement(spark, connections, tables, area, name):
    tables_dir, con = connections[tables]
    jobs = importlib.import_module(f"nextproduct.plans.{area}_jobs")
    sql = importlib.import_module(f"nextproduct.plans.{area}_sql").STATEMENTS[name]
    assert diff(getattr(jobs, name)(spark, tables_dir), con, sql) is None
