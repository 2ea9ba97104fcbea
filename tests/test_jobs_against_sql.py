"""Compare each job that has a reference SQL query with DuckDB on typical, edge-case and empty tables."""

import importlib
import importlib.util

import pytest

from riskframe.catalog import discover_jobs
from tests.helpers import assert_matches_sql


def _collect_job_queries() -> dict[str, str]:
    """Map job names to their reference SQL, where `<job module>_sql` defines a matching uppercase constant."""
    queries = {}
    for name, job in discover_jobs().items():
        module = f"{job.__module__}_sql"
        if importlib.util.find_spec(module) and (
            sql := getattr(importlib.import_module(module), name.upper(), None)
        ):
            queries[name] = sql
    return queries


JOB_QUERIES = _collect_job_queries()


@pytest.mark.parametrize("name", JOB_QUERIES)
def test_job_matches_sql_on_typical_tables(spark, medium_dir, name):
    assert_matches_sql(
        discover_jobs()[name](spark, medium_dir), medium_dir, JOB_QUERIES[name]
    )


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("name", JOB_QUERIES)
def test_job_matches_sql_on_edge_case_tables_with_many_partitions(spark, odd_dir, name):
    assert_matches_sql(
        discover_jobs()[name](spark, odd_dir), odd_dir, JOB_QUERIES[name]
    )


@pytest.mark.parametrize("name", JOB_QUERIES)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        discover_jobs()[name](spark, empty_dir), empty_dir, JOB_QUERIES[name]
    )
