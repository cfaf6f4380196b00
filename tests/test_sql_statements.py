"""Test that every query with an exact result matches its reference SQL."""

from pathlib import Path

import pytest

import staylens
from staylens.cli import jobs
from tests.support import assert_matches_sql

JOBS = jobs()
JOBS_WITH_SQL = sorted(
    path.stem
    for path in Path(staylens.__file__).parent.rglob("*.sql")
    if path.stem in JOBS
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), sample_dir, name)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_cluster_plans(
    spark, awkward_dir, cluster_plans, name
):
    assert_matches_sql(JOBS[name](spark, awkward_dir), awkward_dir, name)
