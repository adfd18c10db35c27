"""Every job with a DuckDB statement returns exactly what the statement returns."""

from __future__ import annotations

import pytest

import oracle
from conftest import data_dirs
from spanlink.plans import corpus_jobs, detection_jobs, export_jobs, linking_jobs, recovery_jobs, report_jobs
from spanlink.plans.sql import jobs_with_sql, reference_sql

MODULES = [corpus_jobs, detection_jobs, export_jobs, linking_jobs, recovery_jobs, report_jobs]


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", data_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
@pytest.mark.parametrize("name", jobs_with_sql())
def test_job_matches_sql(spark, name, folder):
    con = oracle.duck(folder)
    problem = oracle.diff(job(name)(spark, folder), con, reference_sql(name))
    assert problem == "", problem
