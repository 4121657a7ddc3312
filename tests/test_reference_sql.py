"""Every job with reference SQL returns what the SQL states, on the sf0.01 tables
and on the small table set with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from quantlake.plans import jobs
from quantlake.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff

# Means rounded to 4 places may take either neighbour at an exact half-way point.
TOLERANCE = {"running_daily_sentiment": 1.0001e-4}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, small_dir, name):
    result = getattr(jobs, f"{name}_job")(spark, small_dir)
    problems = diff(result, REFERENCE_SQL[name], small_dir, abs_tol=TOLERANCE.get(name, 1e-7))
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd table set")
    result = getattr(jobs, f"{name}_job")(spark, odd)
    problems = diff(result, REFERENCE_SQL[name], odd, abs_tol=TOLERANCE.get(name, 1e-7))
    assert not problems, "\n".join(problems)
