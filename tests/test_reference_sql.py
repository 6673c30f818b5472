"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

Runs on the tables with nulls, repeated rows and repeated keys. Floating
sums may differ in the last bits between engines, so doubles compare with a
relative tolerance.
"""

from __future__ import annotations

import pytest

from tables import duck
from tripcarbon.compare import diff_rows
from tripcarbon.plans import jobs, pipeline
from tripcarbon.plans.oracle import REFERENCE_SQL
from tripcarbon.streaming import runs

# Jobs that update a table built beforehand are checked elsewhere.
PRIOR_STATE_JOBS = {"incremental_load", "refresh_fact_partition"}


def job(name: str):
    for module in (jobs, pipeline, runs):
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


NAMES = sorted(set(REFERENCE_SQL) - PRIOR_STATE_JOBS)


def test_every_reference_has_a_job():
    for name in NAMES:
        assert job(name) is not None


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, odd_dir, odd_duck, name):
    want = odd_duck.execute(REFERENCE_SQL[name]).fetchall()
    got_df = job(name)(spark, odd_dir)
    got = [tuple(r) for r in got_df.collect()]
    assert len(got_df.columns) == len(odd_duck.execute(REFERENCE_SQL[name]).description)
    problems = diff_rows(got, want, rel=1e-7, abs_tol=1e-7)
    assert not problems, "\n".join(problems)
