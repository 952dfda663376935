"""Every job that has a SQL statement, run over the odd tables (nulls, repeated
rows and repeated keys) and compared with the statement. The auction views
are covered in their own test."""

import pytest

from gavel.plans import accounting, aftersale, exports, monitoring, profiles, reference_sql, reference_sql_names
from gavel.streaming import windows
from tests.compare import assert_same
from tests.conftest import data_root
from tests.test_auction_views import VIEWS

MODULES = [accounting, aftersale, exports, monitoring, profiles, windows]


def _jobs():
    jobs = {}
    for name in reference_sql_names():
        if name in VIEWS:
            continue
        for module in MODULES:
            job = getattr(module, f"{name}_query", None)
            if job is not None:
                jobs[name] = job
    return jobs


JOBS = _jobs()


def test_jobs_found():
    assert len(JOBS) >= 20


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_on_odd_tables(spark, name):
    base = str(data_root() / "odd")
    assert_same(JOBS[name](spark, base), base, reference_sql(name))
