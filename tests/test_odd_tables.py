"""Every job with a SQL statement of its result, on the small tables with NULLs, repeats and repeated keys."""

from __future__ import annotations

import pytest
from compare import assert_matches_sql
from duck_tables import duck_for
from test_oracle import ROUNDED


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("name", sorted(ROUNDED))
def test_rounded_average_on_odd_tables(spark, odd_dir, duck_odd, name):
    job, sql = ROUNDED[name]
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql, rel=0, abs_tol=0.0100001, label=name)
