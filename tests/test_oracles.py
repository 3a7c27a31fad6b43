"""Each job with reference SQL gives the same rows as that SQL."""

import pytest

from lotline import jobs
from lotline.oracles import oracle_queries

from .compare import assert_same_rows

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql_mid(spark, sf_mid, name):
    assert_same_rows(getattr(jobs, name)(spark, sf_mid), sf_mid, ORACLES[name])


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql_odd(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, ORACLES[name])
