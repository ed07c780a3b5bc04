"""Each job with reference SQL returns exactly what the SQL computes."""

import pytest

from tableprep.plans import reference_sql, review_queries
from tests.compare import assert_same_rows

NAMES = reference_sql.available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_sf001(spark, sf001, name):
    df = getattr(review_queries, name)(spark, sf001)
    assert_same_rows(df, sf001, reference_sql.reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, odd, name):
    df = getattr(review_queries, name)(spark, odd)
    assert_same_rows(df, odd, reference_sql.reference_sql(name))
