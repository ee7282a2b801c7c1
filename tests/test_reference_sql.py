"""Every job with a reference SQL statement returns exactly what the statement returns."""

import pytest

from compare import assert_same, duck
from pulseboard.plans import audience, experiments


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


@pytest.mark.parametrize("name", ["daily_feed_kpis", "feed_stickiness", "dau_feed_only",
                                  "dimension_kpis"])
def test_odd_tables_match_reference_sql(spark, odd_root, name):
    """Tables with extra nulls, repeated rows and repeated keys give the same answers."""
    job = getattr(audience, name)
    sql = getattr(audience, name.upper() + "_SQL")
    assert_same(job(spark, odd_root), duck(odd_root), sql)
