"""Assignment checks agree with their reference SQL and with a known chi-square value."""

import pytest

from compare import assert_same, duck
from pulseboard.operators.assignment import split_test
from pulseboard.plans import experiments


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_counts_match_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(experiments.experiment_health_job(spark, folder).drop("p_value"), duck(folder),
                experiments.EXPERIMENT_HEALTH_COUNTS_SQL)


def test_split_test_has_known_values(spark):
    rows = spark.createDataFrame([(5000, 5200), (7, 7), (0, 0)],
                                 "control_users long, treatment_users long")
    found = {r.control_users: r for r in split_test(rows).collect()}
    assert found[5000].chi2 == pytest.approx(3.921569, abs=1e-6)
    assert found[5000].p_value == pytest.approx(0.047670, abs=1e-6)
    assert found[7].p_value == 1
    assert found[0].chi2 is None and found[0].p_value is None
