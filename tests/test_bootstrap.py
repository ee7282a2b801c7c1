"""Bootstrap replicates against the spread that theory gives; units made up for the tests."""

import math
import random

import numpy as np

from pulseboard.operators import resampling

UNITS = "exp_group int, user_id long, likes long, views long"


def make_units(rng, arms, users):
    return [(arm, user, rng.randint(0, 10), rng.randint(10, 40)) for arm in arms for user in users]


def spread(rows):
    pooled = sum(r[2] for r in rows) / sum(r[3] for r in rows)
    return pooled, math.sqrt(sum((r[2] - pooled * r[3]) ** 2 for r in rows)) / sum(r[3] for r in rows)


def test_replicates_have_the_right_mean_and_spread(spark):
    rows = make_units(random.Random(1), [0], range(300))
    found = resampling.poisson_bootstrap(spark.createDataFrame(rows, UNITS), 1000, seed=3).collect()
    pooled, sd = spread(rows)
    values = [r.ctr for r in found]
    assert sorted(r.replicate for r in found) == list(range(1, 1001))
    assert abs(np.mean(values) - pooled) < 4 * sd / math.sqrt(1000)
    assert abs(np.std(values) / sd - 1) < 0.15


def test_users_in_both_arms_have_independent_weights(spark):
    one_arm = make_units(random.Random(2), [0], range(200))
    rows = one_arm + [(1, *row[1:]) for row in one_arm]
    table = spark.createDataFrame(rows, UNITS)
    found = resampling.bootstrap_difference(
        resampling.poisson_bootstrap(table, 1000, seed=3), 0, 1).first()
    se = spread(one_arm)[1] * math.sqrt(2)
    assert found.replicates == 1000 and abs(found.mean_diff) < 0.2 * se
    assert abs(found.lower + 1.96 * se) < 0.3 * se and abs(found.upper - 1.96 * se) < 0.3 * se
    assert 0.4 < found.share_positive < 0.6


def test_replicates_do_not_depend_on_partitions(spark):
    table = spark.createDataFrame(make_units(random.Random(4), [0, 1], range(50)), UNITS)
    once = resampling.poisson_bootstrap(table, 20, seed=5).collect()
    again = resampling.poisson_bootstrap(table.repartition(7), 20, seed=5).collect()
    assert sorted(once) == sorted(again)
