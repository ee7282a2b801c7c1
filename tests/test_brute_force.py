"""Operators checked against plain-Python computations of the same definitions."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from pulseboard.operators import audience, experiments, resampling
from pulseboard.operators.anomaly import alert_backfill
from pulseboard.functions.random import uniform
from pulseboard.functions.stats import Z_80


def test_rolling_mau_equals_range_count(spark):
    rng = random.Random(7)
    start = dt.datetime(2025, 6, 1)
    rows = [(rng.randint(1, 40), "view", start + dt.timedelta(hours=rng.randint(0, 24 * 20)), 0, 1,
             "iOS", 0) for _ in range(400)]
    feed = spark.createDataFrame(rows, "user_id bigint, action string, time timestamp, gender int, "
                                       "age int, os string, exp_group int")
    first, last = dt.date(2025, 6, 1), dt.date(2025, 6, 21)
    for window in (1, 3, 7):
        active = audience.active_days(feed, first - dt.timedelta(days=window), last)
        got = {r["date"]: (r["DAU"], r["MAU"])
               for r in audience.rolling_active_users(active, first, last, window).collect()}
        days = {}
        for u, _, t, *_ in rows:
            days.setdefault(t.date(), set()).add(u)
        for d, users in days.items():
            if not first <= d <= last:
                continue
            mau = set().union(*[days.get(d - dt.timedelta(days=k), set()) for k in range(window)])
            assert got[d] == (len(users), len(mau))


def _midranks(values):
    order = sorted(values)
    ranks = {}
    i = 0
    while i < len(order):
        j = i
        while j < len(order) and order[j] == order[i]:
            j += 1
        ranks[order[i]] = (i + 1 + j) / 2.0
        i = j
    return ranks


def _mann_whitney(a, b):
    ranks = _midranks(a + b)
    u = sum(ranks[x] for x in a) - len(a) * (len(a) + 1) / 2
    n = len(a) + len(b)
    counts = {}
    for x in a + b:
        counts[x] = counts.get(x, 0) + 1
    tie = sum(c ** 3 - c for c in counts.values())
    sigma = math.sqrt(len(a) * len(b) / 12 * (n + 1 - tie / (n * (n - 1))))
    z = (abs(u - len(a) * len(b) / 2) - 0.5) / sigma
    return u, z, min(1.0, math.erfc(z / math.sqrt(2)))


def _welch(a, b):
    ma, mb = sum(a) / len(a), sum(b) / len(b)
    va = sum((x - ma) ** 2 for x in a) / (len(a) - 1) / len(a)
    vb = sum((x - mb) ** 2 for x in b) / (len(b) - 1) / len(b)
    t = (ma - mb) / math.sqrt(va + vb)
    df = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
    return t, df


def _units(spark, n_users=400, seed=5):
    rng = random.Random(seed)
    rows = []
    for user in range(n_users):
        views = rng.randint(0, 30)
        rows.append((user % 2, user, rng.randint(0, views), views))
    df = spark.createDataFrame(rows, "exp_group int, user_id bigint, likes bigint, views bigint")
    return df.withColumn("ctr", F.try_divide(F.col("likes").cast("double"), F.col("views"))), rows


def test_bootstrap_is_centred_and_spread_like_the_delta_method(spark):
    units, rows = _units(spark)
    reps = resampling.poisson_bootstrap(units, n=500, seed=3)
    for arm in (0, 1):
        arm_rows = [r for r in rows if r[0] == arm]
        likes, views = sum(r[2] for r in arm_rows), sum(r[3] for r in arm_rows)
        g = likes / views
        s_expected = math.sqrt(sum((r[2] - g * r[3]) ** 2 for r in arm_rows)) / views
        stats = reps.filter(F.col("exp_group") == arm).agg(F.avg("ctr"), F.stddev("ctr")).first()
        mean, s = stats[0], stats[1]
        assert abs(mean - g) <= 4 * s / math.sqrt(500) + 0.01 * g
        assert abs(s - s_expected) <= 0.15 * s_expected


def test_bootstrap_does_not_depend_on_partitioning(spark):
    units, _ = _units(spark)
    one = resampling.poisson_bootstrap(units.repartition(1), n=50, seed=9).orderBy(
        "exp_group", "replicate").collect()
    many = resampling.poisson_bootstrap(units.repartition(7, "user_id"), n=50, seed=9).orderBy(
        "exp_group", "replicate").collect()
    assert one == many


def test_aa_resample_draws_exact_subsamples(spark):
    units, rows = _units(spark)
    out = resampling.aa_resample(units, 0, 1, n=200, size=60, seed=4)
    got = out.collect()
    assert len(got) == 200
    assert all(r["n_a"] == 60 and r["n_b"] == 60 for r in got)
    for r in got[:20]:
        v = r["var_a"] / 60 + r["var_b"] / 60
        assert r["t"] == pytest.approx((r["mean_a"] - r["mean_b"]) / math.sqrt(v), rel=1e-9)
    with pytest.raises(ValueError):
        resampling.aa_resample(units, 0, 1, n=5, size=1000, seed=4)


def test_aa_false_positive_rate_is_calibrated(spark):
    # Two arms drawn from one distribution and subsamples of a small share of
    # each arm: about 5% of replicates reject at the 5% level.
    rows = [(u % 2, u, 0, 1) for u in range(20000)]
    df = spark.createDataFrame(rows, "exp_group int, user_id bigint, likes bigint, views bigint")
    df = df.withColumn("ctr", uniform(99, "user_id"))
    p = resampling.aa_resample(df, 0, 1, n=2000, size=200, seed=8)
    rate = resampling.false_positive_rate(p).first()["false_positive_pct"]
    assert 3.0 <= rate <= 7.0


def test_bucket_quantile_matches_sorted_position(spark):
    units, rows = _units(spark)
    got = {(r["exp_group"], r["bucket"]): r for r in experiments.bucket_metrics(units, 5).collect()}
    import hashlib
    buckets = {}
    for arm, user, likes, views in rows:
        b = int(hashlib.md5(str(user).encode()).hexdigest()[:8], 16) % 5
        buckets.setdefault((arm, b), []).append(likes / views if views else None)
    for key, values in buckets.items():
        present = sorted(v for v in values if v is not None)
        expected = present[min(int(math.floor(0.9 * len(present))), len(present) - 1)]
        assert got[key]["ctr9"] == pytest.approx(expected)
        assert got[key]["users"] == len(values)


def test_alert_backfill_matches_direct_refit(spark):
    rng = random.Random(3)
    start = dt.datetime(2025, 6, 1)
    points = []
    for k in range(96 * 6):
        t = start + dt.timedelta(minutes=15 * k)
        if rng.random() < 0.1:
            continue
        points.append((t, 50 + 0.01 * k + 10 * math.sin(2 * math.pi * k / 96) + rng.gauss(0, 2)))
    rows = [("m", t, t.strftime("%H:%M"), v) for t, v in points]
    long = spark.createDataFrame(rows, "metric string, ts timestamp, hm string, value double")
    lo, hi = start + dt.timedelta(days=2), start + dt.timedelta(days=6)
    got = {r["ts"]: r for r in alert_backfill(long, lo, hi, train_days=2).collect()}
    epoch = dt.datetime(1970, 1, 1)
    checked = 0
    for t, v in points:
        if not lo <= t < hi:
            continue
        train = [(p, y) for p, y in points if t - dt.timedelta(days=2) <= p < t]
        xs = [(p - epoch).total_seconds() for p, _ in train]
        ys = [y for _, y in train]
        xm, ym = sum(xs) / len(xs), sum(ys) / len(ys)
        b = sum((x - xm) * (y - ym) for x, y in zip(xs, ys)) / sum((x - xm) ** 2 for x in xs)
        a = ym - b * xm
        groups = {}
        for (p, y), x in zip(train, xs):
            groups.setdefault(p.strftime("%H:%M"), []).append(y - a - b * x)
        prof = {h: sum(r) / len(r) for h, r in groups.items()}
        fitted = [a + b * x + prof[p.strftime("%H:%M")] for (p, _), x in zip(train, xs)]
        res = [y - f for y, f in zip(ys, fitted)]
        sd = math.sqrt(sum((r - sum(res) / len(res)) ** 2 for r in res) / (len(res) - 1))
        yhat = a + b * (t - epoch).total_seconds() + prof.get(t.strftime("%H:%M"), 0.0)
        row = got[t]
        assert row["yhat"] == pytest.approx(yhat, rel=1e-6)
        assert row["upper"] - row["yhat"] == pytest.approx(Z_80 * sd, rel=1e-6)
        checked += 1
    assert checked == len(got)


def test_global_rank_is_dense_and_ignores_partitioning(spark):
    units, rows = _units(spark)
    pool = units.select("exp_group", "user_id")
    one = {(r["exp_group"], r["user_id"]): r["rank"]
           for r in resampling.global_rank(pool.repartition(1), "exp_group", 5).collect()}
    many = {(r["exp_group"], r["user_id"]): r["rank"]
            for r in resampling.global_rank(pool.repartition(6), "exp_group", 5, 3).collect()}
    assert one == many
    for arm in (0, 1):
        ranks = sorted(v for (g, _), v in one.items() if g == arm)
        assert ranks == list(range(len(ranks)))


@pytest.mark.parametrize("accuracy", [10000, 1])
def test_exact_quantile_matches_sorted_position(spark, accuracy):
    rng = random.Random(17)
    rows = []
    for g in range(4):
        size = [3, 40, 500, 2000][g]
        # Group 3 holds most rows and one value repeated for a third of them.
        rows += [(g, float(rng.randint(0, 50)) if g != 3 or k % 3 else 7.0) for k in range(size)]
    rows += [(4, None)]
    df = spark.createDataFrame(rows, "g int, value double")
    got = {r["g"]: r for r in experiments.exact_quantile(df, ["g"], 0.9,
                                                         accuracy=accuracy).collect()}
    assert 4 not in got
    for g in range(4):
        values = sorted(v for gg, v in rows if gg == g)
        k = min(int(math.floor(0.9 * len(values))), len(values) - 1)
        assert got[g]["quantile"] == values[k] and got[g]["m"] == len(values)
