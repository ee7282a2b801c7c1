"""Values of the experiment and forecast jobs against plain Python over the same tables."""

import math
from collections import defaultdict
from hashlib import md5

import pytest

from pulseboard.plans import alerts, experiments, reports
from test_brute_force import _mann_whitney, _welch


def student_p(t, df, steps=4000):
    """Two-sided tail of Student's t by Simpson's rule."""
    norm = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    h = abs(t) / steps
    total = sum((1 if k in (0, steps) else 4 if k % 2 else 2)
                * (1 + (k * h) ** 2 / df) ** (-(df + 1) / 2) for k in range(steps + 1))
    return 1 - 2 * norm * total * h / 3


def expected(a, b):
    """Statistic and p-value of both tests."""
    t, df = _welch(a, b)
    u, z, _ = _mann_whitney(a, b)
    return {"welch": (t, student_p(t, df)), "mann_whitney": (u, math.erfc(z / math.sqrt(2)))}


def close(row, want):
    return (row.statistic, row.p_value) == (pytest.approx(want[0]), pytest.approx(want[1], abs=1e-6))


@pytest.fixture(scope="module")
def units(spark, root):
    """``(experiment, arm) -> [(user, likes, views)]``."""
    found = defaultdict(list)
    for r in experiments.experiment_units_all(spark, root).collect():
        found[r.experiment_id, r.exp_group].append((r.user_id, r.likes, r.views))
    return found


@pytest.fixture(scope="module")
def arms(spark, root):
    return {r.experiment_id: (r.control_group, r.treatment_group)
            for r in spark.read.parquet(f"{root}/experiments.parquet").collect()}


def ctrs(rows):
    return [likes / views for _, likes, views in rows if views]


def pooled(rows):
    return sum(r[1] for r in rows) / sum(r[2] for r in rows)


def smoothed(rows, alpha=5.0):
    return [(likes + alpha * pooled(rows)) / (views + alpha) for _, likes, views in rows]


def buckets(rows, count=50):
    sums = defaultdict(lambda: [0, 0])
    for user, likes, views in rows:
        bucket = int(md5(str(user).encode()).hexdigest()[:8], 16) % count
        sums[bucket][0] += likes
        sums[bucket][1] += views
    return [likes / views for likes, views in sums.values() if views]


def test_tests_of_every_experiment(spark, root, units, arms):
    found = experiments.ab_tests_by_experiment(spark, root).collect()
    assert len(found) == 2 * len(arms)
    for r in found:
        a, b = (ctrs(units[r.experiment_id, arm]) for arm in arms[r.experiment_id])
        assert (r.n_control, r.n_treatment) == (len(a), len(b))
        assert close(r, expected(a, b)[r.method])


def test_tests_of_one_experiment(spark, root, units, arms):
    samples = {name: [how(units[2, arm]) for arm in arms[2]]
               for name, how in (("ctr", ctrs), ("smoothed", smoothed), ("bucket", buckets))}
    found = {r.method: r for r in experiments.ab_test_job(spark, root).collect()}
    assert len(found) == 6
    for name, (a, b) in samples.items():
        for method, want in expected(a, b).items():
            assert close(found[f"{method}_{name}"], want)
    for job, name in ((experiments.smoothed_ctr_tests, "smoothed"), (experiments.bucket_tests, "bucket")):
        for r in job(spark, root).collect():
            assert close(r, expected(*samples[name])[r.method])


def test_linearized_likes_against_raw_ratios(spark, root, units, arms):
    for r in experiments.linearized_test_job(spark, root).collect():
        pair = [units[r.experiment_id, arm] for arm in arms[r.experiment_id]]
        share = pooled(pair[0])
        a, b = ([likes - share * views for _, likes, views in rows]
                if r.metric == "linearized_likes" else ctrs(rows) for rows in pair)
        t, df = _welch(a, b)
        assert (r.t, r.df) == (pytest.approx(t), pytest.approx(df))
        assert r.p_value == pytest.approx(student_p(t, df), abs=1e-6)


def test_approximate_audiences_stay_within_their_error(spark, root):
    exact = {(r.section, r.metric, r.date): r.value for r in reports.report_series(spark, root).collect()}
    approx = {r.date: r for r in reports.approx_daily_audience(spark, root).collect()}
    mau = {r.date: r for r in reports.approx_rolling_mau(spark, root).collect()}
    compared = 0
    for (section, metric, date), value in exact.items():
        if section == "monthly" and metric in ("feed_dau", "message_dau"):
            assert abs(approx[date][f"{metric}_approx"] - value) <= 0.06 * value + 1
            compared += 1
        if section == "monthly" and metric == "feed_stickiness":
            users = 100 * exact[section, "feed_dau", date] / value
            assert abs(mau[date].mau_approx - users) <= 0.06 * users + 1
    assert compared > 50


def test_forecast_view_and_backtest(spark, root):
    band = defaultdict(list)
    for r in alerts.forecast_band(spark, root, holdout=4).orderBy("ts").collect():
        band[r.metric].append(r)
    view = defaultdict(list)
    for r in alerts.forecast_view(spark, root).orderBy("ts").collect():
        view[r.metric].append(r)
    errors = defaultdict(list)
    for r in alerts.forecast_backtest_job(spark, root).orderBy("ts").collect():
        errors[r.metric].append(r)
    assert len(band) == len(view) == len(errors) == 6
    for metric, points in band.items():
        tail = points[-96:]
        assert [(r.ts, r.y) for r in view[metric]] == [(r.ts, r.y) for r in tail]
        assert [r.yhat is not None for r in view[metric]] == [r.is_holdout for r in tail]
        assert [r.yhat for r in view[metric][-4:]] == pytest.approx([r.yhat for r in points[-4:]])
        found = errors[metric]
        assert [r.e for r in found] == pytest.approx([r.y - r.yhat for r in points[-4:]])
        assert found[0].mae == pytest.approx(sum(abs(r.e) for r in found) / 4)
        assert found[0].mape == pytest.approx(
            sum(abs(round(100 * r.e / r.y, 2)) for r in found if r.y) / sum(bool(r.y) for r in found))
