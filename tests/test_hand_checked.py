"""Small hand-checked cases: each input is built here and the expected numbers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseboard.operators import anomaly, audience, experiments
from pulseboard.operators.series import long_series

D0 = dt.date(2025, 6, 1)


def ts(day, hour=12, minute=0):
    return dt.datetime(2025, 6, 1, hour, minute) + dt.timedelta(days=day)


def samples(spark, a, b):
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b]
    return spark.createDataFrame(rows, "sample string, value double")


def units(spark, rows):
    df = spark.createDataFrame(rows, "exp_group int, user_id bigint, likes bigint, views bigint")
    return df.withColumn("ctr", F.try_divide(F.col("likes").cast("double"), F.col("views")))


def test_smoothed_ctr(spark):
    u = units(spark, [(0, 1, 1, 4), (0, 2, 3, 6), (1, 3, 2, 5), (1, 4, 4, 5)])
    got = {r["user_id"]: r["smoothed_ctr"] for r in experiments.smoothed_ctr(u, 5).collect()}
    assert got[1] == pytest.approx(3 / 9) and got[2] == pytest.approx(5 / 11)
    assert got[3] == pytest.approx(0.5) and got[4] == pytest.approx(0.7)


def test_smoothed_ctr_without_views_is_pooled(spark):
    u = units(spark, [(0, 1, 1, 4), (0, 2, 0, 0)])
    got = {r["user_id"]: r["smoothed_ctr"] for r in experiments.smoothed_ctr(u, 5).collect()}
    assert got[2] == pytest.approx(0.25)


def test_linearized_likes(spark):
    u = units(spark, [(0, 1, 1, 4), (0, 2, 3, 6), (1, 3, 2, 5), (1, 4, 4, 5)])
    got = {r["user_id"]: r["linearized_likes"]
           for r in experiments.linearized_likes(u, 0).collect()}
    assert [got[k] for k in (1, 2, 3, 4)] == pytest.approx([-0.6, 0.6, 0.0, 2.0])
    assert got[1] + got[2] == pytest.approx(0.0)


def test_bucket_quantile_takes_floor_position(spark):
    # One bucket: ten users whose CTRs are 0.1 .. 1.0; position floor(0.9 * 10) = 9 holds 1.0.
    u = units(spark, [(0, k, k, 10) for k in range(1, 11)])
    r = experiments.bucket_metrics(u, buckets=1).first()
    assert r["ctr9"] == pytest.approx(1.0) and r["users"] == 10


def feed(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, action string, time timestamp, "
                                       "gender int, age int, os string, exp_group int")


def test_rolling_mau_expires_after_window(spark):
    base = dt.datetime(2025, 6, 1, 10)
    rows = [(1, "view", base, 0, 20, "iOS", 0),
            (2, "view", base + dt.timedelta(days=29), 0, 20, "iOS", 0),
            (2, "view", base + dt.timedelta(days=30), 0, 20, "iOS", 0)]
    active = audience.active_days(feed(spark, rows), D0, D0 + dt.timedelta(days=30))
    got = {r["date"]: r["MAU"] for r in
           audience.rolling_active_users(active, D0, D0 + dt.timedelta(days=30), 30).collect()}
    assert got[D0 + dt.timedelta(days=29)] == 2
    assert got[D0 + dt.timedelta(days=30)] == 1


def messages(spark, rows):
    return spark.createDataFrame(
        [(s, r, dt.datetime(2025, 6, 1, 12), 20 + s) for s, r in rows],
        "user_id bigint, receiver_id bigint, time timestamp, age int")


def test_feed_user_whose_only_message_is_later_counts_as_both(spark):
    f = feed(spark, [(5, "view", dt.datetime(2025, 6, 1, 9), 0, 20, "iOS", 0)])
    m = messages(spark, [(5, 6)]).withColumn("time", F.lit(dt.datetime(2025, 6, 20, 9)))
    got = audience.product_overlap(f, m, D0, D0).first()
    assert (got["dau_both"], got["dau_feed_only"]) == (1, 0)


def series_rows(spark, values):
    rows = [(t, t.strftime("%H:%M"), float(v)) for t, v in values]
    wide = spark.createDataFrame(rows, "ts timestamp, hm string, DAU_feed double")
    return long_series(wide, ["DAU_feed"])


@pytest.mark.parametrize("now,expected_diff,alert", [(140, 0.285714, False), (150, 0.333333, True),
                                                     (0, 1.0, True)])
def test_day_over_day_threshold(spark, now, expected_diff, alert):
    s = series_rows(spark, [(ts(0), 100), (ts(1), now)])
    r = anomaly.anomaly_threshold(s, 0.3, latest_only=True).first()
    assert r["diff"] == pytest.approx(expected_diff, abs=1e-6)
    assert r["is_alert"] is alert


def test_day_over_day_missing_or_zero(spark):
    missing = anomaly.anomaly_threshold(series_rows(spark, [(ts(1), 5)]), 0.3, True).first()
    assert missing["diff"] is None and missing["is_alert"] is False
    zero = anomaly.anomaly_threshold(series_rows(spark, [(ts(0), 0), (ts(1), 0)]), 0.3, True).first()
    assert zero["diff"] is None and zero["is_alert"] is False


def test_iqr_band(spark):
    yesterday = [(ts(0, 12, 0) + dt.timedelta(minutes=15 * k), 96 + (k + 4)) for k in range(-4, 5)]
    for current, alert in ((102, False), (103, True)):
        s = series_rows(spark, yesterday + [(ts(1, 12, 0), current)])
        r = (anomaly.anomaly_iqr(s).filter(F.col("ts") == F.lit(ts(1, 12, 0))).first())
        assert r["lower"] == pytest.approx(97.6) and r["upper"] == pytest.approx(102.4)
        assert r["is_alert"] is alert


def test_period_comparison_anchors_can_move(spark, root):
    from pulseboard.operators import reports
    from pulseboard.sources import tables
    feed, messages = tables.feed_actions(spark, root), tables.message_actions(spark, root)
    as_of = dt.date(2025, 7, 16)
    moved = reports.period_comparison(feed, messages, as_of, offsets=(0, 6, 30))
    dates = {r["anchor"]: r["date"] for r in moved.collect()}
    assert dates == {"yesterday": as_of, "week_ago": as_of - dt.timedelta(days=6),
                     "month_ago": as_of - dt.timedelta(days=30)}
    usual = {(r["metric"], r["anchor"]): r["value"]
             for r in reports.period_comparison(feed, messages, as_of).collect()}
    shifted = {(r["metric"], r["anchor"]): r["value"] for r in moved.collect()}
    assert shifted[("feed_dau", "month_ago")] == usual[("feed_dau", "month_ago")]
