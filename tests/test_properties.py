"""Laws that hold for any input, checked on small generated logs with dirty values."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pulseboard.operators import audience

D0 = dt.date(2025, 6, 1)
ACTIONS = ["view", "like", " View", "LIKE\t", None, "share"]

feed_rows = st.lists(
    st.tuples(st.integers(1, 8), st.sampled_from(ACTIONS), st.integers(0, 9), st.integers(0, 23),
              st.sampled_from([0, 1, None]), st.sampled_from(["iOS", "Android", None])),
    min_size=1, max_size=60)
message_rows = st.lists(
    st.tuples(st.integers(1, 10), st.one_of(st.none(), st.integers(1, 10)), st.integers(0, 9)),
    min_size=0, max_size=40)

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def frames(spark, feed, messages):
    f = spark.createDataFrame(
        [(u, a, dt.datetime(2025, 6, 1 + d, h), g, 20 + u, o) for u, a, d, h, g, o in feed],
        "user_id bigint, action string, time timestamp, gender int, age int, os string")
    m = spark.createDataFrame(
        [(s, r, dt.datetime(2025, 6, 1 + d, 12)) for s, r, d in messages],
        "user_id bigint, receiver_id bigint, time timestamp")
    return f, m


@SETTINGS
@given(feed=feed_rows, messages=message_rows)
def test_overlap_splits_daily_audience(spark, feed, messages):
    f, m = frames(spark, feed, messages)
    last = D0 + dt.timedelta(days=9)
    dau = {r["date"]: r["DAU"] for r in audience.feed_daily(f, D0, last).collect()}
    split = {r["date"]: r["dau_both"] + r["dau_feed_only"]
             for r in audience.product_overlap(f, m, D0, last).collect()}
    assert split == dau


@SETTINGS
@given(feed=feed_rows)
def test_mau_bounds_dau_and_matches_sets(spark, feed):
    f, _ = frames(spark, feed, [])
    last = D0 + dt.timedelta(days=9)
    got = audience.rolling_active_users(audience.user_days(f, D0 - dt.timedelta(days=2), last),
                                        D0, last, 3).collect()
    days = {}
    for u, _, d, *_ in feed:
        days.setdefault(d, set()).add(u)
    for r in got:
        d = (r["date"] - D0).days
        assert r["DAU"] <= r["MAU"]
        assert r["MAU"] == len(set().union(*[days.get(d - k, set()) for k in range(3)]))
