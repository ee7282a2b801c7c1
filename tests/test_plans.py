"""Physical plans: time filters reach the scan, scans are pruned, Python stays out of the hot path."""

import contextlib
import datetime as dt
import io
import re

import pytest

from pulseboard.functions.columns import on_days
from pulseboard.plans import  experiments


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scattered_days_are_pruned_as_runs(spark, root):
    feed = spark.read.parquet(f"{root}/feed_actions.parquet")
    days = [dt.date(2025, 6, 2), dt.date(2025, 7, 1), dt.date(2025, 6, 3)]
    rows = feed.where(on_days("time", days)).select("time")
    pushed = re.search(r"PushedFilters: (.*)", plan_of(rows)).group(1)
    assert pushed.count("GreaterThanOrEqual(time") == 2 and "2025-06-04" in pushed
    assert {r.time.date() for r in rows.collect()} == set(days)
    assert feed.where(on_days("time", [])).count() == 0
