"""Forecast bands on a planted seasonal series: the spike alerts, normal points mostly fit."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from pulseboard.operators import anomaly, forecast


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up series for the test: 15 days of 15-minute points with a trend, a
    # daily cycle and noise, and a final point far above its usual level.
    rng = random.Random(12)
    start = dt.datetime(2025, 6, 1)
    rows = []
    count = 15 * 96
    for k in range(count):
        t = start + dt.timedelta(minutes=15 * k)
        value = 200 + 0.02 * k + 40 * math.sin(2 * math.pi * k / 96) + rng.gauss(0, 5)
        if k == count - 1:
            value += 120
        rows.append(("views", t, t.strftime("%H:%M"), value))
    return spark.createDataFrame(rows, "metric string, ts timestamp, hm string, value double")


def coverage(rows, lower, upper):
    inside = [r for r in rows if r[lower] <= r["y"] <= r[upper]]
    return len(inside) / len(rows)


def test_forecast_band_flags_the_spike_and_covers_about_80_percent(spark, planted):
    band = forecast.forecast_band(planted, holdout=1)
    verdict = anomaly.band_verdicts(band, planted, "yhat_lower", "yhat_upper").first()
    assert verdict["is_alert"] is True and verdict["y"] > verdict["yhat_upper"]
    fitted = band.filter(~F.col("is_holdout")).collect()
    assert 0.72 <= coverage(fitted, "yhat_lower", "yhat_upper") <= 0.88


def test_seasonal_baseline_flags_the_spike_and_covers_about_80_percent(spark, planted):
    baseline = anomaly.seasonal_baseline(planted, holdout=1)
    verdict = anomaly.seasonal_alerts(baseline, planted).first()
    assert verdict["is_alert"] is True
    fitted = baseline.filter(~F.col("is_holdout")).collect()
    assert 0.72 <= coverage(fitted, "lower", "upper") <= 0.88


def test_forecast_errors_are_small_on_normal_points(spark, planted):
    band = forecast.forecast_band(planted.filter(F.col("ts") < dt.datetime(2025, 6, 15, 23, 45)),
                                  holdout=8)
    errors = forecast.forecast_errors(band).filter("is_holdout").first()
    assert errors["mae"] < 15 and errors["mape"] < 8


def test_a_short_series_keeps_its_points_with_a_null_band(spark, planted):
    short = planted.filter(F.col("ts") < dt.datetime(2025, 6, 1, 5)).withColumn("metric", F.lit("new"))
    long = planted.unionByName(short)
    band = forecast.forecast_band(long)
    rows = band.filter("metric = 'new'").collect()
    assert len(rows) == 20 and {(r["yhat"], r["yhat_lower"], r["yhat_upper"]) for r in rows} == \
        {(None, None, None)}
    verdicts = anomaly.band_verdicts(band, long, "yhat_lower", "yhat_upper").collect()
    assert {r["metric"]: r["is_alert"] for r in verdicts} == {"views": True, "new": False}
