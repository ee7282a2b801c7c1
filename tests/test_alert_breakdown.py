"""Alert breakdowns and the four detectors side by side, on logs with a planted drop."""

import datetime as dt
from collections import defaultdict

import pytest

from pulseboard.plans import alerts

QUIET = dt.datetime(2025, 7, 10, 12, 7)


def test_shares_of_each_dimension_add_up(spark, root):
    totals = defaultdict(float)
    rows = alerts.alert_breakdown_job(spark, root, threshold=0.0).collect()
    for r in rows:
        assert r.change is None or r.change == r.current_value - r.day_ago_value
        if r.metric in ("likes", "views", "messages_sent"):
            totals[r.metric, r.dimension] += r.share
        if r.metric == "CTR":
            assert r.share is None
    assert {metric for metric, _ in totals} >= {"likes", "views"} and len(rows) > 50
    assert all(total == pytest.approx(1) for total in totals.values())


def test_no_alert_gives_no_rows(spark, root):
    found = alerts.alert_breakdown_job(spark, root, QUIET, threshold=1.0)
    assert found.count() == 0 and found.columns[-1] == "share"


@pytest.mark.parametrize("detector", ["forecast", "seasonal", "threshold", "iqr"])
def test_detectors_agree_with_their_own_jobs(spark, root, tmp_path, detector):
    box = str(tmp_path / "outbox")
    for _ in range(2):
        found = alerts.alert_job_by_detector(spark, root, detector=detector, outbox=box).collect()
    assert len({r.metric for r in found}) == len(found) == 6
    alone = {
        "threshold": alerts.anomaly_threshold(spark, root, latest_only=True),
        "iqr": alerts.anomaly.latest(alerts.anomaly_iqr(spark, root)),
        "seasonal": alerts.seasonal_alerts(spark, root),
        "forecast": alerts.anomaly_forecast(spark, root)}[detector].collect()
    assert {r.metric: r.is_alert for r in found} == {r.metric: r.is_alert for r in alone}
    for r in found:
        assert r.is_alert == r[f"{detector}_alert"] == (r.text is not None)
        with_error = detector in ("forecast", "seasonal") and r.current_value
        assert (r.forecast_error is not None) == bool(with_error)
        if r.text and with_error:
            assert r.text.endswith(f"\nrelative forecast error {r.forecast_error:.2f}%")
    assert spark.read.parquet(box).count() == sum(r.is_alert for r in found)
