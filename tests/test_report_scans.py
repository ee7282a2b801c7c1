"""Reports read each log once, and cope with weeks without rows."""

import datetime as dt

import pytest

from pulseboard.plans import reports
from test_plans import plan_of


@pytest.mark.parametrize("name", ["period_comparison", "report_series"])
def test_each_log_is_scanned_once(spark, root, name):
    schemas = [line.split("ReadSchema: ")[1] for line in
               plan_of(getattr(reports, name)(spark, root)).splitlines() if "ReadSchema" in line]
    feed = [schema for schema in schemas if "action" in schema]
    senders_of_all_time = [schema for schema in schemas if schema == "struct<user_id:bigint>"]
    assert len(feed) == len(senders_of_all_time) == 1 and len(schemas) == 3, schemas


def test_a_week_without_rows_gives_no_report(spark, root, tmp_path):
    box, store = str(tmp_path / "outbox"), str(tmp_path / "series")
    empty = dt.date(2020, 1, 1)
    assert reports.feed_report_daily_job(spark, root, empty, box, store).count() == 0
    assert spark.read.parquet(box).count() == 0


def test_a_rerun_forgets_rows_that_are_gone(spark, root, tmp_path):
    box, store, day = str(tmp_path / "outbox"), str(tmp_path / "series"), dt.date(2025, 7, 1)
    assert reports.feed_report_daily_job(spark, root, day, box, store).count() == 7
    spark.read.parquet(f"{root}/feed_actions.parquet").where("time >= '2025-07-05'").write.parquet(
        str(tmp_path / "logs" / "feed_actions.parquet"))
    later = reports.feed_report_daily_job(spark, str(tmp_path / "logs"), day, box, store)
    assert later.count() == 0 and spark.read.parquet(box).count() == 1
