"""Stored-table jobs: reruns replace instead of adding, and interrupted runs resume exactly."""

import datetime as dt
import uuid

import pytest
from pulseboard.operators import export
from pulseboard.plans import alerts, export as export_plans, reports
from pulseboard.session import shared_dir


def fresh(spark, name):
    return f"{shared_dir(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def test_outbox_gets_each_alert_once(spark, root):
    box = fresh(spark, "outbox")
    alerts.alert_messages(spark, root, outbox=box)
    alerts.alert_messages(spark, root, outbox=box)
    out = spark.read.parquet(box)
    assert out.count() == out.select("kind", "as_of").distinct().count()
    assert out.count() == alerts.alert_messages(spark, root, outbox=box).count()


def test_full_report_texts_go_to_the_outbox_in_order(spark, root):
    box = fresh(spark, "report-outbox")
    texts = reports.full_report_job(spark, root, outbox=box).collect()
    assert [t["section"] for t in sorted(texts, key=lambda r: r["section"])] == \
        ["feed", "feed_and_messages", "messages"]
    stored = spark.read.parquet(box).orderBy("kind").collect()
    assert [r["kind"].split(":")[1] for r in stored] == ["0", "1", "2"]
    feed_text = [t["text"] for t in texts if t["section"] == "feed"][0]
    assert feed_text.startswith("Report on feed 2025-07-15 (yesterday)/2025-07-09 (week ago)/"
                                "2025-06-16 (month ago):\nDAU: ")
    assert len(feed_text.split("\n")) == 5


# Made-up export lines for the test: a header in a shuffled order, escapes, a
# carriage return, NULL markers and several kinds of broken line.
HEADER = "time\tuser_id\tpost_id\taction\tgender\tage\tcountry\tcity\tos\tsource\texp_group"
LINES = [
    (1, 1, HEADER + "\r"),
    (1, 2, "2025-06-01 10:00:00\t7\t70\tview\t1\t30\tNorth\\tLand\tA\\\\B\tiOS\tads\t2\r"),
    (1, 3, "2025-06-01 10:00:01\t7\t70\t like\t\\N\t\\N\t\\N\tLine\\nTwo\tAndroid\torganic\t\\N\r"),
    (1, 4, "\r"),
    (1, 5, "2025-02-30 10:00:00\t7\t70\tview\t1\t30\tX\tY\tiOS\tads\t2\r"),
    (1, 6, "2025-06-01 10:00:00\tseven\t70\tview\t1\t30\tX\tY\tiOS\tads\t2\r"),
    (1, 7, "2025-06-01 10:00:00\t7\t70\tview\t1\t30\tX\tY\tiOS\tads\r"),
    (1, 8, "2025-06-01 10:00:00\t7\t70\tview\t1\t99999999999\tX\tY\tiOS\tads\t2\r"),
    (1, 9, "2025-06-01 10:00:00\t\\N\t70\tview\t1\t30\tX\tY\tiOS\tads\t2\r"),
    (2, 1, HEADER),
    (2, 2, "2025-06-02 11:00:00\t8\t80\tlike\t0\t22\tX\tY\tiOS\tads\t1"),
    (3, 1, HEADER),
    (3, 2, "2025-06-02 11:00:00\t8\t80\tlike\t0\t22\tX\tY\tiOS\tads\t1"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(b, n, text, dt.datetime(2025, 6, 3)) for b, n, text in LINES],
                                 "batch_id bigint, line_no int, line string, received_at timestamp")


def test_export_lines_are_typed_and_quarantined(spark, lines):
    parsed = {(r["batch_id"], r["line_no"]): r for r in export.parse_lines(lines).collect()}
    assert (1, 4) not in parsed
    good = parsed[(1, 2)]
    assert good["reason"] is None and good["user_id"] == 7 and good["exp_group"] == 2
    assert good["country"] == "North\tLand" and good["city"] == "A\\B"
    assert good["time"] == dt.datetime(2025, 6, 1, 10, 0, 0)
    nulls = parsed[(1, 3)]
    assert nulls["reason"] is None and nulls["action"] == " like"
    assert nulls["gender"] is None and nulls["country"] is None and nulls["city"] == "Line\nTwo"
    assert parsed[(1, 5)]["reason"] == "time"
    assert parsed[(1, 6)]["reason"] == "user_id"
    assert parsed[(1, 7)]["reason"] == "field_count"
    assert parsed[(1, 8)]["reason"] == "age"
    assert parsed[(1, 9)]["reason"] == "user_id"


@pytest.mark.parametrize("detector", ["forecast", "seasonal", "threshold", "iqr"])
def test_alert_job_detectors_share_one_shape(spark, root, detector):
    box = fresh(spark, f"alerts-{detector}")
    out = alerts.alert_job(spark, root, outbox=box, detector=detector)
    rows = out.collect()
    assert out.columns == ["metric", "ts", "current_value", "yhat", "yhat_lower", "yhat_upper",
                           "is_alert", "diff", "p", "text"]
    assert len({r["ts"] for r in rows}) == 1
    assert spark.read.parquet(box).count() == sum(1 for r in rows if r["is_alert"])
