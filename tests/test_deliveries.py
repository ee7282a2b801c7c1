"""Export batches are taken once each, without reading what earlier batches left; made-up lines."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from pulseboard.operators import export
from pulseboard.plans import export as plans
from pulseboard.sources import deliveries

HEADER = "user_id\tpost_id\taction\ttime\tgender\tage\tcountry\tcity\tos\tsource\texp_group"


def data(user, time="2025-06-02 11:00:00"):
    return f"{user}\t80\tlike\t{time}\t0\t22\tX\tY\tiOS\tads\t1"


@pytest.fixture
def deliver(spark):
    def make(batches):
        rows = [(batch, k + 1, line, dt.datetime(2025, 6, 3))
                for batch, lines in batches.items() for k, line in enumerate([HEADER, *lines])]
        return spark.createDataFrame(
            rows, "batch_id bigint, line_no int, line string, received_at timestamp")
    return make


def test_redelivered_batches_are_recorded_and_skipped(spark, deliver, tmp_path):
    typed = str(tmp_path / "typed")
    first = deliver({1: [data(7)], 2: [data(8), data(8)], 3: [data(8), data(8)]})
    for _ in range(2):
        assert plans.take_lines(first, typed, skip_repeats=True).count() == 3
    later = deliver({4: [data(7)], 5: [data(9)], 6: [data(9), data(8)]})
    rows = plans.take_lines(first.unionByName(later), typed, skip_repeats=True)
    assert {r.batch_id for r in rows.collect()} == {1, 2, 5, 6}
    repeats = deliveries.read_ledger(spark, typed).select("batch_id", "repeats_batch_id").collect()
    assert dict(repeats) == {1: None, 2: None, 3: 2, 4: 1, 5: None, 6: None}
    assert len(repeats) == 6


def test_only_partitions_of_new_batches_are_read(spark, deliver, tmp_path):
    typed, refused = str(tmp_path / "typed"), str(tmp_path / "refused")
    plans.take_lines(deliver({1: [data(7), "broken"], 2: [data(8)]}), typed, refused)
    for table in (typed, refused):
        for folder, _, files in os.walk(f"{table}/batch_id=1"):
            for name in files:  # deliberately corrupted for the test: reading it would fail
                with open(os.path.join(folder, name), "wb") as file:
                    file.write(b"no Parquet")
    plans.take_lines(deliver({1: [data(7), "broken"], 3: [data(9), "broken"]}), typed, refused)
    stored = deliveries.stored_keys(spark, typed, export.TYPED_DDL, [2, 3])
    assert rows_of_spark(stored) == [(2, 2), (3, 2)]
    with pytest.raises(Exception):
        plans.read_typed(spark, typed).collect()


def test_a_run_that_stopped_before_the_ledger_is_completed(spark, deliver, tmp_path):
    typed, lines = str(tmp_path / "typed"), deliver({1: [data(k) for k in range(5)]})
    half = export.valid_rows(export.parse_lines(lines)).where("line_no < 4")
    deliveries.append_batches(half, typed, [1])
    assert rows_of_spark(plans.take_lines(lines, typed).select("line_no")) == [
        (k,) for k in range(2, 7)]


def test_written_lines_are_ordered_files_that_read_back(spark, odd_root, tmp_path):
    path = str(tmp_path / "lines")
    for _ in range(2):  # a rerun replaces the lines
        lines = plans.feed_export_write_job(spark, odd_root, path)
    feed = spark.read.parquet(f"{odd_root}/feed_actions.parquet")
    back = export.parse_lines(lines.select(
        F.datediff("batch_date", F.lit("2025-01-01")).cast("long").alias("batch_id"),
        F.col("line_no").cast("int").alias("line_no"), "line"))
    assert back.where("reason is not null").count() == 0
    assert rows_of_spark(back.select(*export.EXPORT_FIELDS)) == rows_of_spark(
        feed.withColumn("time", F.date_trunc("second", "time")).select(*export.EXPORT_FIELDS))
    day = "2025-06-10"
    written = []
    for name in sorted(os.listdir(f"{path}/batch_date={day}")):
        if name.startswith("part-"):
            with open(f"{path}/batch_date={day}/{name}", newline="\n") as file:
                written += file.read().split("\n")[:-1]
    expected = lines.where(F.col("batch_date") == day).orderBy("line_no").collect()
    assert written == [r.line for r in expected]
