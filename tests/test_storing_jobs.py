"""Storing jobs keep no stale rows and miss no late ones; tests over small made-up logs."""

import datetime as dt
import os

import pytest
from pulseboard.sources import sinks

DAY = dt.date(2025, 7, 14)


@pytest.fixture
def logs(spark, root, tmp_path):
    """Copies of both logs that a test may replace."""
    def write(keep):
        folder = str(tmp_path / f"logs-{len(os.listdir(tmp_path))}")
        for name in ("feed_actions", "message_actions"):
            (spark.read.parquet(f"{root}/{name}.parquet").where(keep)
             .write.parquet(f"{folder}/{name}.parquet"))
        return folder
    return write


def test_since_is_read_back_as_recorded(spark, tmp_path):
    moment = dt.datetime(2025, 7, 1, 12)
    micros = int((moment - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    sinks.record_since(spark, str(tmp_path / "since"), micros)
    assert sinks.read_since(spark, str(tmp_path / "since")) == moment
