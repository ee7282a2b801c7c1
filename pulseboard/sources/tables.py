"""Readers for the event logs and the experiment table.

Tables live under one folder as ``<folder>/<name>.parquet``. Readers return lazy
DataFrames; column pruning and the time filters of each operator reach the
Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.session import ensure_utc

FEED = "feed_actions"
MESSAGES = "message_actions"
EXPERIMENTS = "experiments"
EXPORT_LINES = "feed_export_lines"

FEED_COLUMNS = ["user_id", "post_id", "action", "time", "gender", "age", "country", "city",
                "os", "source", "exp_group", "inserted_at"]
MESSAGE_COLUMNS = ["user_id", "receiver_id", "time", "gender", "age", "country", "city", "os",
                   "source", "exp_group", "inserted_at"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(root, name))


def feed_actions(spark: SparkSession, root: str) -> DataFrame:
    """One row per view or like: ``user_id, post_id, action, time, dimensions, inserted_at``."""
    return read_table(spark, root, FEED)


def message_actions(spark: SparkSession, root: str) -> DataFrame:
    """One row per message: ``user_id`` (sender), ``receiver_id``, ``time``, sender dimensions."""
    return read_table(spark, root, MESSAGES)


def experiments(spark: SparkSession, root: str) -> DataFrame:
    """One row per experiment: period, the two arms compared, control and treatment arm."""
    return read_table(spark, root, EXPERIMENTS)


def export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of delivered tab-separated feed export batches."""
    return read_table(spark, root, EXPORT_LINES)


def experiment_row(experiments_df: DataFrame, experiment_id: int) -> dict:
    """Parameters of one experiment (its period and arms) as plain values.

    Reads a single row of the small experiment table; the period then becomes a
    literal filter that prunes the event scan.
    """
    rows = experiments_df.filter(F.col("experiment_id") == F.lit(experiment_id)).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"experiment {experiment_id} not found exactly once")
    row = rows[0].asDict()
    row["exp_groups"] = list(row["exp_groups"] or [])
    return row


def time_span(df: DataFrame, column: str = "time") -> tuple:
    """``(first_day, last_day)`` of a timestamp column: one aggregated row."""
    row = df.agg(F.min(F.to_date(column)).alias("lo"), F.max(F.to_date(column)).alias("hi")).first()
    return row["lo"], row["hi"]
