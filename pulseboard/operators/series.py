"""Intraday metric series: feed and messenger metrics per closed time bucket.

The wide series has one row per bucket; ``long_series`` unpivots it to
``(metric, ts, value)`` rows, the shape every detector consumes. A series
holds one row per bucket whatever the event volume, so detectors work on a
table whose size depends on the time range, not on the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.columns import (as_timestamp, floor_time, hour_minute, is_like, is_view,
                                          ratio, ts_lit)

METRICS = ["DAU_feed", "likes", "views", "CTR", "DAU_messages", "messages_sent"]
SERIES_COLUMNS = ["ts", "date", "hm", *METRICS]


def series_range(now: dt.datetime, days: int = 14, bucket_seconds: int = 900):
    """``[start, end)`` of the closed buckets: from midnight ``days`` before ``now``'s date
    to the start of the bucket holding ``now`` (that open bucket is left out)."""
    now = as_timestamp(now)
    start = dt.datetime(now.year, now.month, now.day) - dt.timedelta(days=days)
    epoch = dt.datetime(1970, 1, 1)
    seconds = int((now - epoch).total_seconds() // bucket_seconds) * bucket_seconds
    end = epoch + dt.timedelta(seconds=seconds)
    return start, end


def feed_buckets(feed: DataFrame, start: dt.datetime, end: dt.datetime,
                 bucket_seconds: int = 900) -> DataFrame:
    """Per bucket: distinct feed users, likes and views."""
    return (feed.filter((F.col("time") >= ts_lit(start)) & (F.col("time") < ts_lit(end)))
            .groupBy(floor_time("time", bucket_seconds).alias("ts"))
            .agg(F.count_distinct("user_id").alias("DAU_feed"),
                 F.count_if(is_like()).alias("likes"),
                 F.count_if(is_view()).alias("views")))


def message_buckets(messages: DataFrame, start: dt.datetime, end: dt.datetime,
                    bucket_seconds: int = 900) -> DataFrame:
    """Per bucket: distinct senders and message rows."""
    return (messages.filter((F.col("time") >= ts_lit(start)) & (F.col("time") < ts_lit(end)))
            .groupBy(floor_time("time", bucket_seconds).alias("ts"))
            .agg(F.count_distinct("user_id").alias("DAU_messages"),
                 F.count(F.lit(1)).alias("messages_sent")))


def _finish(df: DataFrame) -> DataFrame:
    return (df.withColumn("CTR", ratio("likes", "views"))
            .withColumn("date", F.to_date("ts"))
            .withColumn("hm", hour_minute("ts"))
            .select(*SERIES_COLUMNS))


def metric_series(feed: DataFrame, messages: DataFrame, now: dt.datetime, days: int = 14,
                  bucket_seconds: int = 900) -> DataFrame:
    """Closed buckets of the last ``days`` days that have both feed and message rows.

    The two per-bucket aggregates are tiny, so their inner join is cheap; a
    bucket where either product is silent is dropped (see
    ``metric_series_filled`` for a gapless series).
    """
    start, end = series_range(now, days, bucket_seconds)
    joined = feed_buckets(feed, start, end, bucket_seconds).join(
        message_buckets(messages, start, end, bucket_seconds), "ts", "inner")
    return _finish(joined)


def bucket_spine(spark: SparkSession, start: dt.datetime, end: dt.datetime,
                 bucket_seconds: int = 900) -> DataFrame:
    """Every bucket start in ``[start, end)``, generated from the range alone."""
    count = max(0, int((end - start).total_seconds() // bucket_seconds))
    return spark.range(count).select(
        F.timestamp_seconds(F.lit(int((start - dt.datetime(1970, 1, 1)).total_seconds()))
                            + F.col("id") * F.lit(bucket_seconds)).alias("ts"))


def metric_series_filled(feed: DataFrame, messages: DataFrame, now: dt.datetime, days: int = 14,
                         bucket_seconds: int = 900) -> DataFrame:
    """Every closed bucket of the range, with zero counts where a product had no rows."""
    start, end = series_range(now, days, bucket_seconds)
    spine = bucket_spine(feed.sparkSession, start, end, bucket_seconds)
    joined = (spine.join(feed_buckets(feed, start, end, bucket_seconds), "ts", "left")
              .join(message_buckets(messages, start, end, bucket_seconds), "ts", "left")
              .na.fill(0, ["DAU_feed", "likes", "views", "DAU_messages", "messages_sent"]))
    return _finish(joined)


def long_series(series: DataFrame, metrics=METRICS) -> DataFrame:
    """Unpivot a wide series to ``(metric, ts, hm, value)`` with values as doubles."""
    wide = series.select("ts", "hm", *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(["ts", "hm"], list(metrics), "metric", "value") \
        .select("metric", "ts", "hm", "value")
