"""Which user groups moved behind a change of a metric between two time buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.columns import is_like, is_view, ratio, ts_lit
from pulseboard.operators.audience import stack_dimensions

DIMENSIONS = ["os", "gender", "age", "country", "city", "source", "exp_group"]


def _in_bucket(start: dt.datetime, seconds: int) -> Column:
    end = start + dt.timedelta(seconds=seconds)
    return (F.col("time") >= ts_lit(start)) & (F.col("time") < ts_lit(end))


def group_counts(events: DataFrame, now: dt.datetime, before: dt.datetime, seconds: int,
                 counts: dict[str, Column], dims=DIMENSIONS) -> DataFrame:
    """Per dimension and value, users and counts of the buckets starting ``now`` and ``before``.

    Columns are ``now_users``, ``before_users``, and both for each condition of
    ``counts``. Only the rows of the two buckets are read. They are reduced to users
    with their dimensions first, so one pass serves all dimensions and a very active
    user is one row.
    """
    sides = {"now": _in_bucket(now, seconds), "before": _in_bucket(before, seconds)}
    names = [f"{side}_{name}" for side in sides for name in ["users", *counts]]
    per_user = events.filter(sides["now"] | sides["before"]).groupBy("user_id", *dims).agg(
        *(F.count_if(inside & condition).alias(f"{side}_{name}") for side, inside in sides.items()
          for name, condition in {"users": F.lit(True), **counts}.items()))
    per_value = stack_dimensions(per_user, dims).groupBy(
        "dimension", "dimension_value", "user_id").agg(*(F.sum(name).alias(name) for name in names))
    return per_value.groupBy("dimension", "dimension_value").agg(
        *(F.count_if(F.col(name) > 0).alias(name) if name.endswith("_users")
          else F.sum(name).alias(name) for name in names))


def alert_breakdown(feed: DataFrame, messages: DataFrame, alerts: list, seconds: int) -> DataFrame:
    """One row per alerting metric, dimension and value: the metric now, a day ago, and its change.

    ``alerts`` are rows ``metric, ts, current_value, day_ago_value`` of one bucket, at most
    one for each metric. A metric is taken over the rows with that value alone: 0 without
    rows, and CTR is NULL without views. ``share`` is the part of the metric's overall
    change, NULL for CTR; the shares of likes, views and messages add up to 1.
    """
    spark = feed.sparkSession
    schema = "metric string, total_change double"
    changes = spark.createDataFrame(
        [(a.metric, a.current_value - a.day_ago_value) for a in alerts], schema)
    now = alerts[0].ts if alerts else dt.datetime(1970, 1, 2)
    before = now - dt.timedelta(days=1)
    in_feed = group_counts(feed, now, before, seconds, {"likes": is_like(), "views": is_view()})
    in_messages = group_counts(messages, now, before, seconds, {"sent": F.lit(True)})

    def values(groups: DataFrame, metrics: dict) -> DataFrame:
        return groups.select("dimension", "dimension_value", F.explode(F.array(*(
            F.struct(F.lit(metric).alias("metric"), value("now").cast("double").alias("current_value"),
                     value("before").cast("double").alias("day_ago_value"))
            for metric, value in metrics.items()))).alias("v")).select(
            "v.metric", "dimension", "dimension_value", "v.current_value", "v.day_ago_value")

    found = values(in_feed, {
        "DAU_feed": lambda side: F.col(f"{side}_users"),
        "likes": lambda side: F.col(f"{side}_likes"),
        "views": lambda side: F.col(f"{side}_views"),
        "CTR": lambda side: ratio(f"{side}_likes", f"{side}_views"),
    }).unionByName(values(in_messages, {
        "DAU_messages": lambda side: F.col(f"{side}_users"),
        "messages_sent": lambda side: F.col(f"{side}_sent"),
    }))
    change = F.col("current_value") - F.col("day_ago_value")
    # At most six alerts, one for each metric of the series.
    return found.join(F.broadcast(changes), "metric").select(
        "metric", "dimension", "dimension_value", "current_value", "day_ago_value",
        change.alias("change"),
        F.when(F.col("metric") != "CTR", ratio(change, "total_change")).alias("share"))
