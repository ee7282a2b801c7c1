"""The user table: latest known attributes and activity in both products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.columns import utc_day

ATTRIBUTES = ["gender", "age", "country", "city", "os", "source", "exp_group"]


def _latest(name: str) -> Column:
    """The value of the latest row that has one; the largest value if several are as late."""
    return F.max(F.when(F.col(name).isNotNull(), F.struct("last", name)))[name].alias(name)


def user_profile(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per user who is in the feed log or has sent a message.

    Users rarely change, so both logs first shrink to one row per user, day and set of
    attributes; only these rows are compared for the latest values.
    """
    def daily(log, product):
        return (log.groupBy("user_id", utc_day().alias("day"), *ATTRIBUTES)
                .agg(F.min("time").alias("first"), F.max("time").alias("last"))
                .withColumn("product", F.lit(product)))

    def days(product):
        return F.size(F.collect_set(F.when(F.col("product") == product, F.col("day")))).cast("long")

    return daily(feed, "feed").unionByName(daily(messages, "messages")).groupBy("user_id").agg(
        *(_latest(name) for name in ATTRIBUTES),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        days("feed").alias("feed_days"), days("messages").alias("message_days"))
