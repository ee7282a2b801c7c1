"""Audience and engagement metrics: DAU, KPIs, rolling MAU and stickiness, overlap.

All operators take raw event DataFrames and return one small row per date.
Time ranges are applied to the raw ``time`` column first so they reach the scan.
Distinct counts are exact; each is planned by Catalyst as a partial aggregate on
``(date, user)`` followed by a count, so a single very active user collapses to
one row per day before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import (as_date, date_lit, in_days, is_like, is_view, ratio,
                                          utc_day)

KPI_COLUMNS = ["date", "DAU", "likes", "views", "CTR"]


def feed_daily(feed: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per UTC date in ``[first, last]`` with feed rows: DAU, likes, views and CTR.

    DAU counts users with any row whatever the action; likes and views count
    rows whose cleaned action matches, repeats included.
    """
    return (feed.filter(in_days("time", first, last))
            .groupBy(utc_day("time").alias("date"))
            .agg(F.count_distinct("user_id").alias("DAU"),
                 F.count_if(is_like()).alias("likes"),
                 F.count_if(is_view()).alias("views"))
            .withColumn("CTR", ratio("likes", "views"))
            .select(*KPI_COLUMNS))


def daily_feed_kpis(feed: DataFrame, as_of: dt.date) -> DataFrame:
    """Yesterday's (``as_of - 1``) feed KPIs; no row when yesterday has no feed rows."""
    day = as_date(as_of) - dt.timedelta(days=1)
    return feed_daily(feed, day, day)


def weekly_feed_kpis(feed: DataFrame, as_of: dt.date) -> DataFrame:
    """Feed KPIs for each of the seven days ending yesterday."""
    as_of = as_date(as_of)
    return feed_daily(feed, as_of - dt.timedelta(days=7), as_of - dt.timedelta(days=1))


def feed_engagement(feed: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Daily DAU, views per user and CTR for ``as_of - days .. as_of``."""
    as_of = as_date(as_of)
    daily = feed_daily(feed, as_of - dt.timedelta(days=days), as_of)
    return daily.select("date", "DAU", ratio("views", "DAU").alias("views_per_user"), "CTR")


def message_daily(messages: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per UTC date: distinct senders, messages sent (all rows) and messages per sender."""
    return (messages.filter(in_days("time", first, last))
            .groupBy(utc_day("time").alias("date"))
            .agg(F.count_distinct("user_id").alias("DAU"), F.count(F.lit(1)).alias("messages_sent"))
            .withColumn("messages_per_user", ratio("messages_sent", "DAU")))


def message_engagement(messages: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Daily senders, messages sent and messages per sender for ``as_of - days .. as_of``."""
    as_of = as_date(as_of)
    return message_daily(messages, as_of - dt.timedelta(days=days), as_of)


def active_days(events: DataFrame, first: dt.date, last: dt.date, user: str = "user_id") -> DataFrame:
    """Distinct ``(user_id, date)`` pairs of users with a row on each date in range."""
    return (events.filter(in_days("time", first, last))
            .select(F.col(user).alias("user_id"), utc_day("time").alias("date"))
            .distinct())


def rolling_active_users(active: DataFrame, first: dt.date, last: dt.date,
                         window: int = 30) -> DataFrame:
    """Exact DAU and trailing-``window``-day distinct users (MAU) per date in range.

    Spark has no distinct-count window function, so the MAU is computed by
    coverage: a user active on day ``a`` is counted on every day of
    ``[a, a + window)``. Clipping that interval at the user's next active day
    makes the intervals of one user disjoint, so each contributes a ``+1`` at its
    start and a ``-1`` at its end; a running sum of those deltas over dates is the
    MAU.

    Each user's active days are gathered into one sorted set by a partial
    ``collect_set`` (at most one entry per day of the range, however many
    events the user has), the intervals are built with array functions, and
    a single explode feeds one aggregation by date. The final running sum runs
    over the per-date table, whose size is the number of days.

    ``active`` holds ``(user_id, date)`` rows (repeats allowed); it must cover
    the ``window - 1`` days before ``first``.
    """
    first, last = as_date(first), as_date(last)
    per_user = active.groupBy("user_id").agg(F.array_sort(F.collect_set("date")).alias("days"))

    def interval(day, i):
        following = F.try_element_at("days", (i + 2).cast("int"))
        expires = F.date_add(day, window)
        end = F.least(expires, F.coalesce(following, expires))
        return F.array(F.struct(day.alias("date"), F.lit(1).alias("delta"), F.lit(1).alias("dau")),
                       F.struct(end.alias("date"), F.lit(-1).alias("delta"), F.lit(0).alias("dau")))

    events = per_user.select(F.explode(F.flatten(F.transform("days", interval))).alias("e"))
    deltas = (events.select("e.*")
              .filter(F.col("date") <= date_lit(last))
              .groupBy("date")
              .agg(F.sum("delta").alias("delta"), F.sum("dau").alias("DAU")))
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (deltas
            .withColumn("MAU", F.sum("delta").over(running))
            .filter((F.col("date") >= date_lit(first)) & (F.col("DAU") > 0))
            .select("date", F.col("DAU").cast("bigint").alias("DAU"),
                    F.col("MAU").cast("bigint").alias("MAU")))


def user_days(events: DataFrame, first: dt.date, last: dt.date, user: str = "user_id") -> DataFrame:
    """``(user_id, date)`` of every row in range, repeats kept (cheaper than a distinct)."""
    return (events.filter(in_days("time", first, last))
            .select(F.col(user).alias("user_id"), utc_day("time").alias("date")))


def stickiness(events: DataFrame, as_of: dt.date, window: int = 30, days: int = 30) -> DataFrame:
    """``100 * DAU / MAU`` per date in ``as_of - days .. as_of``.

    MAU is the number of distinct users active on any date of the ``window``
    days ending that date, so the scan reaches ``window - 1`` days further back.
    """
    as_of = as_date(as_of)
    first = as_of - dt.timedelta(days=days)
    active = user_days(events, first - dt.timedelta(days=window - 1), as_of)
    return (rolling_active_users(active, first, as_of, window)
            .withColumn("stickiness", F.lit(100.0) * ratio("DAU", "MAU")))


def feed_stickiness(feed: DataFrame, as_of: dt.date, window: int = 30, days: int = 30) -> DataFrame:
    return stickiness(feed, as_of, window, days)


def message_stickiness(messages: DataFrame, as_of: dt.date, window: int = 30,
                       days: int = 30) -> DataFrame:
    """Stickiness over senders; receiving a message does not make a user active."""
    return stickiness(messages, as_of, window, days)


def senders(messages: DataFrame) -> DataFrame:
    """Every user who has ever sent a message, once."""
    return messages.select("user_id").distinct()


def product_overlap(feed: DataFrame, messages: DataFrame, first: dt.date,
                    last: dt.date) -> DataFrame:
    """Per date with feed rows: feed users who have ever sent a message and those who never have.

    Feed days are gathered per user (a sorted set bounded by the range's
    days), so the left join with the distinct senders of all time is keyed by
    user on both sides and needs no further shuffle of the event rows; one
    explode then counts each date. NULL receivers play no part.
    """
    days = (user_days(feed, first, last).groupBy("user_id")
            .agg(F.collect_set("date").alias("days")))
    flagged = days.join(senders(messages).withColumn("is_sender", F.lit(True)), "user_id", "left")
    return (flagged.select(F.explode("days").alias("date"), "is_sender")
            .groupBy("date")
            .agg(F.count_if(F.col("is_sender").isNotNull()).alias("dau_both"),
                 F.count_if(F.col("is_sender").isNull()).alias("dau_feed_only")))


def dau_both_products(feed: DataFrame, messages: DataFrame, as_of: dt.date,
                      days: int = 30) -> DataFrame:
    as_of = as_date(as_of)
    overlap = product_overlap(feed, messages, as_of - dt.timedelta(days=days), as_of)
    return overlap.select("date", F.col("dau_both").alias("DAU"))


def dau_feed_only(feed: DataFrame, messages: DataFrame, as_of: dt.date,
                  days: int = 30) -> DataFrame:
    as_of = as_date(as_of)
    overlap = product_overlap(feed, messages, as_of - dt.timedelta(days=days), as_of)
    return overlap.select("date", F.col("dau_feed_only").alias("DAU"))


DIMENSIONS = ("os", "gender", "age")


def stack_dimensions(df: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """Turn dimension columns into ``(dimension, dimension_value)`` rows, values as strings.

    A NULL value stays NULL and forms a group of its own.
    """
    pairs = ", ".join(f"'{d}', CAST(`{d}` AS STRING)" for d in dims)
    return df.selectExpr("*", f"stack({len(dims)}, {pairs}) AS (dimension, dimension_value)")


def dimension_kpis(feed: DataFrame, first: dt.date, last: dt.date, dims=DIMENSIONS) -> DataFrame:
    """Per date, dimension and value: distinct users, likes, views and CTR.

    Rows are first reduced to ``(date, user, os, gender, age)`` so every
    dimension is computed from one small pre-aggregate in a single pass.
    """
    per_user = (feed.filter(in_days("time", first, last))
                .groupBy(utc_day("time").alias("date"), "user_id", *dims)
                .agg(F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views")))
    return (stack_dimensions(per_user, dims)
            .groupBy("date", "dimension", "dimension_value")
            .agg(F.count_distinct("user_id").alias("DAU"),
                 F.sum("likes").cast("bigint").alias("likes"),
                 F.sum("views").cast("bigint").alias("views"))
            .withColumn("CTR", ratio("likes", "views")))
