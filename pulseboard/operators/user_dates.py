"""Daily metrics of a log from a single reduction to users and their active dates.

Each user becomes one row that holds their dates in order, with the counts of each date.
Daily users, users of a trailing window, counts and shares of a flagged part of the
users all follow from these rows, so a report scans each log once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import date_lit, in_days, utc_day


def user_dates(events: DataFrame, first: dt.date, last: dt.date, counts: dict[str, Column]) -> DataFrame:
    """One row per user with a row in ``[first, last]``: ``user_id, days``.

    ``days`` is sorted and has an entry for each active date: ``date`` and one field for
    each aggregate of ``counts``. It is bounded by the dates of the range.
    """
    daily = (events.filter(in_days("time", first, last))
             .groupBy("user_id", utc_day("time").alias("date"))
             .agg(*(count.cast("bigint").alias(name) for name, count in counts.items())))
    return daily.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("date", *counts))).alias("days"))


def date_totals(users: DataFrame, first: dt.date, last: dt.date, window: int, counts: list[str],
                flags: list[str] = ()) -> DataFrame:
    """One row per date in ``[first, last]`` with users: ``date, users, window_users``, sums.

    ``window_users`` are the users active on any of the ``window`` days ending that date,
    for which ``users`` must reach back ``window - 1`` days before ``first``. Each of
    ``counts`` is summed over the date's users, and each of ``flags``, a boolean column of
    ``users``, counts those it holds for.

    A user enters the window on an active date and leaves it ``window`` days later or on
    the next active date, where they enter anew. A running sum over the dates, one row
    each, turns this into the users of the window.
    """
    def changes(day: Column, i: Column) -> Column:
        expires = F.date_add(day["date"], window)
        following = F.try_element_at("days", (i + 2).cast("int"))["date"]
        entered = F.struct(
            day["date"].alias("date"), F.lit(1).alias("change"), F.lit(1).alias("users"),
            *(F.when(F.col(name), 1).otherwise(0).alias(name) for name in flags),
            *(day[name].alias(name) for name in counts))
        left = F.struct(
            F.least(expires, F.coalesce(following, expires)).alias("date"), F.lit(-1).alias("change"),
            *(F.lit(0).alias(name) for name in ["users", *flags]),
            *(F.lit(0).cast("bigint").alias(name) for name in counts))
        return F.array(entered, left)

    sums = ["users", *flags, *counts]
    totals = (users.select(F.explode(F.flatten(F.transform("days", changes))).alias("entry"), *flags)
              .select("entry.*").filter(F.col("date") <= date_lit(last)).groupBy("date")
              .agg(F.sum("change").alias("change"), *(F.sum(name).alias(name) for name in sums)))
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (totals.withColumn("window_users", F.sum("change").over(running))
            .filter((F.col("date") >= date_lit(first)) & (F.col("users") > 0))
            .select("date", "users", "window_users", *flags, *counts))
