"""How users come, stay and browse: retention, audience flow, sessions and top posts.

Every step first reduces the log to one row per user and day, week or half hour,
so that very active users and widely seen posts are small before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import (as_date, date_lit, floor_time, is_like, is_view, ratio,
                                          ts_lit, utc_day)
from pulseboard.operators.experiments import exact_quantile

SESSION_GAP_SECONDS = 1800


def until(log: DataFrame, last: dt.date) -> DataFrame:
    """Rows up to the end of day ``last``, as a filter that reaches the scan."""
    return log.where(F.col("time") < ts_lit(as_date(last) + dt.timedelta(days=1)))


def retention(feed: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of each cohort that is active again on each later day, through ``as_of``.

    A cohort is the users who first came on one day through one channel: the least
    ``source`` on their rows of that day, NULL if there is none.
    """
    days = until(feed, as_of).groupBy("user_id", utc_day().alias("day")).agg(
        F.min("source").alias("source"))
    users = days.groupBy("user_id").agg(F.min("day").alias("cohort_date"),
                                        F.min_by("source", "day").alias("source"),
                                        F.collect_list("day").alias("days"))
    active = (users.select("cohort_date", "source", F.explode("days").alias("day"))
              .groupBy("cohort_date", "source", F.datediff("day", "cohort_date").alias("n"))
              .agg(F.count("*").alias("users")))
    cohorts = active.groupBy("cohort_date", "source").agg(
        F.map_from_entries(F.collect_list(F.struct("n", "users"))).alias("by_day"))
    span = F.sequence(F.lit(0), F.datediff(date_lit(as_of), "cohort_date"))
    return (cohorts.select("*", F.explode(span).alias("day_number"))
            .select("cohort_date", "source", "day_number",
                    F.try_element_at("by_day", F.lit(0)).alias("cohort_size"),
                    F.coalesce(F.try_element_at("by_day", "day_number"), F.lit(0).cast("long"))
                    .alias("retained"))
            .withColumn("retention", ratio("retained", "cohort_size")))


def audience_flow(logs: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """New, retained, returned and lost users of each product in each full week."""
    last = as_date(as_of) - dt.timedelta(days=(as_date(as_of).weekday() + 1) % 7)
    week = F.to_date(F.date_trunc("week", "time"))
    active = reduce(DataFrame.unionByName, (
        until(log, last).select(F.lit(product).alias("product"), "user_id", week.alias("week"))
        for product, log in logs.items()))
    users = active.groupBy("product", "user_id").agg(F.collect_set("week").alias("weeks"))
    first = F.array_min("weeks")

    def state(w):
        return (F.when(w == first, "new").when(F.array_contains("weeks", F.date_sub(w, 7)), "retained")
                .otherwise("returned"))

    here = F.transform("weeks", lambda w: F.struct(w.alias("week"), state(w).alias("state")))
    gone = F.transform(F.filter("weeks", lambda w: ~F.array_contains("weeks", F.date_add(w, 7))),
                       lambda w: F.struct(F.date_add(w, 7).alias("week"), F.lit("lost").alias("state")))
    counts = (users.select("product", F.explode(F.concat(here, gone)).alias("at"))
              .groupBy("product", "at.week").agg(
                  F.count_if(F.col("at.state") != "lost").alias("active"),
                  *(F.count_if(F.col("at.state") == s).alias(name) for s, name in (
                      ("new", "new_users"), ("retained", "retained"), ("returned", "returned"),
                      ("lost", "lost")))))
    weeks = counts.groupBy("product").agg(F.explode(F.sequence(
        F.min("week"), date_lit(last - dt.timedelta(days=6)), F.expr("interval 7 days")))
        .alias("week"))
    return weeks.join(counts, ["product", "week"], "left").na.fill(0)


def sessions(feed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per visit: ``user_id, started, seconds, views, likes``.

    A visit ends when no row follows within ``gap_seconds``. Rows in one time slot of
    that length always belong together, so only slots are put in order.
    """
    slots = feed.groupBy("user_id", floor_time("time", gap_seconds).alias("slot")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"),
        F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
    by_time = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    return (slots.withColumn("begins", F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)))
            .withColumn("visit", F.count_if("begins").over(by_time))
            .groupBy("user_id", "visit").agg(
                F.min("first").alias("started"),
                ((F.unix_micros(F.max("last")) - F.unix_micros(F.min("first"))) / 1e6)
                .alias("seconds"),
                F.sum("views").alias("views"), F.sum("likes").alias("likes")).drop("visit"))


def session_report(visits: DataFrame) -> DataFrame:
    """Number, length and content of the visits that start on each day."""
    visits = visits.withColumn("date", utc_day("started"))
    totals = visits.groupBy("date", "user_id").agg(
        F.count("*").alias("n"), F.sum("seconds").alias("seconds"), F.sum("views").alias("views"),
        F.count_if(F.col("likes") > 0).alias("liking")).groupBy("date").agg(
        F.sum("n").alias("sessions"), F.count("*").alias("users"),
        ratio(F.sum("seconds"), F.sum("n")).alias("mean_seconds"),
        ratio(F.sum("views"), F.sum("n")).alias("views_per_session"),
        F.sum("liking").alias("liking_sessions"))
    p90 = exact_quantile(visits, ["date"], 0.9, "seconds", position=F.ceil(0.9 * F.col("m")) - 1)
    return totals.join(p90, "date").select(
        "date", "sessions", "users", "mean_seconds", F.col("quantile").alias("p90_seconds"),
        "views_per_session", "liking_sessions")


def top_posts(posts: DataFrame, k: int) -> DataFrame:
    """The ``k`` posts of each day with most viewers, and their rank on the day before.

    ``posts`` has ``date, post_id, viewers, views, likes``. Only the posts to report are
    ranked on the day before: each other post is counted at the first of them it precedes.
    """
    best = Window.partitionBy("date").orderBy(F.desc("viewers"), "post_id")
    top = posts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    place = F.struct((-F.col("viewers")).alias("fewer"), F.col("post_id").alias("post"))
    before = (top.select(F.date_sub("date", 1).alias("date"), "post_id")
              .join(posts, ["date", "post_id"]).select("date", place.alias("place")))
    marks = before.groupBy("date").agg(F.sort_array(F.collect_list("place")).alias("marks"))
    ahead = (posts.join(marks, "date")
             .select("date", F.get(F.filter("marks", lambda m: m > place), F.lit(0)).alias("place"))
             .where("place is not null").groupBy("date", "place").agg(F.count("*").alias("n")))
    running = Window.partitionBy("date").orderBy("place")
    ranks = (before.join(ahead, ["date", "place"], "left")
             .select(F.date_add("date", 1).alias("date"), F.col("place.post").alias("post_id"),
                     (F.coalesce(F.sum("n").over(running), F.lit(0)) + 1).cast("int")
                     .alias("rank_day_before")))
    return top.join(ranks, ["date", "post_id"], "left").select(
        "date", "rank", "post_id", "viewers", "views", "likes",
        ratio("likes", "views").alias("CTR"), "rank_day_before")


def post_reach(feed: DataFrame) -> DataFrame:
    """Per day and post with a viewer: distinct viewers, views and likes."""
    return (feed.groupBy(utc_day().alias("date"), "post_id", "user_id")
            .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
            .groupBy("date", "post_id").agg(F.count_if(F.col("views") > 0).alias("viewers"),
                                            F.sum("views").alias("views"),
                                            F.sum("likes").alias("likes")).where("viewers > 0"))
