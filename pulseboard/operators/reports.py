"""Report tables: daily metric series, anchored comparisons and report texts.

Reports are built from small per-date tables (one row per day and metric) and
formatted with Spark string functions; nothing is collected to build a text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.columns import as_date, date_lit, is_like, is_view, ratio
from pulseboard.operators import audience, user_dates

FEED_METRICS = ["feed_dau", "views_per_user", "ctr", "feed_stickiness", "dau_both",
                "dau_feed_only"]
MESSAGE_METRICS = ["message_dau", "messages_sent", "messages_per_user", "message_stickiness"]
MONTHLY_METRICS = ["feed_dau", "views_per_user", "ctr", "feed_stickiness", "message_dau",
                   "messages_sent", "messages_per_user", "message_stickiness", "dau_both",
                   "dau_feed_only"]
# Metrics of the weekly charts with the names they have there.
WEEKLY_METRICS = {"feed_dau": "DAU", "likes": "likes", "views": "views", "ctr": "CTR"}
ANCHORS = [("yesterday", 1), ("week_ago", 7), ("month_ago", 30)]


def _anchors(offsets=None):
    """Anchor names with their day offsets from ``as_of``; ``offsets`` replaces the defaults in order."""
    if offsets is None:
        return ANCHORS
    return [(name, int(back)) for (name, _), back in zip(ANCHORS, offsets)]


def _unpivot(df: DataFrame, metrics: list[str]) -> DataFrame:
    wide = df.select("date", *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(["date"], metrics, "metric", "value")


def daily_metrics(feed: DataFrame, messages: DataFrame, first: dt.date, last: dt.date,
                  window: int = 30) -> DataFrame:
    """``(metric, date, value)`` of each date: the ten compared metrics, and feed likes and views.

    Feed metrics exist on dates with feed rows and messenger metrics on dates with
    message rows; a value is NULL only when its denominator is 0. The feed log is
    scanned once; the message log once for the range and once, one column only, for
    everyone who has ever sent a message.
    """
    reach = first - dt.timedelta(days=window - 1)
    feed_users = user_dates.user_dates(feed, reach, last, {
        "views": F.count_if(is_view()), "likes": F.count_if(is_like())}).join(
        audience.senders(messages).withColumn("is_sender", F.lit(True)), "user_id", "left")
    by_feed = user_dates.date_totals(feed_users, first, last, window, ["views", "likes"],
                                     ["is_sender"])
    by_messages = user_dates.date_totals(
        user_dates.user_dates(messages, reach, last, {"sent": F.count("*")}), first, last, window,
        ["sent"])
    stickiness = F.lit(100.0) * ratio("users", "window_users")
    feed_wide = by_feed.select(
        "date", F.col("users").alias("feed_dau"), ratio("views", "users").alias("views_per_user"),
        ratio("likes", "views").alias("ctr"), stickiness.alias("feed_stickiness"),
        F.col("is_sender").alias("dau_both"),
        (F.col("users") - F.col("is_sender")).alias("dau_feed_only"), "likes", "views")
    message_wide = by_messages.select(
        "date", F.col("users").alias("message_dau"), F.col("sent").alias("messages_sent"),
        ratio("sent", "users").alias("messages_per_user"), stickiness.alias("message_stickiness"))
    return _unpivot(feed_wide, [*FEED_METRICS, "likes", "views"]).unionByName(
        _unpivot(message_wide, MESSAGE_METRICS))


def report_series(feed: DataFrame, messages: DataFrame, as_of: dt.date) -> DataFrame:
    """The data behind the weekly (7 days) and monthly (31 dates) report charts.

    Both sections are taken from the same daily values: a value goes to each section
    that shows its metric and date.
    """
    as_of = as_date(as_of)
    values = daily_metrics(feed, messages, as_of - dt.timedelta(days=30), as_of)
    in_week = F.col("date").between(date_lit(as_of - dt.timedelta(days=7)),
                                    date_lit(as_of - dt.timedelta(days=1)))
    weekly = F.create_map(*(F.lit(x) for pair in WEEKLY_METRICS.items() for x in pair))
    sections = F.array(
        F.when(F.col("metric").isin(MONTHLY_METRICS),
               F.struct(F.lit("monthly").alias("section"), "metric")),
        F.when(in_week, F.struct(F.lit("weekly").alias("section"),
                                 F.try_element_at(weekly, "metric").alias("metric"))))
    return (values.select(F.explode(sections).alias("shown"), "date", "value")
            .filter("shown.metric IS NOT NULL")
            .select("shown.section", "shown.metric", "date", "value"))


def anchor_spine(spark: SparkSession, as_of: dt.date, metrics=MONTHLY_METRICS,
                 offsets=None) -> DataFrame:
    """One row per metric and anchor day (yesterday, a week ago, a month ago)."""
    rows = [(m, name, as_of - dt.timedelta(days=back)) for m in metrics
            for name, back in _anchors(offsets)]
    return spark.createDataFrame(rows, "metric string, anchor string, date date")


def period_comparison(feed: DataFrame, messages: DataFrame, as_of: dt.date,
                      offsets=None) -> DataFrame:
    """The ten metrics looked up at yesterday, a week ago and a month ago; NULL where absent.

    ``offsets`` moves the three anchors, for example ``(0, 6, 30)`` to compare the
    day in progress.
    """
    as_of = as_date(as_of)
    chosen = _anchors(offsets)
    longest = max(back for _, back in chosen)
    nearest = min(back for _, back in chosen)
    values = daily_metrics(feed, messages, as_of - dt.timedelta(days=longest),
                           as_of - dt.timedelta(days=nearest))
    spine = anchor_spine(feed.sparkSession, as_of, offsets=offsets)
    return (spine.join(values, ["metric", "date"], "left")
            .select("metric", "anchor", "date", "value"))


def number_text(value: Column, places: int | None) -> Column:
    """A value as report text: integers plainly, others rounded to ``places`` in shortest form."""
    if places is None:
        text = value.cast("bigint").cast("string")
    else:
        text = F.round(value, places).cast("string")
    return F.coalesce(text, F.lit("None"))


# Section, label and number format of each compared metric, in report order.
REPORT_LINES = [
    ("feed", "DAU", "feed_dau", None),
    ("feed", "Views_per_user", "views_per_user", 3),
    ("feed", "CTR", "ctr", 3),
    ("feed", "Stickiness (%)", "feed_stickiness", 2),
    ("messages", "DAU (users who sent messages)", "message_dau", None),
    ("messages", "Messages sent", "messages_sent", None),
    ("messages", "Messages per user", "messages_per_user", 3),
    ("messages", "Stickiness (%)", "message_stickiness", 2),
    ("feed_and_messages", "DAU (users who used feed AND messages)", "dau_both", None),
    ("feed_and_messages", "DAU (users who used only feed)", "dau_feed_only", None),
]
SECTION_TITLES = [("feed", "feed"), ("messages", "messages"),
                  ("feed_and_messages", "feed and messages")]


def full_report(comparison: DataFrame, as_of: dt.date, offsets=None) -> DataFrame:
    """Three section texts comparing each metric at yesterday, a week ago and a month ago."""
    as_of = as_date(as_of)
    spark = comparison.sparkSession
    y, w, m = (as_of - dt.timedelta(days=back) for _, back in _anchors(offsets))
    header_dates = f" {y} (yesterday)/{w} (week ago)/{m} (month ago):"
    by_metric = comparison.groupBy("metric").agg(
        *[F.max(F.when(F.col("anchor") == F.lit(name), F.col("value"))).alias(name)
          for name, _ in ANCHORS])
    layout = spark.createDataFrame(
        [(s, i, label, metric, -1 if places is None else places)
         for i, (s, label, metric, places) in enumerate(REPORT_LINES)],
        "section string, pos int, label string, metric string, places int")
    joined = layout.join(by_metric, "metric", "left")

    def fmt(name):
        return F.when(F.col("places") < 0, number_text(F.col(name), None)) \
            .when(F.col("places") == 2, number_text(F.col(name), 2)) \
            .otherwise(number_text(F.col(name), 3))

    lines = joined.select("section", "pos", F.concat(
        F.col("label"), F.lit(": "), fmt("yesterday"), F.lit("/"), fmt("week_ago"), F.lit("/"),
        fmt("month_ago")).alias("line"))
    titles = spark.createDataFrame([(s, i, t) for i, (s, t) in enumerate(SECTION_TITLES)],
                                   "section string, section_pos int, title string")
    texts = (lines.groupBy("section")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "line"))),
                                           lambda r: r["line"]), "\n").alias("body")))
    return (titles.join(texts, "section", "left")
            .select("section", "section_pos",
                    F.concat(F.lit("Report on "), F.col("title"), F.lit(header_dates), F.lit("\n"),
                             F.col("body")).alias("text")))


def daily_report_text(kpis: DataFrame, day: dt.date) -> DataFrame:
    """Attach the report text to yesterday's KPI row; other rows get NULL."""
    text = F.concat_ws("\n", F.concat(F.lit("Report on "), F.date_format("date", "yyyy-MM-dd")),
                       F.concat(F.lit("DAU: "), F.col("DAU").cast("string")),
                       F.concat(F.lit("Likes: "), F.col("likes").cast("string")),
                       F.concat(F.lit("Views: "), F.col("views").cast("string")),
                       F.concat(F.lit("CTR: "), number_text(F.col("CTR"), 3)))
    return kpis.withColumn("text", F.when(F.col("date") == date_lit(day), text))
