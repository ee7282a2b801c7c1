"""Report jobs and data-quality jobs over a folder of tables, with their reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.columns import as_date, date_lit
from pulseboard.operators import audience, quality, reports
from pulseboard.plans import defaults as D
from pulseboard.plans.sql_parts import CLEAN_ACTION, FEED, MESSAGES, date_sql
from pulseboard.sources import sinks, tables

REPORT_CHANNEL = "reports"


def _logs(spark, root):
    return tables.feed_actions(spark, root), tables.message_actions(spark, root)


def period_comparison(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF,
                      offsets=None) -> DataFrame:
    """Ten metrics at yesterday, a week ago and a month ago (or at other day ``offsets``)."""
    feed, messages = _logs(spark, root)
    return reports.period_comparison(feed, messages, as_of, offsets)


def report_series(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Values behind the weekly and monthly report charts."""
    feed, messages = _logs(spark, root)
    return reports.report_series(feed, messages, as_of)


def feed_report_daily_job(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF,
                          outbox: str | None = None, series_store: str | None = None
                          ) -> DataFrame:
    """Yesterday's feed KPIs as text, plus the seven-day KPI series behind the charts.

    The text goes to the outbox (once per ``as_of``); the series is stored in a
    table partitioned by report date, replaced when the report is rerun. A week
    without feed rows gives an empty series and no text.
    """
    as_of = as_date(as_of)
    kpis = audience.weekly_feed_kpis(tables.feed_actions(spark, root), as_of)
    report = reports.daily_report_text(kpis, as_of - dt.timedelta(days=1))
    store = series_store or sinks.job_store(spark, "feed_report", root, "series")
    result = sinks.replace_partition(report.select("date", "DAU", "likes", "views", "CTR", "text"),
                                     store, "report_date", as_of.isoformat())
    box = outbox or sinks.job_store(spark, "feed_report", root, "outbox")
    sinks.to_outbox(spark, box, result.filter(F.col("text").isNotNull()).select(
        F.lit(REPORT_CHANNEL).alias("channel"), date_lit(as_of).cast("timestamp").alias("as_of"),
        F.lit("feed_daily").alias("kind"), "text"))
    return result


def full_report_job(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF,
                    outbox: str | None = None, offsets=None) -> DataFrame:
    """Three report texts (feed, messenger, overlap) delivered to the outbox in section order."""
    as_of = as_date(as_of)
    feed, messages = _logs(spark, root)
    texts = reports.full_report(reports.period_comparison(feed, messages, as_of, offsets), as_of,
                                offsets)
    texts = sinks.store_run(texts, sinks.job_store(spark, "full_report", root,
                                                   f"texts/as_of={as_of.isoformat()}"))
    box = outbox or sinks.job_store(spark, "full_report", root, "outbox")
    sinks.to_outbox(spark, box, texts.select(
        F.lit(REPORT_CHANNEL).alias("channel"), date_lit(as_of).cast("timestamp").alias("as_of"),
        F.concat(F.lit("full_report:"), F.col("section_pos").cast("string"), F.lit(":"),
                 F.col("section")).alias("kind"), "text"))
    return texts.select("section", "text")


def feed_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per-day validation counters of the raw feed log."""
    return quality.feed_quality_daily(tables.feed_actions(spark, root))


def approx_daily_audience(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily feed users and senders for every day of the logs."""
    feed, messages = _logs(spark, root)
    return quality.approx_daily_audience(feed, messages)


def approx_rolling_mau(spark: SparkSession, root: str, window: int = 30) -> DataFrame:
    """Approximate 30-day rolling distinct feed users for every day of the log."""
    return quality.approx_rolling_mau(tables.feed_actions(spark, root), window)


def _daily_metrics_sql(first: str, last: str) -> str:
    """Ten metrics per date between two SQL date expressions (inclusive)."""
    return f"""
WITH f AS ({FEED}), m AS ({MESSAGES}),
fa AS (SELECT DISTINCT user_id, d FROM f WHERE d BETWEEN ({first}) - 29 AND {last}),
ma AS (SELECT DISTINCT user_id, d FROM m WHERE d BETWEEN ({first}) - 29 AND {last}),
fd AS (SELECT d, count(DISTINCT user_id) AS dau, count(*) FILTER (WHERE act = 'view') AS views,
              count(*) FILTER (WHERE act = 'like') AS likes
       FROM f WHERE d BETWEEN {first} AND {last} GROUP BY d),
md AS (SELECT d, count(DISTINCT user_id) AS dau, count(*) AS sent
       FROM m WHERE d BETWEEN {first} AND {last} GROUP BY d),
fm AS (SELECT fd.d, count(DISTINCT fa.user_id) AS mau FROM fd JOIN fa ON fa.d BETWEEN fd.d - 29 AND fd.d
       GROUP BY fd.d),
mm AS (SELECT md.d, count(DISTINCT ma.user_id) AS mau FROM md JOIN ma ON ma.d BETWEEN md.d - 29 AND md.d
       GROUP BY md.d),
s AS (SELECT DISTINCT user_id FROM message_actions),
ov AS (SELECT fa.d, count_if(s.user_id IS NOT NULL) AS both_dau, count_if(s.user_id IS NULL) AS only_dau
       FROM fa LEFT JOIN s ON fa.user_id = s.user_id WHERE fa.d BETWEEN {first} AND {last} GROUP BY fa.d)
SELECT 'feed_dau' AS metric, fd.d AS date, CAST(dau AS DOUBLE) AS value FROM fd
UNION ALL SELECT 'views_per_user', d, CAST(views AS DOUBLE) / dau FROM fd
UNION ALL SELECT 'ctr', d, CAST(likes AS DOUBLE) / nullif(views, 0) FROM fd
UNION ALL SELECT 'feed_stickiness', fd.d, 100.0 * dau / mau FROM fd JOIN fm USING (d)
UNION ALL SELECT 'dau_both', d, CAST(both_dau AS DOUBLE) FROM ov
UNION ALL SELECT 'dau_feed_only', d, CAST(only_dau AS DOUBLE) FROM ov
UNION ALL SELECT 'message_dau', d, CAST(dau AS DOUBLE) FROM md
UNION ALL SELECT 'messages_sent', d, CAST(sent AS DOUBLE) FROM md
UNION ALL SELECT 'messages_per_user', d, CAST(sent AS DOUBLE) / dau FROM md
UNION ALL SELECT 'message_stickiness', md.d, 100.0 * dau / mau FROM md JOIN mm USING (d)
"""


_A = date_sql(D.AS_OF)

PERIOD_COMPARISON_SQL = f"""
WITH v AS ({_daily_metrics_sql(f"{_A} - 30", f"{_A} - 1")}),
anchors AS (SELECT * FROM (VALUES ('yesterday', 1), ('week_ago', 7), ('month_ago', 30)) AS t(anchor, back)),
metrics AS (SELECT DISTINCT metric FROM (VALUES ('feed_dau'), ('views_per_user'), ('ctr'),
            ('feed_stickiness'), ('message_dau'), ('messages_sent'), ('messages_per_user'),
            ('message_stickiness'), ('dau_both'), ('dau_feed_only')) AS t(metric)),
spine AS (SELECT metric, anchor, {_A} - back AS date FROM metrics, anchors)
SELECT spine.metric, anchor, spine.date, v.value
FROM spine LEFT JOIN v ON v.metric = spine.metric AND v.date = spine.date
"""

REPORT_SERIES_SQL = f"""
WITH f AS ({FEED}),
w AS (SELECT d, count(DISTINCT user_id) AS dau, count(*) FILTER (WHERE act = 'like') AS likes,
             count(*) FILTER (WHERE act = 'view') AS views
      FROM f WHERE d BETWEEN {_A} - 7 AND {_A} - 1 GROUP BY d)
SELECT 'weekly' AS section, 'DAU' AS metric, d AS date, CAST(dau AS DOUBLE) AS value FROM w
UNION ALL SELECT 'weekly', 'likes', d, CAST(likes AS DOUBLE) FROM w
UNION ALL SELECT 'weekly', 'views', d, CAST(views AS DOUBLE) FROM w
UNION ALL SELECT 'weekly', 'CTR', d, CAST(likes AS DOUBLE) / nullif(views, 0) FROM w
UNION ALL SELECT 'monthly', metric, date, value FROM ({_daily_metrics_sql(f"{_A} - 30", _A)})
"""

FEED_REPORT_DAILY_JOB_SQL = f"""
WITH f AS ({FEED}),
k AS (SELECT d AS date, count(DISTINCT user_id) AS DAU, count(*) FILTER (WHERE act = 'like') AS likes,
             count(*) FILTER (WHERE act = 'view') AS views,
             CAST(count(*) FILTER (WHERE act = 'like') AS DOUBLE) / nullif(count(*) FILTER (WHERE act = 'view'), 0) AS CTR
      FROM f WHERE d BETWEEN {_A} - 7 AND {_A} - 1 GROUP BY d)
SELECT *, CASE WHEN date = {_A} - 1 THEN
  'Report on ' || strftime(date, '%Y-%m-%d') || chr(10) || 'DAU: ' || DAU || chr(10) ||
  'Likes: ' || likes || chr(10) || 'Views: ' || views || chr(10) || 'CTR: ' ||
  coalesce(CAST(round(CTR, 3) AS VARCHAR), 'None') END AS text
FROM k
"""

FEED_QUALITY_DAILY_SQL = f"""
WITH g AS (SELECT user_id, post_id, action, time, gender, age, country, city, os, source, exp_group,
                  inserted_at, count(*) AS n
           FROM feed_actions
           GROUP BY user_id, post_id, action, time, gender, age, country, city, os, source,
                    exp_group, inserted_at),
h AS (SELECT *, CAST(make_timestamp(epoch_us(time)) AS DATE) AS d,
             {CLEAN_ACTION} AS act
      FROM g)
SELECT d AS date, sum(n)::BIGINT AS row_count, sum(n - 1)::BIGINT AS repeated_rows,
       sum(CASE WHEN inserted_at > time + INTERVAL 1 HOUR THEN n ELSE 0 END)::BIGINT AS late_rows,
       sum(CASE WHEN time > inserted_at THEN n ELSE 0 END)::BIGINT AS future_rows,
       sum(CASE WHEN act IS NULL OR act NOT IN ('view', 'like') THEN n ELSE 0 END)::BIGINT
         AS bad_action,
       sum(CASE WHEN action NOT IN ('view', 'like') AND act IN ('view', 'like') THEN n ELSE 0 END)::BIGINT
         AS raw_action_variants,
       sum(CASE WHEN gender IS NULL OR age IS NULL OR os IS NULL THEN n ELSE 0 END)::BIGINT
         AS null_dimension_rows,
       count(DISTINCT user_id) AS users
FROM h GROUP BY d
"""


def _report_lines_sql() -> str:
    rows = ", ".join(f"('{s}', {i}, '{label}', '{metric}', {-1 if places is None else places})"
                     for i, (s, label, metric, places) in enumerate(reports.REPORT_LINES))
    return f"SELECT * FROM (VALUES {rows}) AS t(section, pos, label, metric, places)"


def _number_sql(column: str) -> str:
    return (f"coalesce(CASE WHEN places < 0 THEN CAST(CAST({column} AS BIGINT) AS VARCHAR) "
            f"WHEN places = 2 THEN CAST(round({column}, 2) AS VARCHAR) "
            f"ELSE CAST(round({column}, 3) AS VARCHAR) END, 'None')")


_YWM = " ".join([f"{D.AS_OF - dt.timedelta(days=1)} (yesterday)/{D.AS_OF - dt.timedelta(days=7)}"
                 f" (week ago)/{D.AS_OF - dt.timedelta(days=30)} (month ago):"])

FULL_REPORT_JOB_SQL = f"""
WITH c AS ({PERIOD_COMPARISON_SQL}),
p AS (SELECT metric, max(CASE WHEN anchor = 'yesterday' THEN value END) AS y,
             max(CASE WHEN anchor = 'week_ago' THEN value END) AS w,
             max(CASE WHEN anchor = 'month_ago' THEN value END) AS m
      FROM c GROUP BY metric),
layout AS ({_report_lines_sql()}),
titles AS (SELECT * FROM (VALUES ('feed', 'feed'), ('messages', 'messages'),
                                 ('feed_and_messages', 'feed and messages')) AS t(section, title)),
l AS (SELECT section, pos, label || ': ' || {_number_sql('y')} || '/' || {_number_sql('w')} || '/'
             || {_number_sql('m')} AS line
      FROM layout LEFT JOIN p USING (metric))
SELECT section, 'Report on ' || title || ' {_YWM}' || chr(10) || string_agg(line, chr(10) ORDER BY pos)
       AS text
FROM l JOIN titles USING (section) GROUP BY section, title
"""
