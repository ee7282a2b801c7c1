"""Audience and engagement jobs over a folder of tables, with their reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulseboard.operators import audience
from pulseboard.plans import defaults as D
from pulseboard.plans.sql_parts import FEED, MESSAGES, date_sql
from pulseboard.sources import tables


def daily_feed_kpis(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Yesterday's feed DAU, likes, views and CTR."""
    return audience.daily_feed_kpis(tables.feed_actions(spark, root), as_of)


def weekly_feed_kpis(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Feed KPIs for each of the seven days ending yesterday."""
    return audience.weekly_feed_kpis(tables.feed_actions(spark, root), as_of)


def feed_engagement(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF,
                    days: int = 30) -> DataFrame:
    """Daily feed DAU, views per user and CTR over the last month."""
    return audience.feed_engagement(tables.feed_actions(spark, root), as_of, days)


def message_engagement(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF,
                       days: int = 30) -> DataFrame:
    """Daily senders, messages sent and messages per sender over the last month."""
    return audience.message_engagement(tables.message_actions(spark, root), as_of, days)


def feed_stickiness(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF, window: int = 30,
                    days: int = 30) -> DataFrame:
    """Daily feed DAU as a percent of the trailing-window distinct users."""
    return audience.feed_stickiness(tables.feed_actions(spark, root), as_of, window, days)


def message_stickiness(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF,
                       window: int = 30, days: int = 30) -> DataFrame:
    """Daily senders as a percent of the trailing-window distinct senders."""
    return audience.message_stickiness(tables.message_actions(spark, root), as_of, window, days)


def dau_both_products(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF,
                      days: int = 30) -> DataFrame:
    """Daily feed users who have ever sent a message."""
    return audience.dau_both_products(tables.feed_actions(spark, root),
                                      tables.message_actions(spark, root), as_of, days)


def dau_feed_only(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF,
                  days: int = 30) -> DataFrame:
    """Daily feed users who have never sent a message."""
    return audience.dau_feed_only(tables.feed_actions(spark, root),
                                  tables.message_actions(spark, root), as_of, days)


def dimension_kpis(spark: SparkSession, root: str, first: dt.date | None = None,
                   last: dt.date | None = None) -> DataFrame:
    """Daily feed KPIs by OS, gender and age; by default over every day of the log."""
    feed = tables.feed_actions(spark, root)
    if first is None or last is None:
        lo, hi = tables.time_span(feed)
        first, last = first or lo, last or hi
    return audience.dimension_kpis(feed, first, last)


_Y = D.AS_OF - dt.timedelta(days=1)

DAILY_FEED_KPIS_SQL = f"""
WITH f AS ({FEED})
SELECT d AS date, count(DISTINCT user_id) AS DAU, count(*) FILTER (WHERE act = 'like') AS likes,
       count(*) FILTER (WHERE act = 'view') AS views,
       CAST(count(*) FILTER (WHERE act = 'like') AS DOUBLE) / nullif(count(*) FILTER (WHERE act = 'view'), 0) AS CTR
FROM f WHERE d = {date_sql(_Y)} GROUP BY d
"""

WEEKLY_FEED_KPIS_SQL = f"""
WITH f AS ({FEED})
SELECT d AS date, count(DISTINCT user_id) AS DAU, count(*) FILTER (WHERE act = 'like') AS likes,
       count(*) FILTER (WHERE act = 'view') AS views,
       CAST(count(*) FILTER (WHERE act = 'like') AS DOUBLE) / nullif(count(*) FILTER (WHERE act = 'view'), 0) AS CTR
FROM f WHERE d BETWEEN {date_sql(D.AS_OF)} - 7 AND {date_sql(D.AS_OF)} - 1 GROUP BY d
"""

FEED_ENGAGEMENT_SQL = f"""
WITH f AS ({FEED})
SELECT d AS date, count(DISTINCT user_id) AS DAU,
       CAST(count(*) FILTER (WHERE act = 'view') AS DOUBLE) / count(DISTINCT user_id) AS views_per_user,
       CAST(count(*) FILTER (WHERE act = 'like') AS DOUBLE) / nullif(count(*) FILTER (WHERE act = 'view'), 0) AS CTR
FROM f WHERE d BETWEEN {date_sql(D.AS_OF)} - 30 AND {date_sql(D.AS_OF)} GROUP BY d
"""

MESSAGE_ENGAGEMENT_SQL = f"""
WITH m AS ({MESSAGES})
SELECT d AS date, count(DISTINCT user_id) AS DAU, count(*) AS messages_sent,
       CAST(count(*) AS DOUBLE) / count(DISTINCT user_id) AS messages_per_user
FROM m WHERE d BETWEEN {date_sql(D.AS_OF)} - 30 AND {date_sql(D.AS_OF)} GROUP BY d
"""


def _stickiness_sql(source: str) -> str:
    return f"""
WITH a AS (SELECT DISTINCT user_id, d FROM ({source})
           WHERE d BETWEEN {date_sql(D.AS_OF)} - 59 AND {date_sql(D.AS_OF)}),
days AS (SELECT d, count(*) AS dau FROM a
         WHERE d BETWEEN {date_sql(D.AS_OF)} - 30 AND {date_sql(D.AS_OF)} GROUP BY d),
mau AS (SELECT days.d, count(DISTINCT a.user_id) AS mau FROM days
        JOIN a ON a.d BETWEEN days.d - 29 AND days.d GROUP BY days.d)
SELECT days.d AS date, dau AS DAU, mau AS MAU, 100.0 * dau / mau AS stickiness
FROM days JOIN mau USING (d)
"""


FEED_STICKINESS_SQL = _stickiness_sql(FEED)
MESSAGE_STICKINESS_SQL = _stickiness_sql(MESSAGES)

_OVERLAP = f"""
WITH u AS (SELECT DISTINCT user_id, d FROM ({FEED})
           WHERE d BETWEEN {date_sql(D.AS_OF)} - 30 AND {date_sql(D.AS_OF)}),
s AS (SELECT DISTINCT user_id FROM message_actions)
SELECT u.d AS date, count_if(s.user_id IS NOT NULL) AS both_dau,
       count_if(s.user_id IS NULL) AS only_dau
FROM u LEFT JOIN s ON u.user_id = s.user_id GROUP BY u.d
"""

DAU_BOTH_PRODUCTS_SQL = f"SELECT date, both_dau AS DAU FROM ({_OVERLAP})"
DAU_FEED_ONLY_SQL = f"SELECT date, only_dau AS DAU FROM ({_OVERLAP})"

DIMENSION_KPIS_SQL = f"""
WITH f AS ({FEED}),
s AS (SELECT d, user_id, act, 'os' AS dimension, os AS dimension_value FROM f
      UNION ALL SELECT d, user_id, act, 'gender', CAST(gender AS VARCHAR) FROM f
      UNION ALL SELECT d, user_id, act, 'age', CAST(age AS VARCHAR) FROM f)
SELECT d AS date, dimension, dimension_value, count(DISTINCT user_id) AS DAU,
       count(*) FILTER (WHERE act = 'like') AS likes, count(*) FILTER (WHERE act = 'view') AS views,
       CAST(count(*) FILTER (WHERE act = 'like') AS DOUBLE) / nullif(count(*) FILTER (WHERE act = 'view'), 0) AS CTR
FROM s GROUP BY d, dimension, dimension_value
"""
