"""Reports on how users come, browse, like and answer, and the user table, over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulseboard.operators import profile, related, replies, usage
from pulseboard.plans import defaults as D
from pulseboard.plans.sql_parts import FEED, MESSAGES, date_sql
from pulseboard.sources import sinks, tables


def retention_job(spark: SparkSession, root: str, as_of: dt.date = D.LAST_DAY) -> DataFrame:
    """Of the users who first came on a day through a channel, how many are back n days later."""
    return usage.retention(tables.feed_actions(spark, root), as_of)


def audience_flow_job(spark: SparkSession, root: str, as_of: dt.date = D.LAST_DAY) -> DataFrame:
    """The new, retained, returned and lost users behind each week's change in audience."""
    return usage.audience_flow({"feed": tables.feed_actions(spark, root),
                                "messages": tables.message_actions(spark, root)}, as_of)


def session_report_job(spark: SparkSession, root: str) -> DataFrame:
    """How many visits users make each day, how long they last and what is viewed in them."""
    return usage.session_report(sinks.materialize(usage.sessions(tables.feed_actions(spark, root))))


def post_report_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each day's posts with the widest reach, and where they stood the day before."""
    return usage.top_posts(sinks.materialize(usage.post_reach(tables.feed_actions(spark, root))), k)


def reply_report_job(spark: SparkSession, root: str, within_seconds: int = 86400) -> DataFrame:
    """How many of each day's messages get an answer, and how soon."""
    sent = tables.message_actions(spark, root)
    return replies.reply_report(sinks.materialize(replies.reply_times(sent, within_seconds)))


def related_posts_job(spark: SparkSession, root: str, k: int = 10, min_shared: int = 2) -> DataFrame:
    """For each post, the posts that the same users like: candidates for recommendations."""
    likers = sinks.materialize(related.post_likers(tables.feed_actions(spark, root)))
    return related.related_posts(related.shared_likers(likers, min_shared), k)


def user_profile_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish the user table, which other jobs read with ``sinks.read_published``."""
    store = store or sinks.job_store(spark, "user_profile", root, "users")
    return sinks.publish(profile.user_profile(tables.feed_actions(spark, root),
                                              tables.message_actions(spark, root)), store)


RETENTION_JOB_SQL = f"""
WITH a AS (SELECT user_id, d, min(source) AS source FROM ({FEED})
           WHERE d <= {date_sql(D.LAST_DAY)} GROUP BY ALL),
u AS (SELECT a.user_id, a.d AS cohort_date, a.source FROM a
      JOIN (SELECT user_id, min(d) AS d FROM a GROUP BY 1) f ON a.user_id = f.user_id AND a.d = f.d),
c AS (SELECT cohort_date, source, count(*) AS cohort_size FROM u GROUP BY ALL),
n AS (SELECT *, unnest(range(date_diff('day', cohort_date, {date_sql(D.LAST_DAY)}) + 1)) AS day_number
      FROM c),
r AS (SELECT cohort_date, u.source, date_diff('day', cohort_date, a.d) AS day_number,
             count(*) AS retained FROM u JOIN a USING (user_id) GROUP BY ALL)
SELECT n.cohort_date, n.source, n.day_number, cohort_size, coalesce(retained, 0) AS retained,
       coalesce(retained, 0) / cohort_size AS retention
FROM n LEFT JOIN r ON n.cohort_date = r.cohort_date AND n.day_number = r.day_number
                  AND n.source IS NOT DISTINCT FROM r.source"""

AUDIENCE_FLOW_JOB_SQL = f"""
WITH a AS (SELECT DISTINCT product, user_id, CAST(date_trunc('week', d) AS DATE) AS week FROM (
             SELECT 'feed' AS product, user_id, d FROM ({FEED})
             UNION ALL SELECT 'messages', user_id, d FROM ({MESSAGES}))
           WHERE CAST(date_trunc('week', d) AS DATE) + 6 <= {date_sql(D.LAST_DAY)}),
w AS (SELECT product, CAST(unnest(generate_series(min(week), (SELECT CAST(date_trunc('week',
        {date_sql(D.LAST_DAY)} - 6) AS DATE)), INTERVAL 7 DAY)) AS DATE) AS week
      FROM a GROUP BY product),
s AS (SELECT *, EXISTS (SELECT 1 FROM a b WHERE b.product = a.product AND b.user_id = a.user_id
                        AND b.week = a.week - 7) AS last_week,
             EXISTS (SELECT 1 FROM a b WHERE b.product = a.product AND b.user_id = a.user_id
                     AND b.week < a.week) AS earlier,
             EXISTS (SELECT 1 FROM a b WHERE b.product = a.product AND b.user_id = a.user_id
                     AND b.week = a.week + 7) AS next_week FROM a)
SELECT w.product, w.week, count(*) FILTER (s.week = w.week) AS active,
       count(*) FILTER (s.week = w.week AND NOT earlier) AS new_users,
       count(*) FILTER (s.week = w.week AND last_week) AS retained,
       count(*) FILTER (s.week = w.week AND earlier AND NOT last_week) AS returned,
       count(*) FILTER (s.week = w.week - 7 AND NOT next_week) AS lost
FROM w LEFT JOIN s ON s.product = w.product AND s.week IN (w.week, w.week - 7) GROUP BY ALL"""

SESSION_REPORT_JOB_SQL = f"""
WITH r AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 30 MINUTE,
                              TRUE) AS begins FROM ({FEED})),
n AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY t RANGE UNBOUNDED PRECEDING)
             AS visit FROM r),
s AS (SELECT user_id, CAST(min(t) AS DATE) AS date, (epoch_us(max(t)) - epoch_us(min(t))) / 1e6 AS seconds,
             count(*) FILTER (act = 'view') AS views, count(*) FILTER (act = 'like') AS likes
      FROM n GROUP BY user_id, visit)
SELECT date, count(*) AS sessions, count(DISTINCT user_id) AS users, avg(seconds) AS mean_seconds,
       quantile_disc(seconds, 0.9) AS p90_seconds, sum(views) / count(*) AS views_per_session,
       count(*) FILTER (likes > 0) AS liking_sessions
FROM s GROUP BY date"""

POST_REPORT_JOB_SQL = f"""
WITH p AS (SELECT d AS date, post_id, count(DISTINCT user_id) FILTER (act = 'view') AS viewers,
                  count(*) FILTER (act = 'view') AS views, count(*) FILTER (act = 'like') AS likes
           FROM ({FEED}) GROUP BY ALL HAVING viewers > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY viewers DESC, post_id) AS rank FROM p)
SELECT r.date, r.rank, r.post_id, r.viewers, r.views, r.likes, r.likes / r.views AS CTR,
       b.rank AS rank_day_before
FROM r LEFT JOIN r b ON b.post_id = r.post_id AND b.date = r.date - 1 WHERE r.rank <= 10"""

REPLY_REPORT_JOB_SQL = f"""
WITH m AS (SELECT row_number() OVER () AS n, * FROM ({MESSAGES}) WHERE user_id <> receiver_id),
r AS (SELECT m.n, m.d AS date, (epoch_us(min(a.t)) - epoch_us(any_value(m.t))) / 1e6 AS seconds
      FROM m LEFT JOIN m a ON a.user_id = m.receiver_id AND a.receiver_id = m.user_id
                          AND a.t > m.t AND a.t <= m.t + INTERVAL 24 HOUR GROUP BY ALL)
SELECT date, count(*) AS messages, count(seconds) AS answered,
       count(seconds) / count(*) AS answered_share,
       quantile_disc(seconds, 0.5) AS median_reply_seconds
FROM r GROUP BY date"""

RELATED_POSTS_JOB_SQL = f"""
WITH l AS (SELECT DISTINCT post_id, user_id FROM ({FEED}) WHERE act = 'like'),
n AS (SELECT post_id, count(*) AS likers FROM l GROUP BY post_id),
p AS (SELECT a.post_id, b.post_id AS related_post_id, count(*) AS shared_users
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.post_id <> b.post_id
      GROUP BY ALL HAVING count(*) >= 2),
s AS (SELECT p.*, shared_users / (a.likers + b.likers - shared_users) AS similarity
      FROM p JOIN n a ON a.post_id = p.post_id JOIN n b ON b.post_id = related_post_id)
SELECT post_id, row_number() OVER (PARTITION BY post_id ORDER BY similarity DESC, shared_users DESC,
                                   related_post_id) AS rank, related_post_id, shared_users, similarity
FROM s QUALIFY rank <= 10"""

_PROFILE_ATTRIBUTES = ["gender", "age", "country", "city", "os", "source", "exp_group"]
USER_PROFILE_JOB_SQL = f"""
WITH r AS (SELECT user_id, time, {", ".join(_PROFILE_ATTRIBUTES)}, 'feed' AS log FROM feed_actions
           UNION ALL SELECT user_id, time, {", ".join(_PROFILE_ATTRIBUTES)}, 'messages'
           FROM message_actions),
t AS (SELECT *, make_timestamp(epoch_us(time)) AS t FROM r)
SELECT user_id, {", ".join(f"first({c} ORDER BY t DESC, {c} DESC) FILTER ({c} IS NOT NULL) AS {c}"
                           for c in _PROFILE_ATTRIBUTES)},
       min(t) AS first_seen, max(t) AS last_seen,
       count(DISTINCT CAST(t AS DATE)) FILTER (log = 'feed') AS feed_days,
       count(DISTINCT CAST(t AS DATE)) FILTER (log = 'messages') AS message_days
FROM t GROUP BY user_id"""
