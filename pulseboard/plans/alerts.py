"""Alerting jobs: 15-minute metric series, detectors, alert texts and forecast checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.columns import as_timestamp, ratio
from pulseboard.operators import anomaly, breakdown, forecast, series
from pulseboard.plans import defaults as D
from pulseboard.plans.sql_parts import FEED, MESSAGES, ts_sql
from pulseboard.sources import sinks, tables

ALERT_CHANNEL = "alerts"


def _series(spark, root, now, days=D.SERIES_DAYS, filled=False) -> DataFrame:
    feed, messages = tables.feed_actions(spark, root), tables.message_actions(spark, root)
    build = series.metric_series_filled if filled else series.metric_series
    return build(feed, messages, as_timestamp(now), days, D.BUCKET_SECONDS)


def _long(spark, root, now, days=D.SERIES_DAYS) -> DataFrame:
    """The long series, computed once: every detector step reads the stored copy."""
    return series.long_series(sinks.materialize(_series(spark, root, now, days)))


def metric_series(spark: SparkSession, root: str, now: dt.datetime = D.NOW,
                  days: int = D.SERIES_DAYS) -> DataFrame:
    """Closed 15-minute buckets of the last 14 days with both feed and message rows."""
    return _series(spark, root, now, days)


def metric_series_filled(spark: SparkSession, root: str, now: dt.datetime = D.NOW,
                         days: int = D.SERIES_DAYS) -> DataFrame:
    """Every closed 15-minute bucket of the last 14 days, zeros where a product was silent."""
    return _series(spark, root, now, days, filled=True)


def day_over_day(spark: SparkSession, root: str, now: dt.datetime = D.NOW) -> DataFrame:
    """Each metric's deviation from the same bucket one day earlier."""
    return anomaly.day_over_day(_long(spark, root, now))


def anomaly_threshold(spark: SparkSession, root: str, now: dt.datetime = D.NOW,
                      threshold: float = D.THRESHOLD, latest_only: bool = False) -> DataFrame:
    """Day-over-day deviation alerts above a threshold."""
    return anomaly.anomaly_threshold(_long(spark, root, now), threshold, latest_only)


def anomaly_iqr(spark: SparkSession, root: str, now: dt.datetime = D.NOW, alpha: float = 0.1,
                radius_seconds: int = 3600) -> DataFrame:
    """Interquartile-band alerts from yesterday's values within an hour of the same time."""
    return anomaly.anomaly_iqr(_long(spark, root, now), alpha, radius_seconds)


def _latest_alerts(long: DataFrame, threshold: float) -> DataFrame:
    return anomaly.alert_messages(anomaly.anomaly_threshold(long, threshold, latest_only=True))


def alert_messages(spark: SparkSession, root: str, now: dt.datetime = D.NOW,
                   threshold: float = D.THRESHOLD, outbox: str | None = None) -> DataFrame:
    """Texts for metrics whose newest bucket breaches the day-over-day threshold.

    Each text is appended to the outbox once per ``(metric, ts)``, also when
    the job runs again.
    """
    run = sinks.job_store(spark, "alerts", root, f"messages/now={as_timestamp(now):%Y%m%dT%H%M%S}")
    messages = sinks.store_run(_latest_alerts(_long(spark, root, now), threshold), run)
    path = outbox or sinks.job_store(spark, "alerts", root, "outbox")
    sinks.to_outbox(spark, path, messages.select(
        F.lit(ALERT_CHANNEL).alias("channel"), F.col("ts").alias("as_of"),
        F.concat(F.lit("day_over_day:"), F.col("metric")).alias("kind"), "text"))
    return messages


def alert_context(spark: SparkSession, root: str, now: dt.datetime = D.NOW,
                  threshold: float = D.THRESHOLD) -> DataFrame:
    """Yesterday's and today's curves of each alerting metric, for the alert chart."""
    now = as_timestamp(now)
    long = _long(spark, root, now)
    return anomaly.alert_context(long, _latest_alerts(long, threshold), now.date())


def seasonal_baseline(spark: SparkSession, root: str, now: dt.datetime = D.NOW,
                      holdout: int = 1) -> DataFrame:
    """Linear trend plus time-of-day profile per metric, with an 80% band."""
    return anomaly.seasonal_baseline(_long(spark, root, now), holdout)


def seasonal_alerts(spark: SparkSession, root: str, now: dt.datetime = D.NOW,
                    holdout: int = 1) -> DataFrame:
    """The held-out newest bucket of each metric judged against its seasonal band."""
    long = _long(spark, root, now)
    return anomaly.seasonal_alerts(anomaly.seasonal_baseline(long, holdout), long)


def alert_backfill(spark: SparkSession, root: str, start: dt.datetime | None = None,
                   end: dt.datetime | None = None, train_days: int = 14) -> DataFrame:
    """Every bucket of the history judged against a baseline refitted on the 14 days before it.

    By default the range covers the whole feed log.
    """
    feed, messages = tables.feed_actions(spark, root), tables.message_actions(spark, root)
    if start is None or end is None:
        lo, hi = tables.time_span(feed)
        start = start or dt.datetime.combine(lo, dt.time())
        end = end or dt.datetime.combine(hi + dt.timedelta(days=1), dt.time())
    start, end = as_timestamp(start), as_timestamp(end)
    history = start - dt.timedelta(days=train_days)
    wide = series.feed_buckets(feed, history, end).join(
        series.message_buckets(messages, history, end), "ts", "inner")
    wide = sinks.materialize(
        wide.withColumn("CTR", F.try_divide(F.col("likes").cast("double"), F.col("views")))
        .withColumn("hm", F.date_format("ts", "HH:mm")))
    return anomaly.alert_backfill(series.long_series(wide), start, end, train_days)


def forecast_band(spark: SparkSession, root: str, now: dt.datetime = D.NOW,
                  holdout: int = 1) -> DataFrame:
    """Trend plus daily and weekly seasonality per metric, forecast and 80% band."""
    return forecast.forecast_band(_long(spark, root, now), holdout)


def _forecast_verdicts(long: DataFrame, holdout: int = 1) -> DataFrame:
    band = forecast.forecast_band(long, holdout)
    return (anomaly.band_verdicts(band, long, "yhat_lower", "yhat_upper")
            .select("metric", "ts", F.col("y").alias("current_value"), "yhat", "yhat_lower",
                    "yhat_upper", "is_alert", "diff", "p"))


def anomaly_forecast(spark: SparkSession, root: str, now: dt.datetime = D.NOW) -> DataFrame:
    """Alert when a metric's newest bucket leaves its forecast band; with deviation and error."""
    return _forecast_verdicts(_long(spark, root, now))


def forecast_errors(spark: SparkSession, root: str, now: dt.datetime = D.NOW,
                    holdout: int = 4) -> DataFrame:
    """Per-point forecast errors and the held-out MAE and MAPE per metric."""
    return forecast.forecast_errors(forecast.forecast_band(_long(spark, root, now), holdout))


def forecast_view(spark: SparkSession, root: str, now: dt.datetime = D.NOW, holdout: int = 4,
                  n_values: int = 96) -> DataFrame:
    """The last day of actuals per metric with the band on the predicted tail."""
    return forecast.forecast_view(forecast.forecast_band(_long(spark, root, now), holdout), n_values)


def _seasonal_verdicts(long: DataFrame) -> DataFrame:
    return (anomaly.seasonal_alerts(anomaly.seasonal_baseline(long, 1), long)
            .select("metric", "ts", "current_value", "yhat", F.col("lower").alias("yhat_lower"),
                    F.col("upper").alias("yhat_upper"), "is_alert", "diff", "p"))


def _threshold_verdicts(long: DataFrame) -> DataFrame:
    return (anomaly.anomaly_threshold(long, D.THRESHOLD, latest_only=True)
            .select("metric", "ts", "current_value", F.lit(None).cast("double").alias("yhat"),
                    F.lit(None).cast("double").alias("yhat_lower"),
                    F.lit(None).cast("double").alias("yhat_upper"), "is_alert", "diff",
                    F.lit(None).cast("double").alias("p")))


def _iqr_verdicts(long: DataFrame) -> DataFrame:
    return (anomaly.latest(anomaly.anomaly_iqr(long))
            .select("metric", "ts", "current_value", F.lit(None).cast("double").alias("yhat"),
                    F.col("lower").alias("yhat_lower"), F.col("upper").alias("yhat_upper"),
                    "is_alert", "diff", F.lit(None).cast("double").alias("p")))


# Rules the alert job can apply to the newest bucket; each returns the same columns.
DETECTORS = {
    "forecast": _forecast_verdicts,
    "seasonal": _seasonal_verdicts,
    "threshold": _threshold_verdicts,
    "iqr": _iqr_verdicts,
}


def alert_job(spark: SparkSession, root: str, now: dt.datetime = D.NOW,
              outbox: str | None = None, detector: str = "forecast") -> DataFrame:
    """Periodic alert run: series, a check of the newest bucket, texts to the outbox.

    ``detector`` picks the rule: the forecast band (default), the seasonal
    baseline band, the day-over-day threshold or the interquartile band.
    """
    verdicts = DETECTORS[detector](_long(spark, root, now)).withColumn(
        "text", F.when(F.col("is_alert"),
                       anomaly.alert_text(F.col("metric"), F.col("current_value"), F.col("diff"),
                                          F.col("p"))))
    run = sinks.job_store(spark, "alert_job", root,
                          f"verdicts/{detector}/now={as_timestamp(now):%Y%m%dT%H%M%S}")
    verdicts = sinks.store_run(verdicts, run)
    path = outbox or sinks.job_store(spark, "alert_job", root, "outbox")
    sinks.to_outbox(spark, path, verdicts.filter("is_alert").select(
        F.lit(ALERT_CHANNEL).alias("channel"), F.col("ts").alias("as_of"),
        F.concat(F.lit(detector + ":"), F.col("metric")).alias("kind"), "text"))
    return verdicts


def alert_job_by_detector(spark: SparkSession, root: str, now: dt.datetime = D.NOW,
                          detector: str = "forecast", outbox: str | None = None) -> DataFrame:
    """The newest bucket judged by all four detectors side by side; ``detector`` decides on alerts.

    A verdict is false where the value or its band is missing. Texts of alerts go to the
    outbox once per metric and bucket. ``forecast_error`` is that of the chosen detector,
    and NULL for the two that do not forecast.
    """
    long = _long(spark, root, now)
    found = anomaly.latest(anomaly.day_over_day(long)).select("metric", "ts", "current_value", "diff")
    for name, judge in DETECTORS.items():
        found = found.join(judge(long).select(
            "metric", F.col("is_alert").alias(f"{name}_alert"), F.col("yhat").alias(f"{name}_yhat"),
            F.col("ts").alias("judged_ts")), "metric", "left").withColumn(
            # A metric without a value now is judged at an older bucket, which does not count.
            f"{name}_alert", F.coalesce(F.col(f"{name}_alert") & (F.col("judged_ts") == F.col("ts")),
                                        F.lit(False))).drop("judged_ts")
    error = F.round(F.abs(100 * ratio(F.col("current_value") - F.col(f"{detector}_yhat"),
                                      "current_value")), 2)
    found = found.withColumn("is_alert", F.col(f"{detector}_alert")).withColumn("forecast_error", error)
    forecast_line = F.when(F.col("forecast_error").isNotNull(), F.format_string(
        "\nrelative forecast error %.2f%%", "forecast_error")).otherwise("")
    text = F.concat(anomaly.alert_text(F.col("metric"), F.col("current_value"), F.col("diff")),
                    forecast_line)
    verdicts = sinks.store_run(found.select(
        "metric", "ts", "current_value", "diff", "threshold_alert", "iqr_alert", "seasonal_alert",
        "forecast_alert", "is_alert", "forecast_error", F.when(F.col("is_alert"), text).alias("text")),
        sinks.job_store(spark, "alert_detectors", root,
                        f"verdicts/{detector}/now={as_timestamp(now):%Y%m%dT%H%M%S}"))
    sinks.to_outbox(spark, outbox or sinks.job_store(spark, "alert_detectors", root, "outbox"),
                    verdicts.filter("is_alert").select(
        F.lit(ALERT_CHANNEL).alias("channel"), F.col("ts").alias("as_of"),
        F.concat(F.lit(detector + ":"), F.col("metric")).alias("kind"), "text"))
    return verdicts


def alert_breakdown_job(spark: SparkSession, root: str, now: dt.datetime = D.NOW,
                        threshold: float = D.THRESHOLD) -> DataFrame:
    """For each metric that alerts day over day, which user groups moved since yesterday."""
    scored = anomaly.anomaly_threshold(_long(spark, root, now), threshold, latest_only=True)
    return breakdown.alert_breakdown(
        tables.feed_actions(spark, root), tables.message_actions(spark, root),
        scored.filter("is_alert").collect(), D.BUCKET_SECONDS)


def forecast_backtest_job(spark: SparkSession, root: str, now: dt.datetime = D.NOW,
                          holdout: int = 4) -> DataFrame:
    """Hold out the last hour of each metric, report its errors next to the band."""
    band = forecast.forecast_band(_long(spark, root, now), holdout)
    errors = forecast.forecast_errors(band)
    return errors.filter("is_holdout").select("metric", "ts", "y", "yhat", "yhat_lower",
                                              "yhat_upper", "e", "p", "mae", "mape")


def _series_sql(filled: bool = False) -> str:
    start, end = series.series_range(D.NOW, D.SERIES_DAYS, D.BUCKET_SECONDS)
    bucket = "make_timestamp(CAST(floor(epoch_us(t) / 900000000) * 900000000 AS BIGINT))"
    fb = f"""SELECT {bucket} AS ts, count(DISTINCT user_id) AS DAU_feed,
                count(*) FILTER (WHERE act = 'like') AS likes, count(*) FILTER (WHERE act = 'view') AS views
         FROM ({FEED}) WHERE t >= {ts_sql(start)} AND t < {ts_sql(end)} GROUP BY 1"""
    mb = f"""SELECT {bucket} AS ts, count(DISTINCT user_id) AS DAU_messages,
                count(*) AS messages_sent
         FROM ({MESSAGES}) WHERE t >= {ts_sql(start)} AND t < {ts_sql(end)} GROUP BY 1"""
    if filled:
        body = f"""
WITH spine AS (SELECT unnest(generate_series({ts_sql(start)}, {ts_sql(end)} - INTERVAL 15 MINUTE,
                                             INTERVAL 15 MINUTE)) AS ts),
fb AS ({fb}), mb AS ({mb}),
j AS (SELECT spine.ts, coalesce(DAU_feed, 0) AS DAU_feed, coalesce(likes, 0) AS likes,
             coalesce(views, 0) AS views, coalesce(DAU_messages, 0) AS DAU_messages,
             coalesce(messages_sent, 0) AS messages_sent
      FROM spine LEFT JOIN fb USING (ts) LEFT JOIN mb USING (ts))"""
    else:
        body = f"""
WITH fb AS ({fb}), mb AS ({mb}),
j AS (SELECT * FROM fb JOIN mb USING (ts))"""
    return body + """
SELECT ts, CAST(ts AS DATE) AS date, strftime(ts, '%H:%M') AS hm, DAU_feed, likes, views,
       CAST(likes AS DOUBLE) / nullif(views, 0) AS CTR, DAU_messages, messages_sent
FROM j"""


METRIC_SERIES_SQL = _series_sql()
METRIC_SERIES_FILLED_SQL = _series_sql(filled=True)

_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS metric, ts, hm, CAST({m} AS DOUBLE) AS value FROM s"
    for m in series.METRICS)

_DOD_SQL = f"""
WITH s AS ({METRIC_SERIES_SQL}), l AS ({_LONG_SQL})
SELECT l.metric, l.ts, l.value AS current_value, p.value AS day_ago_value,
       CASE WHEN l.value IS NOT NULL AND p.value IS NOT NULL
            THEN 1 - least(l.value, p.value) / nullif(greatest(l.value, p.value), 0) END AS diff
FROM l LEFT JOIN l AS p ON p.metric = l.metric AND p.ts = l.ts - INTERVAL 1 DAY
"""

DAY_OVER_DAY_SQL = _DOD_SQL

ANOMALY_THRESHOLD_SQL = f"""
SELECT *, coalesce(diff > {D.THRESHOLD}, false) AS is_alert FROM ({_DOD_SQL})
"""

_LATEST_ALERTS_SQL = f"""
SELECT * FROM ({ANOMALY_THRESHOLD_SQL}) AS a
WHERE ts = (SELECT max(ts) FROM ({METRIC_SERIES_SQL})) AND is_alert
"""

ALERT_MESSAGES_SQL = f"""
SELECT metric, ts, current_value, diff,
       'Metric ' || metric || ':' || chr(10) || 'current value = ' || printf('%.2f', current_value)
       || chr(10) || 'deviation from yesterday ' || printf('%.2f', diff * 100.0) || '%' AS text
FROM ({_LATEST_ALERTS_SQL})
"""

ALERT_CONTEXT_SQL = f"""
WITH s AS ({METRIC_SERIES_SQL}), l AS ({_LONG_SQL})
SELECT l.metric, CAST(l.ts AS DATE) AS date, l.hm, l.value
FROM l WHERE l.metric IN (SELECT metric FROM ({_LATEST_ALERTS_SQL}))
  AND CAST(l.ts AS DATE) IN (DATE '{D.NOW.date()}', DATE '{D.NOW.date()}' - 1)
"""



def _breakdown_sql() -> str:
    def groups(log, dim, metric, value):
        side = "t >= a.ts{0} AND t < a.ts{0} + INTERVAL 15 MINUTE"
        now, before = side.format(""), side.format(" - INTERVAL 1 DAY")
        return f"""
SELECT a.metric, '{dim}' AS dimension, CAST({dim} AS VARCHAR) AS dimension_value,
       {value.format(now)} AS current_value, {value.format(before)} AS day_ago_value,
       any_value(a.current_value - a.day_ago_value) AS total
FROM a JOIN {log} ON ({now}) OR ({before}) WHERE a.metric = '{metric}' GROUP BY ALL"""

    likes, views = ("count(*) FILTER (WHERE act = '" + act + "' AND {0})" for act in ("like", "view"))
    users, rows = "count(DISTINCT user_id) FILTER (WHERE {0})", "count(*) FILTER (WHERE {0})"
    metrics = [("f", "DAU_feed", users), ("f", "likes", likes), ("f", "views", views),
               ("f", "CTR", f"{likes}::DOUBLE / nullif({views}, 0)"),
               ("m", "DAU_messages", users), ("m", "messages_sent", rows)]
    parts = [groups(log, dim, metric, f"CAST({value} AS DOUBLE)")
             for log, metric, value in metrics for dim in breakdown.DIMENSIONS]
    messages = MESSAGES.replace("gender,", "country, city, source, exp_group, gender,")
    return f"""
WITH a AS ({_LATEST_ALERTS_SQL}), f AS ({FEED}), m AS ({messages}),
g AS ({" UNION ALL ".join(parts)})
SELECT metric, dimension, dimension_value, current_value, day_ago_value,
       current_value - day_ago_value AS change,
       CASE WHEN metric <> 'CTR' THEN (current_value - day_ago_value) / total END AS share
FROM g
"""


ALERT_BREAKDOWN_JOB_SQL = _breakdown_sql()

ANOMALY_IQR_SQL = f"""
WITH s AS ({METRIC_SERIES_SQL}), l AS ({_LONG_SQL}),
w AS (SELECT metric, ts, value,
             quantile_cont(value, 0.25) OVER fr AS q25, quantile_cont(value, 0.75) OVER fr AS q75
      FROM l WINDOW fr AS (PARTITION BY metric ORDER BY CAST(epoch(ts) AS BIGINT)
                           RANGE BETWEEN 90000 PRECEDING AND 82800 PRECEDING)),
d AS ({_DOD_SQL})
SELECT w.metric, w.ts, w.value AS current_value,
       CASE WHEN w.value IS NOT NULL THEN q25 - 0.1 * (q75 - q25) END AS lower,
       CASE WHEN w.value IS NOT NULL THEN q75 + 0.1 * (q75 - q25) END AS upper,
       d.diff,
       coalesce(w.value < q25 - 0.1 * (q75 - q25) OR w.value > q75 + 0.1 * (q75 - q25), false)
         AS is_alert
FROM w JOIN d ON w.metric = d.metric AND w.ts = d.ts
"""

_BASELINE_SQL = f"""
WITH s AS ({METRIC_SERIES_SQL}), l AS ({_LONG_SQL}),
p AS (SELECT *, epoch(ts) AS x,
             row_number() OVER (PARTITION BY metric ORDER BY ts DESC) <= 1 AS is_holdout
      FROM l WHERE value IS NOT NULL),
line AS (SELECT metric, count(*) AS n, regr_slope(value, x) AS b, regr_intercept(value, x) AS a
         FROM p WHERE NOT is_holdout GROUP BY metric HAVING count(*) >= 3),
prof AS (SELECT p.metric, hm, avg(value - (a + b * x)) AS s
         FROM p JOIN line USING (metric) WHERE NOT is_holdout GROUP BY p.metric, hm),
fit AS (SELECT p.*, a + b * x + coalesce(prof.s, 0) AS yhat
        FROM p JOIN line USING (metric) LEFT JOIN prof USING (metric, hm)),
sd AS (SELECT metric, stddev_samp(value - yhat) AS sd FROM fit WHERE NOT is_holdout
       GROUP BY metric)
SELECT metric, ts, value AS y, yhat, yhat - 1.2815516 * sd AS lower, yhat + 1.2815516 * sd AS upper,
       is_holdout
FROM fit JOIN sd USING (metric)
"""

SEASONAL_BASELINE_SQL = _BASELINE_SQL

SEASONAL_ALERTS_SQL = f"""
WITH b AS ({_BASELINE_SQL}), d AS ({_DOD_SQL}),
h AS (SELECT b.metric, b.ts, y AS current_value, yhat, lower, upper,
             coalesce(y < lower OR y > upper, false) AS is_alert, y - yhat AS e,
             100.0 * (y - yhat) / nullif(y, 0) AS p, d.diff
      FROM b JOIN d ON b.metric = d.metric AND b.ts = d.ts WHERE is_holdout)
SELECT *, avg(abs(e)) OVER (PARTITION BY metric) AS mae,
       avg(abs(round(p, 2))) OVER (PARTITION BY metric) AS mape
FROM h
"""


def _backfill_sql() -> str:
    bucket = "make_timestamp(CAST(floor(epoch_us(t) / 900000000) * 900000000 AS BIGINT))"
    feed = f"""SELECT {bucket} AS ts, count(DISTINCT user_id) AS DAU_feed,
                 count(*) FILTER (WHERE act = 'like') AS likes,
                 count(*) FILTER (WHERE act = 'view') AS views FROM ({FEED}) GROUP BY 1"""
    msgs = f"""SELECT {bucket} AS ts, count(DISTINCT user_id) AS DAU_messages,
                 count(*) AS messages_sent FROM ({MESSAGES}) GROUP BY 1"""
    span = (f"(SELECT CAST(min(CAST(make_timestamp(epoch_us(time)) AS DATE)) AS TIMESTAMP) AS lo, "
            f"CAST(max(CAST(make_timestamp(epoch_us(time)) AS DATE)) + 1 AS TIMESTAMP) AS hi "
            f"FROM feed_actions)")
    return f"""
WITH s AS (SELECT ts, strftime(ts, '%H:%M') AS hm, DAU_feed, likes, views,
                  CAST(likes AS DOUBLE) / nullif(views, 0) AS CTR, DAU_messages, messages_sent
           FROM ({feed}) JOIN ({msgs}) USING (ts)),
l AS ({" UNION ALL ".join(f"SELECT '{m}' AS metric, ts, hm, CAST({m} AS DOUBLE) AS value FROM s"
                          for m in series.METRICS)}),
v AS (SELECT metric, ts, hm, value, epoch(ts) AS x FROM l WHERE value IS NOT NULL),
t AS (SELECT v.* FROM v, {span} AS r WHERE v.ts >= r.lo AND v.ts < r.hi),
p AS (SELECT t.metric, t.ts AS target, v.x, v.hm, v.value AS y
      FROM t JOIN v ON v.metric = t.metric AND v.ts >= t.ts - INTERVAL 14 DAY AND v.ts < t.ts),
fit AS (SELECT metric, target, regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM p
        GROUP BY metric, target HAVING count(*) >= 3),
res AS (SELECT p.*, y - (a + b * x) AS r FROM p JOIN fit USING (metric, target)),
prof AS (SELECT metric, target, hm, avg(r) AS s FROM res GROUP BY metric, target, hm),
sd AS (SELECT res.metric, res.target, stddev_samp(r - prof.s) AS sd
       FROM res JOIN prof USING (metric, target, hm) GROUP BY res.metric, res.target),
o AS (SELECT t.metric, t.ts, t.value AS y, a + b * t.x + coalesce(tp.s, 0) AS yhat, sd.sd
      FROM t JOIN fit ON fit.metric = t.metric AND fit.target = t.ts
      JOIN sd ON sd.metric = t.metric AND sd.target = t.ts
      LEFT JOIN prof AS tp ON tp.metric = t.metric AND tp.target = t.ts AND tp.hm = t.hm)
SELECT metric, ts, y, yhat, yhat - 1.2815516 * sd AS lower, yhat + 1.2815516 * sd AS upper,
       coalesce(y < yhat - 1.2815516 * sd OR y > yhat + 1.2815516 * sd, false) AS is_alert
FROM o
"""


ALERT_BACKFILL_SQL = _backfill_sql()
