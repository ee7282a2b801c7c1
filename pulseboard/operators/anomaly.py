"""Anomaly detectors over long metric series ``(metric, ts, hm, value)``.

Every detector scores every ``(metric, ts)`` that has enough history; callers
that only want the newest bucket filter on it. Windows are partitioned by
metric and framed by time (not row position), so gaps in a series never
stretch a window.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import DAY_SECONDS, deviation, epoch_seconds, ratio
from pulseboard.functions.stats import Z_80


def day_over_day(long: DataFrame) -> DataFrame:
    """Each value next to the same metric's value exactly one day earlier.

    ``diff = 1 - min/max`` of the two; NULL when the day-ago bucket is missing,
    either value is NULL, or both are 0.
    """
    previous = long.select("metric", (F.col("ts") + F.expr("INTERVAL 1 DAY")).alias("ts"),
                           F.col("value").alias("day_ago_value"))
    return (long.join(previous, ["metric", "ts"], "left")
            .select("metric", "ts", F.col("value").alias("current_value"), "day_ago_value",
                    deviation("value", "day_ago_value").alias("diff")))


def latest(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Rows at the newest ``ts`` of the frame (a scalar subquery, not a collect)."""
    return df.filter(F.col(ts_col) == df.agg(F.max(ts_col)).scalar())


def anomaly_threshold(long: DataFrame, threshold: float = 0.3,
                      latest_only: bool = False) -> DataFrame:
    """Alert when the day-over-day deviation is strictly above ``threshold``."""
    scored = day_over_day(long).withColumn(
        "is_alert", F.coalesce(F.col("diff") > F.lit(threshold), F.lit(False)))
    return latest(scored) if latest_only else scored


def anomaly_iqr(long: DataFrame, alpha: float = 0.1, radius_seconds: int = 3600) -> DataFrame:
    """Alert when a value leaves ``[q25 - alpha*IQR, q75 + alpha*IQR]`` of yesterday's nearby values.

    The window holds the metric's values from ``ts - 1 day - radius`` to
    ``ts - 1 day + radius`` inclusive; quantiles interpolate linearly between
    order statistics.
    """
    secs = epoch_seconds("ts").cast("bigint")
    frame = (Window.partitionBy("metric").orderBy(secs)
             .rangeBetween(-DAY_SECONDS - radius_seconds, -DAY_SECONDS + radius_seconds))
    q25 = F.percentile("value", 0.25).over(frame)
    q75 = F.percentile("value", 0.75).over(frame)
    banded = (long.withColumn("q25", q25).withColumn("q75", q75)
              .withColumn("iqr", F.col("q75") - F.col("q25"))
              .withColumn("lower", F.col("q25") - F.lit(alpha) * F.col("iqr"))
              .withColumn("upper", F.col("q75") + F.lit(alpha) * F.col("iqr")))
    dod = day_over_day(long).select("metric", "ts", "diff")
    return (banded.join(dod, ["metric", "ts"], "left")
            .withColumn("lower", F.when(F.col("value").isNotNull(), F.col("lower")))
            .withColumn("upper", F.when(F.col("value").isNotNull(), F.col("upper")))
            .select("metric", "ts", F.col("value").alias("current_value"), "lower", "upper", "diff",
                    F.coalesce((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")),
                               F.lit(False)).alias("is_alert")))


def alert_text(metric, current_value, diff, error=None):
    """``Metric m:`` / ``current value = v`` / ``deviation from yesterday d%`` / ``forecast error e%``.

    The third line is left out where there is no value of a day ago, and the last
    one where there is no forecast or its relative ``error`` (in percent) is NULL.
    """
    def line(label, percent):
        return F.when(percent.isNull(), F.lit("")).otherwise(
            F.concat(F.lit(f"\n{label} "), F.format_string("%.2f", percent), F.lit("%")))

    return F.concat(F.lit("Metric "), metric, F.lit(":\n"),
                    F.lit("current value = "), F.format_string("%.2f", current_value),
                    line("deviation from yesterday", diff * F.lit(100.0)),
                    F.lit("") if error is None else line("forecast error", error))


def alert_messages(threshold_latest: DataFrame) -> DataFrame:
    """One text per alerting metric of the newest bucket."""
    return (threshold_latest.filter("is_alert")
            .select("metric", "ts", "current_value", "diff",
                    alert_text(F.col("metric"), F.col("current_value"), F.col("diff")).alias("text")))


def alert_context(series_long: DataFrame, alerts: DataFrame, day: dt.date) -> DataFrame:
    """Today's and yesterday's curve (by ``HH:mm``) of every alerting metric."""
    days = [day, day - dt.timedelta(days=1)]
    return (series_long.join(alerts.select("metric").distinct(), "metric", "left_semi")
            .withColumn("date", F.to_date("ts"))
            .filter(F.col("date").isin(*days))
            .select("metric", "date", "hm", "value"))


def seasonal_baseline(long: DataFrame, holdout: int = 1) -> DataFrame:
    """Least-squares trend plus a time-of-day profile, fitted without the last ``holdout`` points.

    ``yhat = a + b*x + s(hm)`` with ``x`` in epoch seconds and ``s(hm)`` the mean
    training residual at that time of day (0 when unseen); the band is
    ``yhat -/+ 1.2815516 * sd`` of the training residuals (an 80% band).
    Everything is a grouped aggregate per metric, joined back by broadcast:
    the fitted tables have one row per metric, or per metric and time of day.
    """
    points = long.filter(F.col("value").isNotNull()).withColumn("x", epoch_seconds("ts"))
    newest_first = Window.partitionBy("metric").orderBy(F.col("ts").desc())
    points = points.withColumn("is_holdout", F.row_number().over(newest_first) <= holdout)
    train = points.filter(~F.col("is_holdout"))
    line = (train.groupBy("metric")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.regr_slope("value", "x").alias("b"),
                 F.regr_intercept("value", "x").alias("a"))
            .filter(F.col("n") >= 3))
    trend = F.col("a") + F.col("b") * F.col("x")
    profile = (train.join(F.broadcast(line), "metric")
               .groupBy("metric", "hm").agg(F.avg(F.col("value") - trend).alias("s")))
    fitted = (points.join(F.broadcast(line), "metric")
              .join(F.broadcast(profile), ["metric", "hm"], "left")
              .withColumn("yhat", trend + F.coalesce(F.col("s"), F.lit(0.0))))
    spread = (fitted.filter(~F.col("is_holdout")).groupBy("metric")
              .agg(F.stddev_samp(F.col("value") - F.col("yhat")).alias("sd")))
    return (fitted.join(F.broadcast(spread), "metric")
            .select("metric", "ts", F.col("value").alias("y"), "yhat",
                    (F.col("yhat") - F.lit(Z_80) * F.col("sd")).alias("lower"),
                    (F.col("yhat") + F.lit(Z_80) * F.col("sd")).alias("upper"), "is_holdout"))


def band_verdicts(band: DataFrame, long: DataFrame, lower: str = "lower",
                  upper: str = "upper") -> DataFrame:
    """Judge held-out points against their band, with forecast errors and day-over-day deviation.

    ``e = y - yhat``, ``p = 100 e / y`` (NULL when ``y`` is 0); ``mae`` and
    ``mape`` average ``|e|`` and ``|round(p, 2)|`` over each metric's held-out points.
    """
    held = band.filter("is_holdout")
    dod = day_over_day(long).select("metric", "ts", "diff")
    judged = (held.join(dod, ["metric", "ts"], "left")
              .withColumn("is_alert", F.coalesce((F.col("y") < F.col(lower))
                                                 | (F.col("y") > F.col(upper)), F.lit(False)))
              .withColumn("e", F.col("y") - F.col("yhat"))
              .withColumn("p", F.lit(100.0) * ratio("e", "y")))
    errors = judged.groupBy("metric").agg(F.avg(F.abs("e")).alias("mae"),
                                          F.avg(F.abs(F.round("p", 2))).alias("mape"))
    return judged.join(F.broadcast(errors), "metric")


def seasonal_alerts(baseline: DataFrame, long: DataFrame) -> DataFrame:
    """Held-out buckets judged against the seasonal band, with their forecast errors."""
    return (band_verdicts(baseline, long)
            .select("metric", "ts", F.col("y").alias("current_value"), "yhat", "lower", "upper",
                    "is_alert", "e", "p", "diff", "mae", "mape"))


_BACKFILL_SCHEMA = ("metric string, ts timestamp, y double, yhat double, lower double, "
                    "upper double, is_alert boolean")


def _refit_day(train_seconds: int, first_target: float, last_target: float):
    """Per (metric, target day): refit the seasonal baseline before each bucket of that day."""

    def fit(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("x")
        x_all = pdf["x"].to_numpy(dtype=float)
        y_all = pdf["value"].to_numpy(dtype=float)
        labels, codes = np.unique(pdf["hm"].to_numpy(), return_inverse=True)
        day = pdf["target_day"].iloc[0]
        is_target = ((pdf["day"] == day) & (pdf["x"] >= first_target)
                     & (pdf["x"] < last_target)).to_numpy()
        out = []
        for i in np.flatnonzero(is_target):
            t = x_all[i]
            mask = (x_all >= t - train_seconds) & (x_all < t)
            n = int(mask.sum())
            if n < 3:
                continue
            x, y, c = x_all[mask], y_all[mask], codes[mask]
            xm, ym = x.mean(), y.mean()
            sxx = ((x - xm) ** 2).sum()
            b = ((x - xm) * (y - ym)).sum() / sxx if sxx > 0 else 0.0
            a = ym - b * xm
            resid = y - (a + b * x)
            counts = np.bincount(c, minlength=len(labels))
            sums = np.bincount(c, weights=resid, minlength=len(labels))
            profile = np.divide(sums, counts, out=np.zeros(len(labels)), where=counts > 0)
            sd = float(np.std(resid - profile[c], ddof=1))
            yhat = a + b * t + profile[codes[i]]
            lower, upper = yhat - Z_80 * sd, yhat + Z_80 * sd
            value = y_all[i]
            out.append((key[0], pdf["ts"].iloc[i], value, yhat, lower, upper,
                        bool(value < lower or value > upper)))
        return pd.DataFrame(out, columns=["metric", "ts", "y", "yhat", "lower", "upper",
                                          "is_alert"])

    return fit


def alert_backfill(long: DataFrame, start: dt.datetime, end: dt.datetime,
                   train_days: int = 14) -> DataFrame:
    """Judge every bucket in ``[start, end)`` against a baseline refitted on the ``train_days`` before it.

    Each point is copied to the ``train_days + 1`` target days whose buckets it
    can inform, and each ``(metric, target day)`` group refits the baseline for
    that day's buckets in pandas. Groups are bounded by ``train_days + 1`` days
    of buckets whatever the length of the history, and only earlier buckets
    ever inform a row.
    """
    epoch = dt.datetime(1970, 1, 1)
    lo = (start - epoch).total_seconds()
    hi = (end - epoch).total_seconds()
    points = (long.filter(F.col("value").isNotNull())
              .withColumn("x", epoch_seconds("ts"))
              .withColumn("day", F.to_date("ts")))
    copies = points.withColumn("target_day", F.explode(
        F.sequence(F.col("day"), F.date_add("day", train_days))))
    copies = copies.filter((F.col("target_day") >= F.to_date(F.timestamp_seconds(F.lit(lo))))
                           & (F.col("target_day") <= F.to_date(F.timestamp_seconds(F.lit(hi)))))
    fit = _refit_day(train_days * DAY_SECONDS, lo, hi)
    return (copies.select("metric", "target_day", "ts", "hm", "x", "day", "value")
            .groupBy("metric", "target_day").applyInPandas(fit, _BACKFILL_SCHEMA))
