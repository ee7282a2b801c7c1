"""Forecast band: trend plus daily and weekly seasonality, fitted per metric.

The model is a ridge regression on a linear trend and Fourier terms of the
time of day (order 4) and of the week (order 3); the band is
``yhat -/+ 1.2815516 * sd`` of the training residuals, an 80% band under
normal errors.

The fit is split so that no series ever sits in one task: Spark aggregates
the sufficient statistics ``X'X``, ``X'y``, ``y'y`` and ``n`` per metric (one
row per metric however long the series), a small pandas step solves each
16 x 16 system, and Spark applies the coefficients back to every point.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import DAY_SECONDS, epoch_seconds
from pulseboard.functions.stats import Z_80

DAILY_ORDER = 4
WEEKLY_ORDER = 3
RIDGE = 1e-6
# Trend is measured in days from this origin so features stay near unit scale.
_ORIGIN = 1_735_689_600.0  # 2025-01-01 00:00 UTC


def features(ts: str | Column = "ts") -> list[Column]:
    """Design columns: intercept, trend in days, daily and weekly Fourier pairs."""
    x = epoch_seconds(ts)
    days = (x - F.lit(_ORIGIN)) / F.lit(float(DAY_SECONDS))
    cols = [F.lit(1.0), days]
    for k in range(1, DAILY_ORDER + 1):
        angle = F.lit(2.0 * math.pi * k) * days
        cols += [F.cos(angle), F.sin(angle)]
    for k in range(1, WEEKLY_ORDER + 1):
        angle = F.lit(2.0 * math.pi * k / 7.0) * days
        cols += [F.cos(angle), F.sin(angle)]
    return cols


N_FEATURES = 2 + 2 * DAILY_ORDER + 2 * WEEKLY_ORDER


def _solver(k: int, ridge: float):
    """Solve the ridge normal equations of each metric's sufficient statistics."""

    def solve(batches):
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                xtx = np.zeros((k, k))
                idx = 0
                flat = np.asarray(r["xtx"], dtype=float)
                for i in range(k):
                    for j in range(i, k):
                        xtx[i, j] = xtx[j, i] = flat[idx]
                        idx += 1
                xty = np.asarray(r["xty"], dtype=float)
                n = float(r["n"])
                penalty = ridge * max(np.trace(xtx) / k, 1.0) * np.eye(k)
                penalty[0, 0] = 0.0
                beta = np.linalg.solve(xtx + penalty, xty)
                sse = float(r["yty"] - 2.0 * beta @ xty + beta @ xtx @ beta)
                sd = math.sqrt(max(sse, 0.0) / (n - 1.0)) if n > 1 else float("nan")
                rows.append((r["metric"], beta.tolist(), sd))
            yield pd.DataFrame(rows, columns=["metric", "beta", "sd"])

    return solve


def forecast_band(long: DataFrame, holdout: int = 1, min_points: int = 3 * N_FEATURES) -> DataFrame:
    """Fit each metric without its last ``holdout`` points; forecast every point with its band.

    Returns ``metric, ts, y, yhat, yhat_lower, yhat_upper, is_holdout``.
    Metrics with fewer than ``min_points`` training points have a null forecast and band.
    """
    feats = features("ts")
    points = long.filter(F.col("value").isNotNull())
    newest_first = Window.partitionBy("metric").orderBy(F.col("ts").desc())
    points = (points.withColumn("is_holdout", F.row_number().over(newest_first) <= holdout)
              .withColumn("f", F.array(*feats)))
    train = points.filter(~F.col("is_holdout"))
    f = [F.col("f")[i] for i in range(N_FEATURES)]
    y = F.col("value")
    xtx = [F.sum(f[i] * f[j]) for i in range(N_FEATURES) for j in range(i, N_FEATURES)]
    stats = (train.groupBy("metric")
             .agg(F.count(F.lit(1)).alias("n"), F.array(*xtx).alias("xtx"),
                  F.array(*[F.sum(fi * y) for fi in f]).alias("xty"),
                  F.sum(y * y).alias("yty"))
             .filter(F.col("n") >= min_points))
    coef = stats.mapInPandas(_solver(N_FEATURES, RIDGE), "metric string, beta array<double>, sd double")
    dot = F.aggregate(F.zip_with("beta", "f", lambda b, v: b * v), F.lit(0.0), lambda acc, v: acc + v)
    return (points.join(F.broadcast(coef), "metric", "left")
            .withColumn("yhat", dot)
            .select("metric", "ts", F.col("value").alias("y"), "yhat",
                    (F.col("yhat") - F.lit(Z_80) * F.col("sd")).alias("yhat_lower"),
                    (F.col("yhat") + F.lit(Z_80) * F.col("sd")).alias("yhat_upper"),
                    "is_holdout"))


def forecast_errors(band: DataFrame) -> DataFrame:
    """Per point ``e = y - yhat`` and ``p = 100 e / y``; per metric the held-out MAE and MAPE."""
    scored = (band.withColumn("e", F.col("y") - F.col("yhat"))
              .withColumn("p", F.lit(100.0) * F.try_divide(F.col("e"), F.col("y"))))
    held = scored.filter("is_holdout").groupBy("metric").agg(
        F.avg(F.abs("e")).alias("mae"), F.avg(F.abs(F.round("p", 2))).alias("mape"))
    return scored.join(F.broadcast(held), "metric", "left")


def forecast_view(band: DataFrame, n_values: int = 96) -> DataFrame:
    """The last ``n_values`` actuals of each metric, with the band shown on the predicted tail only."""
    newest_first = Window.partitionBy("metric").orderBy(F.col("ts").desc())
    tail = band.withColumn("pos", F.row_number().over(newest_first)).filter(F.col("pos") <= n_values)
    shown = F.col("is_holdout")
    return tail.select("metric", "ts", "y",
                       F.when(shown, F.col("yhat")).alias("yhat"),
                       F.when(shown, F.col("yhat_lower")).alias("yhat_lower"),
                       F.when(shown, F.col("yhat_upper")).alias("yhat_upper"), "is_holdout")
