"""Data quality report of the raw feed log and approximate audience sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.columns import LIKE, VIEW, clean_action, utc_day
from pulseboard.sources.tables import FEED_COLUMNS

# DataSketches HLL with 2^14 registers: relative standard error about 0.8%.
HLL_LG_K = 14


def feed_quality_daily(feed: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC date: rows, repeated rows, late and future rows, bad actions, missing dimensions, users.

    The raw log is shuffled once, as a 128-bit digest of each row with its date, user
    and checks. Rows with equal digests repeat each other; NULLs have a place of their
    own in the digest, so they only equal NULLs of the same column.
    """
    cleaned = clean_action("action")
    late = F.col("inserted_at") > F.col("time") + F.expr(f"INTERVAL {late_after_seconds} SECONDS")
    checks = {
        "late_rows": late,
        "future_rows": F.col("time") > F.col("inserted_at"),
        "bad_action": cleaned.isNull() | ~cleaned.isin(VIEW, LIKE),
        "raw_action_variants": ~F.col("action").isin(VIEW, LIKE) & cleaned.isin(VIEW, LIKE),
        "null_dimension_rows": F.col("gender").isNull() | F.col("age").isNull() | F.col("os").isNull(),
    }
    parts = [part for name in FEED_COLUMNS for part in (F.col(name), F.col(name).isNull())]
    groups = feed.groupBy(
        utc_day("time").alias("date"), "user_id",
        *(F.coalesce(check, F.lit(False)).alias(name) for name, check in checks.items()),
        *(F.xxhash64(F.lit(seed), *parts).alias(f"digest_{seed}") for seed in (1, 2))).agg(
        F.count("*").alias("n"))
    return groups.groupBy("date").agg(
        F.sum("n").alias("row_count"), F.sum(F.col("n") - 1).alias("repeated_rows"),
        *(F.sum(F.when(F.col(name), F.col("n")).otherwise(0)).alias(name) for name in checks),
        F.count_distinct("user_id").alias("users"))


def _daily_sketch(events: DataFrame, name: str) -> DataFrame:
    return (events.groupBy(utc_day("time").alias("date"))
            .agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias(name)))


def approx_daily_audience(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Approximate daily distinct feed users and senders from HLL sketches.

    Sketches are mergeable and order-independent, and repeated rows never
    change them; each date's sketch is a few kilobytes however many users it
    summarises.
    """
    fs = _daily_sketch(feed, "fs")
    ms = _daily_sketch(messages, "ms")

    def estimate(c):
        return F.coalesce(F.hll_sketch_estimate(F.hll_union(c, c)), F.lit(0)).cast("bigint")

    return (fs.join(ms, "date", "full")
            .select("date", estimate("fs").alias("feed_dau_approx"),
                    estimate("ms").alias("message_dau_approx")))


def approx_rolling_mau(feed: DataFrame, window: int = 30) -> DataFrame:
    """Approximate trailing-``window``-day distinct feed users per date with feed rows.

    Each date's sketch is copied to the ``window`` dates it belongs to and the
    copies are merged with ``hll_union_agg``: the shuffle carries
    ``window`` sketches per date, independent of the number of users.
    """
    daily = _daily_sketch(feed, "s")
    copies = daily.select(F.col("date").alias("active_date"), "s",
                          F.explode(F.sequence(F.col("date"), F.date_add("date", window - 1)))
                          .alias("date"))
    merged = copies.groupBy("date").agg(F.hll_union_agg("s", True).alias("u"))
    return (merged.join(daily.select("date"), "date", "left_semi")
            .select("date", F.hll_sketch_estimate(F.hll_union("u", "u")).cast("bigint").alias("mau_approx")))
