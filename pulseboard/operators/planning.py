"""Planning an experiment and looking for groups in which it worked differently."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import as_date, date_lit, in_days, is_like, is_view, ratio, utc_day
from pulseboard.operators import significance as sig
from pulseboard.operators.audience import stack_dimensions

# Normal quantiles of a two-sided 5% test and of 80% power, added up.
DETECTABLE = 2.801585
SEGMENTS = ["os", "gender", "age", "country", "city", "source"]


def experiment_plan(feed: DataFrame, as_of: dt.date, max_days: int = 28) -> DataFrame:
    """Per length in days and arm: users reached, their CTR, and the smallest effect a test finds.

    Lengths count back from ``as_of``. The log is read once and reduced to one row per arm
    and user that holds at most ``max_days`` daily counts, from which all lengths follow.
    """
    as_of = as_date(as_of)
    recent = feed.where(in_days("time", as_of - dt.timedelta(days=max_days - 1), as_of)
                        & F.col("exp_group").isNotNull())
    daily = recent.groupBy("exp_group", "user_id", utc_day().alias("day")).agg(
        F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views"))
    age = F.datediff(date_lit(as_of), "day").alias("age")
    users = daily.groupBy("exp_group", "user_id").agg(
        F.collect_list(F.struct(age, "likes", "views")).alias("by_day"))

    def total(count):
        return F.aggregate("by_day", F.lit(0).cast("long"), lambda so_far, day: so_far + F.when(
            day.age < F.col("days"), day[count]).otherwise(0))

    lengths = F.explode(F.sequence(F.lit(1), F.lit(max_days))).alias("days")
    return (users.select("*", lengths)
            .select("days", "exp_group", ratio(total("likes"), total("views")).alias("ctr"))
            .where("ctr is not null")
            .groupBy("days", "exp_group").agg(
                F.count("*").alias("users"), F.avg("ctr").alias("mean_ctr"),
                F.stddev_samp("ctr").alias("sd_ctr"))
            .withColumn("min_effect", DETECTABLE * F.col("sd_ctr") * F.sqrt(2 / F.col("users"))))


def segment_units(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """CTR of each user in each group of users, for both arms of every experiment.

    Returns ``experiment_id, dimension, dimension_value, sample, value``. The log shrinks to
    one row per user, day, arm and set of attributes before experiments that overlap
    multiply it.
    """
    days = experiments.where("start_date <= end_date").select(
        "experiment_id", "control_group", "treatment_group",
        F.explode(F.sequence("start_date", "end_date")).alias("day"))
    counts = {"likes": is_like(), "views": is_view()}
    daily = feed.where("exp_group is not null").groupBy(
        "user_id", "exp_group", utc_day().alias("day"), *SEGMENTS).agg(
        *(F.count_if(condition).alias(name) for name, condition in counts.items()))
    sample = F.when(F.col("exp_group") == F.col("control_group"), sig.SAMPLE_A).when(
        F.col("exp_group") == F.col("treatment_group"), sig.SAMPLE_B)
    sums = [F.sum(name).alias(name) for name in counts]
    users = (daily.join(days, "day").withColumn("sample", sample).where("sample is not null")
             .groupBy("experiment_id", "sample", "user_id", *SEGMENTS).agg(*sums))
    keys = ["experiment_id", "dimension", "dimension_value", "sample"]
    return (stack_dimensions(users, SEGMENTS).groupBy(*keys, "user_id").agg(*sums)
            .select(*keys, ratio("likes", "views").alias("value")).where("value is not null"))


def segment_tests(units: DataFrame) -> DataFrame:
    """Welch test of each group of users, with p-values adjusted for the number of groups.

    ``adjusted_p`` bounds the share of false findings among the groups below it
    (Benjamini and Hochberg). It orders the tests of one experiment, not its users.
    """
    tests = sig.welch_ttest(units, ["experiment_id", "dimension", "dimension_value"])
    family = Window.partitionBy("experiment_id", F.col("p_value").isNull())
    scaled = F.col("p_value") * F.col("tests") / F.col("place")
    return (tests.withColumn("tests", F.count("*").over(family))
            .withColumn("place", F.row_number().over(family.orderBy("p_value")))
            .withColumn("adjusted_p", F.min(scaled).over(
                family.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, 0)))
            .select("experiment_id", "dimension", "dimension_value",
                    F.col("n_a").alias("control_users"), F.col("n_b").alias("treatment_users"),
                    F.col("mean_a").alias("control_ctr"), F.col("mean_b").alias("treatment_ctr"),
                    (F.col("mean_b") - F.col("mean_a")).alias("difference"), "p_value", "adjusted_p"))
