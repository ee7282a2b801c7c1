"""Checks of how users were assigned to experiment arms, to read before any test result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.columns import utc_day
from pulseboard.functions.stats import normal_two_sided


def arm_members(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """One row per experiment and user in one of its arms during its period.

    Returns ``experiment_id, user_id, in_control, in_treatment, unassigned``, the last
    being the user's rows without an arm. The log is reduced to one row per user, arm
    and day before the periods of all experiments are joined to it.
    """
    daily = feed.groupBy("user_id", "exp_group", utc_day().alias("day")).agg(
        F.count("*").alias("n"))
    arm = F.col("exp_group")
    return (daily.join(_days(experiments), "day")
            .where(arm.isNull() | (arm == F.col("control_group")) | (arm == F.col("treatment_group")))
            .groupBy("experiment_id", "user_id").agg(
                F.coalesce(F.bool_or(arm == F.col("control_group")), F.lit(False)).alias("in_control"),
                F.coalesce(F.bool_or(arm == F.col("treatment_group")), F.lit(False))
                .alias("in_treatment"),
                F.sum(F.when(arm.isNull(), F.col("n")).otherwise(0)).alias("unassigned"))
            .where("in_control or in_treatment"))


def _days(experiments: DataFrame) -> DataFrame:
    return experiments.where("start_date <= end_date").select(
        "experiment_id", "control_group", "treatment_group",
        F.explode(F.sequence("start_date", "end_date")).alias("day"))


def experiment_health(members: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per experiment: arm sizes, users in both arms or in other experiments, and a split test.

    ``chi2`` compares the arm sizes with an equal split; it and ``p_value`` are NULL
    without users.
    """
    days = _days(experiments).select("experiment_id", "day")
    others = (days.join(days.withColumnRenamed("experiment_id", "other"), "day")
              .where("experiment_id <> other")
              .groupBy("experiment_id").agg(F.collect_set("other").alias("others")))
    # A user's experiments are few, so they travel as one array instead of as pairs.
    one = F.struct("experiment_id", "in_control", "in_treatment", "unassigned")
    users = (members.groupBy("user_id").agg(F.collect_list(one).alias("all"))
             .select(F.col("all.experiment_id").alias("ids"), F.inline("all"))
             .join(others, "experiment_id", "left"))
    both = F.col("in_control") & F.col("in_treatment")
    counts = users.groupBy("experiment_id").agg(
        F.count_if("in_control").alias("control_users"),
        F.count_if("in_treatment").alias("treatment_users"),
        F.count_if(both).alias("crossover_users"),
        F.count_if(F.arrays_overlap("ids", "others")).alias("shared_users"),
        F.sum("unassigned").alias("unassigned_rows"))
    return split_test(experiments.select("experiment_id").join(counts, "experiment_id", "left")
                      .na.fill(0, counts.columns[1:]))


def split_test(counts: DataFrame) -> DataFrame:
    """Add ``chi2`` and ``p_value`` of ``control_users`` and ``treatment_users`` being equal."""
    c, t = F.col("control_users").cast("double"), F.col("treatment_users").cast("double")
    return (counts.withColumn("chi2", F.try_divide((c - t) * (c - t), c + t))
            .withColumn("p_value", normal_two_sided(F.sqrt("chi2"))))
