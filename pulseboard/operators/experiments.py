"""Experiment analysis: per-user unit tables and the metrics built on them.

The unit table (one row per arm and user, with likes, views and CTR) is the
input of every test. It is computed once by a partial + final aggregation and
never collected; tests reduce it to a few rows with native aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import in_days, is_like, is_view, md5_bucket, ratio, utc_day
from pulseboard.operators import significance as sig

UNIT_COLUMNS = ["exp_group", "user_id", "likes", "views", "ctr"]

# The experiment table is small by nature (one row per experiment); it is
# broadcast only when a count confirms it stays under this many arm rows.
MAX_BROADCAST_ARMS = 100_000


def user_ctr(feed: DataFrame, first: dt.date, last: dt.date, arms) -> DataFrame:
    """Likes, views and CTR per ``(exp_group, user_id)`` over ``[first, last]``.

    Rows with a NULL arm are left out; a user seen in two arms has a row in
    each. Repeated rows count each time; other actions count for neither.
    """
    return (feed.filter(in_days("time", first, last) & F.col("exp_group").isin(*list(arms)))
            .groupBy("exp_group", "user_id")
            .agg(F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views"))
            .withColumn("ctr", ratio("likes", "views"))
            .select(*UNIT_COLUMNS))


def experiment_arms(experiments: DataFrame) -> DataFrame:
    """One row per experiment and arm: ``experiment_id, exp_group, start_date, end_date, ...``."""
    return (experiments
            .select("experiment_id", "start_date", "end_date", "control_group", "treatment_group",
                    F.explode("exp_groups").alias("exp_group")))


def _bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ARMS) -> DataFrame:
    """Broadcast ``df`` only after a count proves it small; otherwise let the planner choose."""
    return F.broadcast(df) if df.count() <= max_rows else df


def experiment_units_all(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Units of every experiment at once: ``(experiment_id, exp_group, user_id)`` rows.

    The feed is reduced to one row per arm, user and day before the periods of all
    experiments are joined to it, so overlapping experiments multiply these few rows
    and not the events. The arm table is broadcast after a size check, and the scan is
    pruned to the span covering all periods.
    """
    arms = experiment_arms(experiments)
    span = arms.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi")).first()
    if span["lo"] is None:
        return feed.sparkSession.createDataFrame(
            [], "experiment_id int, exp_group int, user_id bigint, likes bigint, views bigint, "
                "ctr double")
    rows = feed.filter(in_days("time", span["lo"], span["hi"]) & F.col("exp_group").isNotNull())
    arm_table = _bounded_broadcast(arms.select("experiment_id", "exp_group", "start_date",
                                               "end_date"))
    daily = rows.groupBy("exp_group", "user_id", utc_day("time").alias("day")).agg(
        F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views"))
    joined = daily.join(arm_table, "exp_group").filter(
        F.col("day").between(F.col("start_date"), F.col("end_date")))
    return (joined.groupBy("experiment_id", "exp_group", "user_id")
            .agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
            .withColumn("ctr", ratio("likes", "views")))


def group_sizes(units: DataFrame) -> DataFrame:
    """Users per arm, and how many of them have a defined CTR (views > 0)."""
    return (units.groupBy("exp_group")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count_if(F.col("views") > 0).alias("users_with_views")))


def global_ctr(units: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Pooled CTR per arm: total likes over total views (not the mean of user CTRs)."""
    by = by or []
    return (units.groupBy(*by, "exp_group")
            .agg(F.sum("likes").cast("bigint").alias("likes"),
                 F.sum("views").cast("bigint").alias("views"))
            .withColumn("global_ctr", ratio("likes", "views")))


def smoothed_ctr(units: DataFrame, alpha: float = 5.0) -> DataFrame:
    """CTR smoothed toward the pooled CTR ``g`` of the user's own arm.

    ``(likes + alpha * g) / (views + alpha)``: a user with no views gets ``g``.
    The pooled table has one row per arm, so joining it back is a broadcast of
    a handful of rows.
    """
    pooled = global_ctr(units).select("exp_group", F.col("global_ctr").alias("g"))
    return (units.join(F.broadcast(pooled), "exp_group", "left")
            .withColumn("smoothed_ctr", ratio(F.col("likes") + F.lit(alpha) * F.col("g"),
                                              F.col("views") + F.lit(alpha)))
            .select(*UNIT_COLUMNS, "smoothed_ctr"))


def linearized_likes(units: DataFrame, control, by: list[str] | None = None,
                     control_col: str | None = None) -> DataFrame:
    """``likes - c * views`` with ``c`` the pooled CTR of the control arm, the same for all arms.

    With ``by`` (for example ``experiment_id``), ``c`` is computed per group and
    the control arm is read from ``control_col`` on each row.
    """
    by = by or []
    is_control = (F.col("exp_group") == F.col(control_col)) if control_col else \
        (F.col("exp_group") == F.lit(control))
    control_units = units.filter(is_control)
    c_expr = ratio(F.sum("likes"), F.sum("views")).alias("c")
    if by:
        c_table = control_units.groupBy(*by).agg(c_expr)
        with_c = units.join(_bounded_broadcast(c_table), by, "left")
    else:
        with_c = units.withColumn("c", control_units.agg(c_expr).scalar())
    return with_c.withColumn("linearized_likes",
                             F.col("likes").cast("double") - F.col("c") * F.col("views")).drop("c")


def exact_quantile(values: DataFrame, keys: list[str], q: float, value_col: str = "value",
                   accuracy: int = 10000, position: Column | None = None) -> DataFrame:
    """Per group, the value at 0-based position ``min(floor(q * m), m - 1)`` of its sorted values.

    Another ``position`` near ``q * m`` can be given in terms of the group's size ``m``.

    No group is ever sorted whole. ``percentile_approx`` brackets the target
    rank (its rank error is at most ``m / accuracy``), the values below the
    bracket are only counted, and the values inside it are reduced to
    ``(value, count)`` pairs, so ties collapse and the exact pick runs over a
    handful of distinct values. A group whose bracket misses the target (the
    summary's guarantee makes this a safeguard) is resolved by a full sort of
    that group alone. Returns ``*keys, m, quantile``; groups without values are absent.
    """
    v = F.col(value_col)
    position = F.floor(F.lit(q) * F.col("m")) if position is None else position
    present = values.filter(v.isNotNull())
    margin = 4.0 / accuracy
    lo_q, hi_q = max(0.0, q - margin), min(1.0, q + margin)
    stats = (present.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("m"),
                  F.percentile_approx(value_col, [lo_q, hi_q], accuracy).alias("bracket"))
             .withColumn("k", F.least(position, F.col("m") - 1).cast("bigint"))
             .withColumn("lo", F.col("bracket")[0]).withColumn("hi", F.col("bracket")[1])
             .drop("bracket"))
    banded = present.join(stats, keys)
    counted = banded.groupBy(*keys).agg(
        F.count_if(v < F.col("lo")).alias("below"),
        F.count_if(v <= F.col("hi")).alias("upto"))
    checked = stats.join(counted, keys).withColumn(
        "covered", (F.col("below") <= F.col("k")) & (F.col("upto") > F.col("k")))
    inside = (banded.filter((v >= F.col("lo")) & (v <= F.col("hi")))
              .groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("c")))
    running = Window.partitionBy(*keys).orderBy(value_col) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = (inside.join(checked.filter("covered").select(*keys, "k", "below", "m"), keys)
              .withColumn("through", F.col("below") + F.sum("c").over(running))
              .filter((F.col("through") > F.col("k")) & (F.col("through") - F.col("c") <= F.col("k")))
              .select(*keys, "m", F.col(value_col).alias("quantile")))
    missed = checked.filter(~F.col("covered")).select(*keys, "k", "m")
    ordered = Window.partitionBy(*keys).orderBy(value_col)
    fallback = (present.join(missed, keys)
                .withColumn("pos", F.row_number().over(ordered) - 1)
                .filter(F.col("pos") == F.col("k"))
                .select(*keys, "m", F.col(value_col).alias("quantile")))
    return picked.unionByName(fallback)


def bucket_metrics(units: DataFrame, buckets: int = 50, q: float = 0.9) -> DataFrame:
    """Per arm and hash bucket: users, pooled CTR and the exact ``q`` quantile of user CTR.

    The quantile is the value at 0-based position ``floor(q * m)`` of the
    bucket's ``m`` non-null CTRs sorted ascending, clamped to the last one,
    found by ``exact_quantile`` without sorting any bucket whole.
    """
    keys = ["exp_group", "bucket"]
    keyed = units.withColumn("bucket", md5_bucket("user_id", buckets))
    totals = (keyed.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("users"),
                   ratio(F.sum("likes"), F.sum("views")).alias("bucket_ctr")))
    quantile = exact_quantile(keyed.select(*keys, F.col("ctr").alias("value")), keys, q)
    return (totals.join(quantile.select(*keys, F.col("quantile").alias("ctr9")), keys, "left")
            .select(*keys, "users", "bucket_ctr", "ctr9"))


def approx_bucket_quantile(units: DataFrame, buckets: int = 50, q: float = 0.9,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate ``q`` quantile of user CTR per arm and bucket, with a bounded rank error.

    ``percentile_approx`` keeps a fixed-size summary per group, so the cost
    does not grow with the bucket size; its rank error is at most
    ``m / accuracy``.
    """
    keyed = units.filter(F.col("ctr").isNotNull()).withColumn("bucket",
                                                              md5_bucket("user_id", buckets))
    return (keyed.groupBy("exp_group", "bucket")
            .agg(F.count("ctr").alias("users"),
                 F.percentile_approx("ctr", q, accuracy).alias("ctr9_approx")))


def metric_histogram(units: DataFrame, column: str = "ctr", bins: int = 20,
                     group_col: str = "exp_group") -> DataFrame:
    """Equal-width histogram per arm over the common range ``[lo, hi]`` of all values.

    ``bin = 1 + floor(bins * (x - lo) / (hi - lo))``, with ``x = hi`` in the last
    bin and every value in bin 1 when ``hi = lo``. ``lo`` and ``hi`` come from
    one scalar aggregate over all arms.
    """
    values = units.filter(F.col(column).isNotNull()).select(group_col,
                                                            F.col(column).cast("double").alias("x"))
    lo = values.agg(F.min("x")).scalar()
    hi = values.agg(F.max("x")).scalar()
    width = hi - lo
    raw_bin = F.lit(1) + F.floor(F.lit(float(bins)) * (F.col("x") - lo) / width)
    bin_col = F.when(width == 0, F.lit(1)).otherwise(F.least(F.lit(bins), raw_bin)).cast("int")
    return (values.withColumn("bin", bin_col)
            .groupBy(group_col, "bin").agg(F.count(F.lit(1)).alias("users"))
            .withColumn("lower", lo + (F.col("bin") - 1) * width / F.lit(float(bins)))
            .withColumn("upper", lo + F.col("bin") * width / F.lit(float(bins)))
            .select(group_col, "bin", "lower", "upper", "users"))


def experiment_summary(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Users, likes, views, pooled CTR and mean user CTR per experiment and arm.

    Arms without rows in their period still get a row, with zeros and NULLs.
    """
    units = experiment_units_all(feed, experiments)
    per_arm = (units.groupBy("experiment_id", "exp_group")
               .agg(F.count(F.lit(1)).alias("users"),
                    F.sum("likes").cast("bigint").alias("likes"),
                    F.sum("views").cast("bigint").alias("views"),
                    F.avg("ctr").alias("mean_user_ctr")))
    arms = experiment_arms(experiments).select("experiment_id", "exp_group", "control_group")
    return (arms.join(per_arm, ["experiment_id", "exp_group"], "left")
            .na.fill(0, ["users", "likes", "views"])
            .select("experiment_id", "exp_group",
                    (F.col("exp_group") == F.col("control_group")).alias("is_control"),
                    "users", "likes", "views", ratio("likes", "views").alias("global_ctr"),
                    "mean_user_ctr"))


def experiment_samples(units_all: DataFrame, experiments: DataFrame, value_col: str = "ctr"
                       ) -> DataFrame:
    """Label each experiment's units as sample ``a`` (control) or ``b`` (treatment)."""
    roles = experiments.select("experiment_id", "control_group", "treatment_group")
    labelled = units_all.join(_bounded_broadcast(roles), "experiment_id")
    sample = (F.when(F.col("exp_group") == F.col("control_group"), F.lit(sig.SAMPLE_A))
              .when(F.col("exp_group") == F.col("treatment_group"), F.lit(sig.SAMPLE_B)))
    return (labelled.withColumn("sample", sample)
            .filter(F.col("sample").isNotNull() & F.col(value_col).isNotNull())
            .select("experiment_id", "sample", F.col(value_col).cast("double").alias("value")))


def ab_tests_by_experiment(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Welch and Mann-Whitney tests of user CTR, control versus treatment, for every experiment.

    An experiment without users has counts of 0 and no statistics.
    """
    samples = experiment_samples(experiment_units_all(feed, experiments), experiments)
    tests = sig.both_tests(samples, ["experiment_id"])
    every = experiments.select("experiment_id", F.explode(F.array(
        F.lit("welch"), F.lit("mann_whitney"))).alias("method"))
    return (every.join(tests, ["experiment_id", "method"], "left")
            .select("experiment_id", "method", F.coalesce("n_a", F.lit(0)).alias("n_control"),
                    F.coalesce("n_b", F.lit(0)).alias("n_treatment"), "statistic", "p_value"))
