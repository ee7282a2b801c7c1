"""Experiment analysis jobs: unit tables, tests, smoothing, buckets, resampling.

Each job reads one experiment's period and arms from the experiment table;
the period becomes a literal time filter on the feed scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import assignment
from pulseboard.operators import experiments as ex
from pulseboard.operators import planning
from pulseboard.operators import resampling as rs
from pulseboard.operators import significance as sig
from pulseboard.plans import defaults as D
from pulseboard.plans.sql_parts import FEED, date_sql
from pulseboard.sources import sinks, tables


def _experiment(spark: SparkSession, root: str, experiment_id: int) -> dict:
    return tables.experiment_row(tables.experiments(spark, root), experiment_id)


def _units(spark: SparkSession, root: str, experiment_id: int,
           shared: bool = False) -> tuple[DataFrame, dict]:
    """The experiment's unit table; ``shared`` stores it once for jobs that read it many times."""
    exp = _experiment(spark, root, experiment_id)
    units = ex.user_ctr(tables.feed_actions(spark, root), exp["start_date"], exp["end_date"],
                        exp["exp_groups"])
    return (sinks.materialize(units) if shared else units), exp


def user_ctr(spark: SparkSession, root: str, experiment_id: int = 2) -> DataFrame:
    """Likes, views and CTR per arm and user over the experiment's period."""
    return _units(spark, root, experiment_id)[0]


def experiment_units_all(spark: SparkSession, root: str) -> DataFrame:
    """Unit tables of every experiment at once."""
    return ex.experiment_units_all(tables.feed_actions(spark, root), tables.experiments(spark, root))


def group_sizes(spark: SparkSession, root: str, experiment_id: int = 2) -> DataFrame:
    """Users per arm and users with a defined CTR."""
    return ex.group_sizes(user_ctr(spark, root, experiment_id))


def global_ctr(spark: SparkSession, root: str, experiment_id: int = 2) -> DataFrame:
    """Pooled CTR per arm."""
    return ex.global_ctr(user_ctr(spark, root, experiment_id))


def _samples(units: DataFrame, exp: dict, column: str = "ctr") -> DataFrame:
    return sig.label_samples(units, "exp_group", exp["control_group"], exp["treatment_group"],
                             column)


def welch_ttest(spark: SparkSession, root: str, experiment_id: int = 2) -> DataFrame:
    """Welch t-test of user CTR, control (a) versus treatment (b)."""
    units, exp = _units(spark, root, experiment_id)
    return sig.welch_ttest(_samples(units, exp)).select("n_a", "n_b", "mean_a", "mean_b", "t",
                                                        "df", "p_value")


def mann_whitney(spark: SparkSession, root: str, experiment_id: int = 2) -> DataFrame:
    """Mann-Whitney test of user CTR, control (a) versus treatment (b)."""
    units, exp = _units(spark, root, experiment_id)
    return sig.mann_whitney(_samples(units, exp))


def smoothed_ctr(spark: SparkSession, root: str, experiment_id: int = 2,
                 alpha: float = 5.0) -> DataFrame:
    """User CTR smoothed toward the pooled CTR of the user's own arm."""
    return ex.smoothed_ctr(user_ctr(spark, root, experiment_id), alpha)


def smoothed_ctr_tests(spark: SparkSession, root: str, experiment_id: int = 2,
                       alpha: float = 5.0) -> DataFrame:
    """Welch and Mann-Whitney tests of smoothed user CTR."""
    units, exp = _units(spark, root, experiment_id, shared=True)
    smoothed = ex.smoothed_ctr(units, alpha)
    return sig.both_tests(_samples(smoothed, exp, "smoothed_ctr"))


def poisson_bootstrap(spark: SparkSession, root: str, experiment_id: int = 2,
                      n: int = D.REPLICATES_BOOTSTRAP, seed: int = D.SEED) -> DataFrame:
    """Seeded Poisson bootstrap replicates of the pooled CTR per arm."""
    return rs.poisson_bootstrap(_units(spark, root, experiment_id, shared=True)[0], n, seed)


def bootstrap_difference(spark: SparkSession, root: str, experiment_id: int = 2,
                         n: int = D.REPLICATES_BOOTSTRAP, seed: int = D.SEED) -> DataFrame:
    """Treatment minus control pooled CTR per replicate, with a 95% percentile interval."""
    units, exp = _units(spark, root, experiment_id, shared=True)
    return rs.bootstrap_difference(rs.poisson_bootstrap(units, n, seed), exp["control_group"],
                                   exp["treatment_group"])


def bucket_metrics(spark: SparkSession, root: str, experiment_id: int = 2, buckets: int = 50,
                   q: float = 0.9) -> DataFrame:
    """Pooled CTR and the exact 0.9 quantile of user CTR per arm and hash bucket."""
    return ex.bucket_metrics(user_ctr(spark, root, experiment_id), buckets, q)


def bucket_tests(spark: SparkSession, root: str, experiment_id: int = 2,
                 buckets: int = 50) -> DataFrame:
    """Welch and Mann-Whitney tests on bucket CTR."""
    units, exp = _units(spark, root, experiment_id, shared=True)
    return sig.both_tests(_samples(ex.bucket_metrics(units, buckets), exp, "bucket_ctr"))


def approx_bucket_quantile(spark: SparkSession, root: str, experiment_id: int = 2,
                           buckets: int = 50, q: float = 0.9) -> DataFrame:
    """Approximate 0.9 quantile of user CTR per arm and bucket."""
    return ex.approx_bucket_quantile(user_ctr(spark, root, experiment_id), buckets, q)


def linearized_likes(spark: SparkSession, root: str, experiment_id: int = 3) -> DataFrame:
    """Likes linearized by the control arm's pooled CTR."""
    units, exp = _units(spark, root, experiment_id)
    return ex.linearized_likes(units, exp["control_group"]).select(
        "exp_group", "user_id", "likes", "views", "linearized_likes")


def aa_resample(spark: SparkSession, root: str, experiment_id: int = 1,
                n: int = D.REPLICATES_AA, size: int = D.AA_SIZE, seed: int = D.SEED) -> DataFrame:
    """Welch tests between seeded equal-size subsamples of the two arms, per replicate."""
    units, exp = _units(spark, root, experiment_id, shared=True)
    return rs.aa_resample(units, exp["control_group"], exp["treatment_group"], n, size, seed)


def metric_histogram(spark: SparkSession, root: str, experiment_id: int = 2,
                     bins: int = 20) -> DataFrame:
    """Equal-width histogram of user CTR per arm over the common range."""
    return ex.metric_histogram(user_ctr(spark, root, experiment_id), "ctr", bins)


def experiment_health_job(spark: SparkSession, root: str) -> DataFrame:
    """For every experiment, whether its arms are of equal size and its users in one arm only."""
    defined = tables.experiments(spark, root)
    members = sinks.materialize(assignment.arm_members(tables.feed_actions(spark, root), defined))
    return assignment.experiment_health(members, defined)


def experiment_plan_job(spark: SparkSession, root: str, as_of: dt.date = D.LAST_DAY,
                        max_days: int = 28) -> DataFrame:
    """How long the next experiment must run: users reached and effect found, by length and arm."""
    return planning.experiment_plan(tables.feed_actions(spark, root), as_of, max_days)


def experiment_segments_job(spark: SparkSession, root: str) -> DataFrame:
    """Which groups of users each experiment helped or hurt, where the overall result hides it."""
    return planning.segment_tests(planning.segment_units(tables.feed_actions(spark, root),
                                                         tables.experiments(spark, root)))


def experiment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Users, likes, views, pooled and mean user CTR for every experiment and arm."""
    return ex.experiment_summary(tables.feed_actions(spark, root), tables.experiments(spark, root))


def ab_tests_by_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Welch and Mann-Whitney tests of user CTR for every experiment in one job."""
    return ex.ab_tests_by_experiment(tables.feed_actions(spark, root),
                                     tables.experiments(spark, root))


def aa_test_job(spark: SparkSession, root: str, experiment_id: int = 1,
                n: int = D.REPLICATES_AA, size: int = D.AA_SIZE, alpha: float = 0.05,
                seed: int = D.SEED) -> DataFrame:
    """A/A check of the split: false-positive rate of repeated subsample Welch tests."""
    p_values = aa_resample(spark, root, experiment_id, n, size, seed)
    return (rs.false_positive_rate(p_values, alpha)
            .select(F.lit(experiment_id).cast("int").alias("experiment_id"),
                    F.col("replicates").cast("bigint").alias("replicates"),
                    F.lit(size).cast("int").alias("size"), "false_positive_pct"))


def ab_test_job(spark: SparkSession, root: str, experiment_id: int = 2, alpha: float = 5.0,
                buckets: int = 50) -> DataFrame:
    """Welch and Mann-Whitney on user CTR, smoothed CTR and bucket CTR of one experiment.

    The unit table is computed once and shared by all six tests.
    """
    units, exp = _units(spark, root, experiment_id, shared=True)
    parts = []
    for name, frame, column in (("ctr", units, "ctr"),
                                ("smoothed", ex.smoothed_ctr(units, alpha), "smoothed_ctr"),
                                ("bucket", ex.bucket_metrics(units, buckets), "bucket_ctr")):
        tests = sig.both_tests(_samples(frame, exp, column))
        parts.append(tests.select(F.concat(F.col("method"), F.lit("_" + name)).alias("method"),
                                  "statistic", "p_value"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def linearized_test_job(spark: SparkSession, root: str, experiment_ids=(3, 4)) -> DataFrame:
    """Welch tests on raw CTR and on linearized likes, per experiment, in one job."""
    feed = tables.feed_actions(spark, root)
    exps = tables.experiments(spark, root).filter(F.col("experiment_id").isin(*experiment_ids))
    units = sinks.materialize(ex.experiment_units_all(feed, exps))
    roles = exps.select("experiment_id", "control_group", "treatment_group")
    units = units.join(roles, "experiment_id")
    lin = ex.linearized_likes(units, None, by=["experiment_id"], control_col="control_group")
    results = []
    for metric in ("ctr", "linearized_likes"):
        samples = (lin.filter(F.col(metric).isNotNull()
                              & F.col("exp_group").isin(F.col("control_group"),
                                                        F.col("treatment_group")))
                   .select("experiment_id",
                           F.when(F.col("exp_group") == F.col("control_group"), F.lit(sig.SAMPLE_A))
                           .otherwise(F.lit(sig.SAMPLE_B)).alias("sample"),
                           F.col(metric).cast("double").alias("value")))
        tests = sig.welch_ttest(samples, ["experiment_id"])
        results.append(tests.select("experiment_id", F.lit(metric).alias("metric"), "t", "df",
                                    "p_value"))
    out = results[0].unionByName(results[1])
    every = roles.withColumn("metric", F.explode(F.array(F.lit("ctr"), F.lit("linearized_likes"))))
    return (every.join(out, ["experiment_id", "metric"], "left")
            .select("experiment_id", "control_group", "treatment_group", "metric", "t", "df",
                    "p_value"))


def _units_sql(experiment_id: int) -> str:
    return f"""
WITH e AS (SELECT * FROM experiments WHERE experiment_id = {experiment_id}),
f AS ({FEED})
SELECT f.exp_group, f.user_id, count(*) FILTER (WHERE act = 'like') AS likes, count(*) FILTER (WHERE act = 'view') AS views,
       CAST(count(*) FILTER (WHERE act = 'like') AS DOUBLE) / nullif(count(*) FILTER (WHERE act = 'view'), 0) AS ctr
FROM f, e
WHERE f.d BETWEEN e.start_date AND e.end_date AND list_contains(e.exp_groups, f.exp_group)
GROUP BY f.exp_group, f.user_id
"""


USER_CTR_SQL = _units_sql(2)

EXPERIMENT_UNITS_ALL_SQL = f"""
WITH a AS (SELECT experiment_id, unnest(exp_groups) AS exp_group, start_date, end_date
           FROM experiments),
f AS ({FEED})
SELECT a.experiment_id, f.exp_group, f.user_id, count(*) FILTER (WHERE act = 'like') AS likes,
       count(*) FILTER (WHERE act = 'view') AS views,
       CAST(count(*) FILTER (WHERE act = 'like') AS DOUBLE) / nullif(count(*) FILTER (WHERE act = 'view'), 0) AS ctr
FROM f JOIN a ON f.exp_group = a.exp_group AND f.d BETWEEN a.start_date AND a.end_date
GROUP BY a.experiment_id, f.exp_group, f.user_id
"""

GROUP_SIZES_SQL = f"""
SELECT exp_group, count(*) AS users, count_if(views > 0) AS users_with_views
FROM ({USER_CTR_SQL}) GROUP BY exp_group
"""

GLOBAL_CTR_SQL = f"""
SELECT exp_group, sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
       CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS global_ctr
FROM ({USER_CTR_SQL}) GROUP BY exp_group
"""

SMOOTHED_CTR_SQL = f"""
WITH u AS ({USER_CTR_SQL}),
g AS (SELECT exp_group, CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS g
      FROM u GROUP BY exp_group)
SELECT u.exp_group, user_id, likes, views, ctr, (likes + 5.0 * g) / (views + 5.0) AS smoothed_ctr
FROM u JOIN g USING (exp_group)
"""

LINEARIZED_LIKES_SQL = f"""
WITH u AS ({_units_sql(3)}),
c AS (SELECT CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS c FROM u WHERE exp_group = 0)
SELECT exp_group, user_id, likes, views, likes - c * views AS linearized_likes FROM u, c
"""

BUCKET_METRICS_SQL = f"""
WITH u AS (SELECT *, CAST(('0x' || substr(md5(CAST(user_id AS VARCHAR)), 1, 8))::UBIGINT % 50
                          AS INTEGER) AS bucket
           FROM ({USER_CTR_SQL})),
b AS (SELECT exp_group, bucket, count(*) AS users,
             CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS bucket_ctr,
             count(ctr) AS m, list_sort(list(ctr) FILTER (WHERE ctr IS NOT NULL)) AS s
      FROM u GROUP BY exp_group, bucket)
SELECT exp_group, bucket, users, bucket_ctr,
       CASE WHEN m > 0 THEN s[CAST(least(floor(0.9 * m), m - 1) AS BIGINT) + 1] END AS ctr9
FROM b
"""

METRIC_HISTOGRAM_SQL = f"""
WITH u AS (SELECT exp_group, ctr AS x FROM ({USER_CTR_SQL}) WHERE ctr IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM u),
b AS (SELECT exp_group, CAST(CASE WHEN hi = lo THEN 1
                         ELSE least(20, 1 + floor(20 * (x - lo) / (hi - lo))) END AS INTEGER) AS bin,
             lo, hi FROM u, r)
SELECT exp_group, bin, lo + (bin - 1) * (hi - lo) / 20.0 AS lower, lo + bin * (hi - lo) / 20.0 AS upper,
       count(*) AS users
FROM b GROUP BY exp_group, bin, lo, hi
"""

EXPERIMENT_SUMMARY_SQL = f"""
WITH a AS (SELECT experiment_id, unnest(exp_groups) AS exp_group, control_group FROM experiments),
u AS ({EXPERIMENT_UNITS_ALL_SQL}),
s AS (SELECT experiment_id, exp_group, count(*) AS users, sum(likes)::BIGINT AS likes,
             sum(views)::BIGINT AS views, avg(ctr) AS mean_user_ctr
      FROM u GROUP BY experiment_id, exp_group)
SELECT a.experiment_id, a.exp_group, a.exp_group = a.control_group AS is_control,
       coalesce(users, 0) AS users, coalesce(likes, 0) AS likes, coalesce(views, 0) AS views,
       CAST(coalesce(likes, 0) AS DOUBLE) / nullif(coalesce(views, 0), 0) AS global_ctr,
       mean_user_ctr
FROM a LEFT JOIN s USING (experiment_id, exp_group)
"""

EXPERIMENT_HEALTH_COUNTS_SQL = f"""
WITH r AS (SELECT e.*, user_id, exp_group FROM experiments e
           JOIN ({FEED}) f ON f.d BETWEEN e.start_date AND e.end_date),
m AS (SELECT experiment_id, start_date, end_date, user_id,
             coalesce(bool_or(exp_group = control_group), FALSE) AS c,
             coalesce(bool_or(exp_group = treatment_group), FALSE) AS t,
             count(*) FILTER (exp_group IS NULL) AS unassigned
      FROM r GROUP BY ALL HAVING c OR t),
s AS (SELECT *, EXISTS (SELECT 1 FROM m o WHERE o.user_id = m.user_id
                        AND o.experiment_id <> m.experiment_id
                        AND o.start_date <= m.end_date AND o.end_date >= m.start_date) AS shared
      FROM m)
SELECT e.experiment_id, count(*) FILTER (c) AS control_users, count(*) FILTER (t) AS treatment_users,
       count(*) FILTER (c AND t) AS crossover_users, count(*) FILTER (shared) AS shared_users,
       coalesce(sum(unassigned), 0)::BIGINT AS unassigned_rows,
       CAST((control_users - treatment_users) ** 2 AS DOUBLE)
           / nullif(control_users + treatment_users, 0) AS chi2
FROM experiments e LEFT JOIN s USING (experiment_id) GROUP BY e.experiment_id
"""

EXPERIMENT_PLAN_JOB_SQL = f"""
WITH u AS (SELECT n.days, exp_group, user_id, count(*) FILTER (act = 'like') AS likes,
                  count(*) FILTER (act = 'view') AS views
           FROM ({FEED}) f JOIN (SELECT unnest(range(1, 29)) AS days) n
                ON f.d BETWEEN {date_sql(D.LAST_DAY)} - n.days::INT + 1 AND {date_sql(D.LAST_DAY)}
           WHERE exp_group IS NOT NULL GROUP BY ALL HAVING views > 0)
SELECT days, exp_group, count(*) AS users, avg(likes / views) AS mean_ctr,
       stddev_samp(likes / views) AS sd_ctr,
       2.801585 * stddev_samp(likes / views) * sqrt(2 / count(*)) AS min_effect
FROM u GROUP BY days, exp_group"""

_SEGMENTS = ["os", "gender", "age", "country", "city", "source"]
# Without p-values, for which DuckDB has no distribution function.
EXPERIMENT_SEGMENTS_SQL = f"""
WITH r AS (SELECT experiment_id, exp_group = treatment_group AS treated, f.*
           FROM experiments e JOIN ({FEED}) f ON f.d BETWEEN e.start_date AND e.end_date
                AND f.exp_group IN (e.control_group, e.treatment_group)),
v AS ({" UNION ALL ".join(
    f"SELECT experiment_id, treated, user_id, act, '{c}' AS dimension, "
    f"CAST({c} AS VARCHAR) AS dimension_value FROM r" for c in _SEGMENTS)}),
u AS (SELECT experiment_id, dimension, dimension_value, treated, user_id,
             count(*) FILTER (act = 'like') / count(*) FILTER (act = 'view') AS ctr
      FROM v GROUP BY ALL HAVING count(*) FILTER (act = 'view') > 0)
SELECT experiment_id, dimension, dimension_value, count(*) FILTER (NOT treated) AS control_users,
       count(*) FILTER (treated) AS treatment_users, avg(ctr) FILTER (NOT treated) AS control_ctr,
       avg(ctr) FILTER (treated) AS treatment_ctr,
       avg(ctr) FILTER (treated) - avg(ctr) FILTER (NOT treated) AS difference
FROM u GROUP BY experiment_id, dimension, dimension_value"""
