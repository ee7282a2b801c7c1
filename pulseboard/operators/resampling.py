"""Resampling: Poisson bootstrap of pooled CTR and A/A subsample tests.

Bootstrap replicates are expanded with ``explode(sequence(1, n))`` next to each
unit and folded back with partial aggregation, so a shuffle carries one
partial row per partition, arm and replicate rather than the expanded rows.
Randomness comes from the seed, the replicate and the user, never from
partitioning or row order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import ratio
from pulseboard.functions.random import poisson, uniform
from pulseboard.operators import significance as sig

ROWS_PER_TASK = 5_000_000


def _replicates(n: int):
    return F.explode(F.sequence(F.lit(1), F.lit(int(n)))).alias("replicate")


def poisson_bootstrap(units: DataFrame, n: int = 2000, seed: int = 0,
                      group_col: str = "exp_group") -> DataFrame:
    """Per arm and replicate ``1..n``: ``sum(w * likes) / sum(w * views)`` with ``w ~ Poisson(1)``.

    A unit is a user in an arm. Its weight in a replicate depends only on ``(seed,
    replicate, arm, user_id)``, so a user found in two arms has independent weights in
    them. Units are first spread over enough tasks that none makes more than about
    ``ROWS_PER_TASK`` weighted rows; ``units`` is counted for that, so store it before.
    """
    tasks = max(1, -(-units.count() * n // ROWS_PER_TASK))
    spread = units.select(group_col, "user_id", "likes", "views").repartition(
        tasks, group_col, "user_id")
    expanded = spread.select("*", _replicates(n))
    weight = poisson(uniform(seed, "replicate", group_col, "user_id"))
    weighted = expanded.withColumn("w", weight)
    return (weighted.groupBy(group_col, "replicate")
            .agg(F.sum(F.col("w") * F.col("likes")).alias("wl"),
                 F.sum(F.col("w") * F.col("views")).alias("wv"))
            .select(group_col, F.col("replicate").cast("int").alias("replicate"),
                    ratio("wl", "wv").alias("ctr")))


def bootstrap_difference(replicates: DataFrame, a, b, group_col: str = "exp_group",
                         level: float = 0.95) -> DataFrame:
    """``ctr_b - ctr_a`` per replicate, summarised: mean, percentile interval, share positive.

    Replicates with a NULL side are skipped.
    """
    tail = (1.0 - level) / 2.0
    paired = (replicates.groupBy("replicate")
              .agg(F.max(F.when(F.col(group_col) == F.lit(a), F.col("ctr"))).alias("ctr_a"),
                   F.max(F.when(F.col(group_col) == F.lit(b), F.col("ctr"))).alias("ctr_b"))
              .filter(F.col("ctr_a").isNotNull() & F.col("ctr_b").isNotNull())
              .withColumn("d", F.col("ctr_b") - F.col("ctr_a")))
    return paired.agg(F.count(F.lit(1)).alias("replicates"),
                      F.avg("d").alias("mean_diff"),
                      F.percentile("d", tail).alias("lower"),
                      F.percentile("d", 1.0 - tail).alias("upper"),
                      F.avg(F.when(F.col("d") > 0, 1.0).otherwise(0.0)).alias("share_positive"))


def global_rank(pool: DataFrame, group_col: str, seed: int, partitions: int = 0) -> DataFrame:
    """Number each group's rows ``0 .. N-1`` in the order of a seeded hash of ``user_id``.

    The rank depends only on the seed and the users, not on how the input is
    partitioned. Rows are range-partitioned by ``(group, hash, user)`` and
    checkpointed, so partition ``k`` holds the ``k``-th slice of the order;
    each row's rank is its position inside its partition plus the sizes of the
    earlier partitions of its group (a table of groups x partitions).
    """
    keyed = pool.withColumn("_key", F.xxhash64(F.lit(int(seed)), "user_id"))
    parts = partitions or max(1, keyed.rdd.getNumPartitions())
    ordered = keyed.repartitionByRange(parts, group_col, "_key", "user_id").checkpoint(eager=True)
    tagged = ordered.withColumn("_part", F.spark_partition_id())
    sizes = tagged.groupBy(group_col, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = Window.partitionBy(group_col, "_part").orderBy("_key", "user_id")
    return (tagged.withColumn("_pos", F.row_number().over(inside) - 1)
            .join(F.broadcast(offsets), [group_col, "_part"])
            .withColumn("rank", (F.col("_offset") + F.col("_pos")).cast("bigint"))
            .drop("_key", "_part", "_pos", "_offset"))


def _draw_ranks(arms: list[tuple[int, object, int]], size: int, seed: int):
    """For each replicate, ``size`` distinct ranks out of each arm's ``N``, without replacement."""

    def draw(batches):
        for pdf in batches:
            rows_r, rows_arm, rows_rank = [], [], []
            for replicate in pdf["replicate"].to_numpy():
                for code, arm, count in arms:
                    rng = np.random.default_rng([int(seed), int(replicate), code])
                    picked = rng.choice(count, size=size, replace=False)
                    rows_r.append(np.full(size, replicate, dtype=np.int32))
                    rows_arm.append(np.full(size, code, dtype=np.int32))
                    rows_rank.append(picked.astype(np.int64))
            if rows_r:
                yield pd.DataFrame({"replicate": np.concatenate(rows_r),
                                    "arm_code": np.concatenate(rows_arm),
                                    "rank": np.concatenate(rows_rank)})

    return draw


def aa_resample(units: DataFrame, a, b, n: int = 10000, size: int = 500, seed: int = 0,
                value_col: str = "ctr", group_col: str = "exp_group") -> DataFrame:
    """For each replicate ``1..n``, a Welch test between ``size``-user subsamples of arms a and b.

    Each arm's units are numbered by a seeded hash order (``global_rank``);
    replicate ``r`` draws ``size`` distinct numbers per arm without
    replacement from a generator seeded by ``(seed, r, arm)``, and an
    equi-join on ``(arm, rank)`` fetches the values. The work is
    ``n * size`` drawn rows plus one pass over the units, whatever the arm
    sizes, and the draws do not depend on partitioning.
    Raises if an arm has fewer than ``size`` units with a value.
    """
    pool = units.filter(F.col(group_col).isin(a, b) & F.col(value_col).isNotNull()) \
        .select(group_col, "user_id", F.col(value_col).cast("double").alias("value"))
    counts = {r[group_col]: r["count"] for r in pool.groupBy(group_col).count().collect()}
    for arm in (a, b):
        if counts.get(arm, 0) < size:
            raise ValueError(f"arm {arm} has {counts.get(arm, 0)} units, fewer than size={size}")
    spark = units.sparkSession
    ranked = global_rank(pool, group_col, seed)
    arms = [(0, a, int(counts[a])), (1, b, int(counts[b]))]
    replicates = spark.range(1, n + 1, numPartitions=max(1, min(n, 2 * spark.sparkContext.defaultParallelism)))
    draws = (replicates.select(F.col("id").cast("int").alias("replicate"))
             .mapInPandas(_draw_ranks(arms, size, seed), "replicate int, arm_code int, rank bigint"))
    codes = spark.createDataFrame([(code, arm) for code, arm, _ in arms],
                                  f"arm_code int, {group_col} {dict(pool.dtypes)[group_col]}")
    picked = (draws.join(F.broadcast(codes), "arm_code")
              .join(ranked.select(group_col, "rank", "value"), [group_col, "rank"]))
    samples = picked.select("replicate",
                            F.when(F.col("arm_code") == 0, F.lit(sig.SAMPLE_A))
                            .otherwise(F.lit(sig.SAMPLE_B)).alias("sample"), "value")
    tests = sig.welch_ttest(samples, ["replicate"])
    return tests.select(F.col("replicate").cast("int").alias("replicate"), "n_a", "n_b", "mean_a",
                        "mean_b", "var_a", "var_b", "t", "df", "p_value")


def false_positive_rate(p_values: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Percent of all replicates with ``p_value <= alpha``; a sound split gives about ``100 * alpha``."""
    return p_values.agg(F.count(F.lit(1)).alias("replicates"),
                        (F.lit(100.0) * F.count_if(F.col("p_value") <= F.lit(alpha))
                         / F.count(F.lit(1))).alias("false_positive_pct"))
