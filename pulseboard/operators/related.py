"""Posts that the same users like."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import is_like

# A post's likers are cut into this many parts before its most active ones are chosen.
PARTS = 64


def post_likers(feed: DataFrame) -> DataFrame:
    """Distinct ``post_id, user_id`` of likes."""
    return feed.where(is_like()).select("post_id", "user_id").distinct()


def _busiest(likers: DataFrame, n: int) -> DataFrame:
    """Per post its number of likers and the ``n`` of them who like most posts."""
    activity = likers.groupBy("user_id").agg(F.count("*").alias("liked"))
    ranked = likers.join(activity, "user_id").withColumn(
        "part", F.pmod(F.xxhash64("user_id"), F.lit(PARTS)))
    best = Window.partitionBy("post_id", "part").orderBy(F.desc("liked"), F.desc("user_id"))
    place = F.struct("liked", "user_id")
    return (ranked.withColumn("rank", F.row_number().over(best))
            .groupBy("post_id").agg(
                F.count("*").alias("likers"),
                F.collect_list(F.when(F.col("rank") <= n, place)).alias("top"))
            .select("post_id", "likers",
                    F.slice(F.sort_array("top", asc=False), 1, n).user_id.alias("busiest")))


def shared_likers(likers: DataFrame, min_shared: int = 2) -> DataFrame:
    """Pairs of posts with at least ``min_shared`` common likers, each pair once.

    Returns ``post_a, post_b, likers_a, likers_b, shared_users``. Each post sets its
    ``min_shared - 1`` busiest likers aside. Posts that share nobody else share too few
    users, so no pair is formed through a user whom both set aside; those users are
    added to the pairs found through others. An account that likes nearly everything is
    set aside by almost every post, and so does not pair all posts with each other.
    """
    posts = _busiest(likers, min_shared - 1)
    rows = likers.join(posts, "post_id").withColumn(
        "aside", F.array_contains("busiest", F.col("user_id")))
    names = ("post_id", "likers", "busiest", "aside")
    left = rows.where("not aside").select("user_id", *(F.col(c).alias(f"{c}_l") for c in names))
    right = rows.select("user_id", *(F.col(c).alias(f"{c}_r") for c in names))
    # Where neither side is set aside, the join would meet the pair in both orders.
    met = left.join(right, "user_id").where(
        "post_id_l < post_id_r or (aside_r and post_id_l <> post_id_r)")
    in_order = F.col("post_id_l") < F.col("post_id_r")

    def side(name, first):
        a, b = (f"{name}_l", f"{name}_r") if first else (f"{name}_r", f"{name}_l")
        return F.when(in_order, F.col(a)).otherwise(F.col(b))

    both_aside = F.size(F.array_intersect("busiest_l", "busiest_r"))
    return (met.groupBy(side("post_id", True).alias("post_a"), side("post_id", False).alias("post_b"),
                        side("likers", True).alias("likers_a"),
                        side("likers", False).alias("likers_b"), both_aside.alias("both_aside"))
            .agg(F.count("*").alias("met"))
            .withColumn("shared_users", F.col("met") + F.col("both_aside"))
            .where(F.col("shared_users") >= min_shared)
            .drop("met", "both_aside"))


def related_posts(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Each post's ``k`` most similar posts: common likers over users who like either."""
    similarity = F.col("shared_users") / (F.col("likers_a") + F.col("likers_b")
                                          - F.col("shared_users"))
    ends = F.array(F.struct(F.col("post_a").alias("post_id"), F.col("post_b").alias("related_post_id")),
                   F.struct(F.col("post_b").alias("post_id"), F.col("post_a").alias("related_post_id")))
    best = Window.partitionBy("post_id").orderBy(F.desc("similarity"), F.desc("shared_users"),
                                                 "related_post_id")
    return (pairs.select("shared_users", similarity.alias("similarity"), F.inline(ends))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("post_id", "rank", "related_post_id", "shared_users", "similarity"))
