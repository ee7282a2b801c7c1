"""Clustering vectors around centroids with exact integer arithmetic, as Spark SQL expressions.

Components are scaled and rounded down to integers, so that every sum is exact and
the result depends neither on the order of rows nor on the number of tasks. A round
is one pass over the vectors: each finds its nearest centroid, and Spark adds up the
components and the rows of every cluster. Only these sums reach the driver, one row
for a cluster, and become the literals of the next round.

Defined results: vectors that are null, have another length, or hold a null or
non-finite component are left out; the lower number wins among equally near
centroids; a centroid without vectors stays where it is; repeated rows count each
time; fewer vectors than centroids give fewer clusters, and an empty table none;
other columns are ignored. Distances must fit into 64 bits, otherwise Spark raises
an overflow error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.literals import constant
from pulseboard.llm.scratch import Scratch


def scaled_vectors(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """``vec_id, components`` of all complete vectors; components are ``floor(scale * x)``."""
    finite = F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.where((F.size("embedding") == length) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(
            "embedding", lambda x: F.floor(x.cast("double") * scale)).alias("components"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> list[list[int]]:
    """The ``count`` vectors whose seeded hashes are smallest."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    return [row.components for row in
            vectors.orderBy(F.sha2(name, 256), "components").limit(count).collect()]


def dot(a: Column, b: Column) -> Column:
    """The sum of the products of two arrays' elements."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"),
                       lambda total, product: total + product)


def nearest(centroids: list[list[int]]) -> Column:
    """The squared distance and the number of the centroid nearest to ``components``.

    ``|x - c|^2`` is taken as ``|x|^2 + |c|^2 - 2 xc``, which is exact for integers and
    leaves one product for each component.
    """
    marked = constant([{"c": c, "norm": sum(x * x for x in c)} for c in centroids],
                      "array<struct<c: array<bigint>, norm: bigint>>")
    return F.array_min(F.transform(marked, lambda centroid, k: F.struct(
        (F.col("norm") + centroid["norm"] - 2 * dot(F.col("components"), centroid["c"]))
        .alias("distance"), k.alias("cluster"))))


def move_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the mean of its vectors, rounded down."""
    sums = ", ".join(f"sum(components[{i}])" for i in range(len(centroids[0])))
    moved = list(centroids)
    assigned = vectors.select(nearest(centroids)["cluster"].alias("cluster"), "components")
    for row in assigned.groupBy("cluster").agg(
            F.count("*").alias("rows"), F.expr(f"array({sums})").alias("sums")).collect():
        moved[row.cluster] = [total // row.rows for total in row["sums"]]
    return moved


def cluster_vectors(vectors: DataFrame, scratch: Scratch, count: int = 8, rounds: int = 10,
                    length: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """One row per complete vector: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid``.

    ``distance`` is the squared distance to the ``centroid``, ``cluster_inertia`` its sum
    over the cluster and ``inertia`` its sum over all vectors.
    """
    vectors = scaled_vectors(vectors, length, scale)
    vectors = scratch.save(vectors.withColumn("norm", dot(
        F.col("components"), F.col("components"))), "vectors")
    centroids = first_centroids(vectors, count, seed)
    if not centroids:
        return vectors.selectExpr(
            "vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia",
            "components AS centroid")
    for _ in range(rounds):
        centroids = move_centroids(vectors, centroids)
    assigned = scratch.save(vectors.select(
        "vec_id", nearest(centroids).alias("near")), "assigned")
    inertia = {row.cluster: row.total for row in assigned.groupBy("near.cluster").agg(
        F.sum("near.distance").alias("total")).collect()}
    of_clusters = constant([inertia.get(k, 0) for k in range(len(centroids))])
    return assigned.select("vec_id", "near.cluster", "near.distance").select(
        "*", F.get(of_clusters, "cluster").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.get(constant(centroids, "array<array<bigint>>"), "cluster").alias("centroid"))


def centroid_digest(centroid: Column) -> Column:
    """SHA-256 of a centroid's components as decimal numbers joined by commas."""
    return F.sha2(F.array_join(centroid.cast("array<string>"), ",").cast("binary"), 256)
