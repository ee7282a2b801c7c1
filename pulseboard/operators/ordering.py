"""Consecutive numbers for the rows of a table in a given order, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id counts rows below this bit and partitions above it.
PLACE_BITS = 33


def number_rows(rows: DataFrame, order: list[Column], output: str,
                save: Callable[[DataFrame], DataFrame], within: str | None = None) -> DataFrame:
    """Number all rows 0, 1, 2, ... in ``order``, or from 0 again in each value of ``within``.

    Rows are dealt into ranges of the order, sorted there and stored with ``save``. A
    row's number is its place in its range plus the rows of earlier ranges; these counts
    are broadcast, a row for each range and each value of ``within`` that it holds. Rows
    that are equal in ``order`` are numbered in any order; an empty table stays empty.
    """
    group = F.lit(0) if within is None else F.col(within)
    keys = [group, *order] if within else order
    placed = save(rows.withColumn("_group", group).repartitionByRange(*keys)
                  .sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", PLACE_BITS)
    counts = placed.groupBy("_group", part.alias("_part")).agg(
        F.count("*").alias("_rows"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_group", "_part", (
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_start"))
    return (placed.withColumn("_part", part).join(F.broadcast(starts), ["_group", "_part"])
            .withColumn(output, F.col("_place") + F.col("_start"))
            .drop("_group", "_part", "_place", "_start"))
