"""Batches taken into tables partitioned by batch, and the ledger of what was taken.

The ledger has one row for each batch: its number of lines, two 64-bit hash sums of
them, and the earlier batch with the same content, if there is one. So what is new in a
delivery is known without reading a stored row. The tables are read only in the
partitions of new batches, which hold something only after a run that was stopped
before it could write to the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.session import exists

CONTENT = ["n_lines", "hash_a", "hash_b"]
LEDGER_DDL = ("batch_id bigint, n_lines bigint, hash_a decimal(38,0), hash_b decimal(38,0), "
              "repeats_batch_id bigint")
KEYS = ["batch_id", "line_no"]
# A batch is stored in files of this many lines, each written by a task of its own.
LINES_PER_FILE = 1_000_000


def ledger_path(table: str) -> str:
    return table.rstrip("/") + "_deliveries"


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stored table with the columns and types of ``schema``; empty before the first run."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).parquet(path)
    return stored.select(*spark.createDataFrame([], schema).columns)


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    return read_stored(spark, ledger_path(table), LEDGER_DDL)


def contents(lines: DataFrame) -> DataFrame:
    """Each batch with a signature of its ``(line_no, line)`` pairs, whatever their order."""
    def total(*parts):
        return F.sum(F.xxhash64(*parts).cast("decimal(20,0)")).cast("decimal(38,0)")

    return lines.groupBy("batch_id").agg(
        F.count("*").alias("n_lines"), total("line_no", "line").alias("hash_a"),
        total(F.lit(7919), "line", "line_no").alias("hash_b"))


def new_batches(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows for the batches of ``lines`` that the ledger does not hold with this content.

    ``repeats_batch_id`` is the smallest id below a batch's own that has the same
    content, among all batches of the ledger and of this delivery.
    """
    fresh = contents(lines).join(ledger.select("batch_id", *CONTENT), ["batch_id", *CONTENT],
                                 "left_anti")
    first = (ledger.select("batch_id", *CONTENT).unionByName(fresh).groupBy(*CONTENT)
             .agg(F.min("batch_id").alias("first_id")))
    return fresh.join(first, CONTENT).select(
        "batch_id", *CONTENT,
        F.when(F.col("first_id") < F.col("batch_id"), F.col("first_id")).alias("repeats_batch_id"))


def stored_keys(spark: SparkSession, path: str, schema, batches: list[int]) -> DataFrame:
    """Keys of the rows stored for ``batches``; no other partition is read."""
    return read_stored(spark, path, schema).where(F.col("batch_id").isin(batches)).select(*KEYS)


def append_batches(rows: DataFrame, path: str, batches: list[int]) -> None:
    """Add the rows of ``batches`` to a table partitioned by batch; rows it holds already stay."""
    held = stored_keys(rows.sparkSession, path, rows.schema, batches)
    part = F.floor(F.col("line_no") / LINES_PER_FILE)
    (rows.join(held, KEYS, "left_anti").repartition("batch_id", part)
     .write.mode("append").partitionBy("batch_id").parquet(path))


def record(batches: DataFrame, table: str) -> None:
    """Enter batches into the ledger of ``table``, once all their rows are stored."""
    batches.coalesce(1).write.mode("append").parquet(ledger_path(table))
