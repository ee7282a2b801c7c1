"""Readers for data that does not live in Parquet: a SQL database over JDBC, and TSV files.

Both return ordinary DataFrames, so any job can take their output in place
of a table read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_query(spark: SparkSession, url: str, query: str, *, partition_column: str | None = None,
               lower_bound: int | None = None, upper_bound: int | None = None,
               num_partitions: int | None = None, fetch_size: int = 10000,
               options: dict[str, str] | None = None) -> DataFrame:
    """The result of ``query`` on a database reachable at ``url``, read in parallel.

    With a numeric ``partition_column`` and its bounds, Spark issues
    ``num_partitions`` range queries at once instead of one connection reading
    everything. Credentials and driver settings come from ``options``.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size)))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column is None:
        return reader.option("query", query).load()
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    return (reader.option("dbtable", f"({query}) AS source_query")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions)).load())


def read_tsv(spark: SparkSession, path: str, schema: T.StructType,
             null_token: str = "\\N") -> DataFrame:
    """Tab-separated files with a header line, typed by an explicit schema (no inference)."""
    return (spark.read.option("sep", "\t").option("header", "true").option("nullValue", null_token)
            .option("mode", "PERMISSIVE").schema(schema).csv(path))


def append_to_database(df: DataFrame, url: str, table: str, *, batch_size: int = 10000,
                       options: dict[str, str] | None = None) -> None:
    """Append rows to a database table over JDBC, one connection per partition.

    Appends are not idempotent on the database side: use it for tables the
    database itself de-duplicates, or write one partition of a day at a time.
    """
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).mode("append"))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
