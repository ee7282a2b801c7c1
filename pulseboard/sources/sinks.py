"""Tables the jobs write: partitioned slice stores, the outbox, and small state tables.

All writes are idempotent so that a retried or re-run job leaves the same rows:
partitioned tables replace only the partitions they recompute (dynamic
partition overwrite), and append-only tables skip keys they already hold.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.session import exists, shared_dir, store_path

OUTBOX_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("as_of", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
])


def source_key(root: str) -> str:
    """A short, stable name for a source folder, so stores of different inputs never mix."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def job_store(spark: SparkSession, job: str, root: str, table: str) -> str:
    """Location of a table a job keeps for one source folder, under the shared folder."""
    return store_path(spark, job, source_key(root), table)


def overwrite_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Replace exactly the partitions present in ``df``; every other partition stays."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_column).parquet(path))


def replace_partition(df: DataFrame, path: str, column: str, value) -> DataFrame:
    """Make ``df`` the whole partition ``column=value`` of a table, also when ``df`` is empty.

    Returns the stored rows. Every other partition stays.
    """
    target = f"{path.rstrip('/')}/{column}={value}"
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from the stored copy.

    Used for small intermediates (a metric series, a unit table) that several
    later steps read: the event logs are scanned once, and a lost executor
    re-reads the stored copy instead of recomputing its lineage.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def store_run(df: DataFrame, path: str) -> DataFrame:
    """Write one run's result to a new folder under ``path`` and read it back.

    Later steps of the job (outbox rows, the returned frame) read the stored
    rows instead of computing the result again from the event logs. Every run
    gets its own folder, so nothing an earlier run wrote is replaced.
    """
    return _write_new(df, _new_folder(path))


def _new_folder(path: str) -> str:
    return f"{path.rstrip('/')}/run-{uuid.uuid4().hex}"


def _write_new(df: DataFrame, target: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the whole content of the table at ``path`` and return the stored rows.

    The rows go to a folder of their own, and a line naming it is added once they are
    complete. Readers take the newest named folder (``read_published``), so they see the
    old table or the new one, never a part, and jobs still reading the old one can end.
    """
    folder = _new_folder(f"{path}/versions")
    stored = _write_new(df, folder)
    (df.sparkSession.range(1)
     .select(F.lit(folder).alias("location"), F.current_timestamp().alias("published_at"))
     .write.mode("append").parquet(f"{path}/published"))
    return stored


def read_published(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows last published at ``path``, or None if there are none yet."""
    log = read_if_exists(spark, f"{path}/published")
    if log is None:
        return None
    return spark.read.parquet(log.agg(F.max_by("location", "published_at")).first()[0])


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None):
    if exists(spark, path):
        return spark.read.parquet(path)
    if schema is None:
        return None
    return spark.createDataFrame([], schema)


def append_new(df: DataFrame, path: str, keys: list[str], since: tuple[str, object] | None = None
               ) -> None:
    """Append the rows of ``df`` whose ``keys`` the table does not hold yet.

    ``since = (column, value)`` limits the check to stored rows with
    ``column >= value``, for tables that keep growing while new rows can only
    collide with recent ones.
    """
    spark = df.sparkSession
    existing = read_if_exists(spark, path)
    if existing is not None and since is not None:
        existing = existing.filter(F.col(since[0]) >= F.lit(since[1]))
    fresh = df if existing is None else df.join(existing.select(*keys).distinct(), keys, "left_anti")
    fresh.write.mode("append").parquet(path)


def to_outbox(spark: SparkSession, path: str, messages: DataFrame, since=None) -> None:
    """Deliver ``(channel, as_of, kind, text)`` rows to the outbox, once per ``(channel, kind, as_of)``.

    ``since`` (a timestamp) limits the duplicate check to outbox rows at or after it.
    """
    rows = messages.select(*[F.col(f.name).cast(f.dataType) for f in OUTBOX_SCHEMA.fields])
    append_new(rows, path, ["channel", "kind", "as_of"],
               None if since is None else ("as_of", since))


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    return read_if_exists(spark, path, OUTBOX_SCHEMA)


DAYS_SCHEMA = T.StructType([T.StructField("event_date", T.DateType()),
                            T.StructField("finished_at", T.TimestampType())])


def finished_days(spark: SparkSession, path: str) -> set[dt.date]:
    """Days that an interrupted run has completed (one small row per day).

    A row without a date ends a run; what was marked before it no longer counts.
    """
    df = read_if_exists(spark, path)
    if df is None:
        return set()
    ended = df.filter("event_date is null").agg(F.max("finished_at").alias("ended"))
    open_days = (df.filter("event_date is not null").crossJoin(F.broadcast(ended))
                 .filter("ended is null or finished_at > ended"))
    return {r["event_date"] for r in open_days.select("event_date").distinct().collect()}


def mark_days(spark: SparkSession, path: str, days: list[dt.date | None]) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(d, now) for d in days], DAYS_SCHEMA).write.mode("append").parquet(path)


def read_since(spark: SparkSession, path: str) -> dt.datetime | None:
    """The latest ``since`` recorded by an incremental job, or None on its first run."""
    df = read_if_exists(spark, path)
    if df is None:
        return None
    micros = df.agg(F.unix_micros(F.max("since"))).first()[0]
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


def record_since(spark: SparkSession, path: str, since_micros: int) -> None:
    """Record microseconds since 1970 (UTC), which no driver's time zone can shift."""
    (spark.range(1).select(F.timestamp_micros(F.lit(since_micros)).alias("since"),
                           F.current_timestamp().alias("recorded_at"))
     .write.mode("append").parquet(path))
