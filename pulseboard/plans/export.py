"""Export jobs: type delivered batches, quarantine bad lines, merge into the feed table, write lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import export, ordering
from pulseboard.plans.sql_parts import FEED
from pulseboard.sources import deliveries, sinks, tables


def take_lines(lines: DataFrame, typed_path: str, quarantine_path: str | None = None,
               skip_repeats: bool = False) -> DataFrame:
    """Type the lines of new batches, store valid rows and quarantined lines, and return the table.

    Both tables are partitioned by batch. The ledger beside the typed table tells which
    batches are new, so stored rows are never compared with a delivery and never
    change. ``skip_repeats`` leaves out batches that repeat an earlier one; the ledger
    names the batch they repeat. Only the ids of new batches reach the driver.
    """
    spark = lines.sparkSession
    fresh = sinks.materialize(
        deliveries.new_batches(lines, deliveries.read_ledger(spark, typed_path)))
    wanted = fresh.where("repeats_batch_id is null") if skip_repeats else fresh
    batches = [row.batch_id for row in wanted.select("batch_id").collect()]
    if batches:
        parsed = export.parse_lines(lines.where(F.col("batch_id").isin(batches))).persist()
        try:
            deliveries.append_batches(export.valid_rows(parsed), typed_path, batches)
            if quarantine_path:
                deliveries.append_batches(export.quarantined(parsed), quarantine_path, batches)
        finally:
            parsed.unpersist()
    deliveries.record(fresh, typed_path)
    return read_typed(spark, typed_path)


def read_typed(spark: SparkSession, typed_path: str) -> DataFrame:
    """The typed rows of all batches taken so far."""
    return deliveries.read_stored(spark, typed_path, export.TYPED_DDL)


def feed_export_ingest(spark: SparkSession, root: str, typed_path: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """Read export batches by their headers, store typed rows and quarantine the rest."""
    return take_lines(
        tables.export_lines(spark, root),
        typed_path or sinks.job_store(spark, "export_ingest", root, "typed"),
        quarantine_path or sinks.job_store(spark, "export_ingest", root, "quarantine"))


def feed_export_merge(spark: SparkSession, root: str, typed_path: str | None = None) -> DataFrame:
    """Merge newly received batches into the typed feed table, skipping re-deliveries."""
    return take_lines(tables.export_lines(spark, root),
                      typed_path or sinks.job_store(spark, "export_merge", root, "typed"),
                      skip_repeats=True)


def feed_export_write_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the feed log as sorted lines of text, one folder and one header for each day.

    Lines are sorted by time and then by their text in ranges, so no day passes through
    one task. Files of a day follow each other by name. A rerun replaces the days it holds.
    """
    lines = ordering.number_rows(
        export.format_lines(tables.feed_actions(spark, root)), [F.col("time"), F.col("line")],
        "place", sinks.materialize, within="batch_date")
    header = F.lit("\t".join(export.EXPORT_FIELDS))
    lines = lines.select("batch_date", (F.col("place") + 2).alias("line_no"), "line").unionByName(
        lines.select("batch_date").distinct()
        .select("batch_date", F.lit(1).cast("long").alias("line_no"), header.alias("line")))
    order = ["batch_date", "line_no"]
    (lines.repartitionByRange(*order).sortWithinPartitions(*order).select("batch_date", "line")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date")
     .text(path or sinks.job_store(spark, "export_write", root, "lines")))
    return lines


def _parse_sql() -> str:
    def raw(name):
        return f"CASE WHEN len(f) = len(hdr) THEN f[list_position(hdr, '{name}')] END"

    def present(name):
        return f"(r_{name} IS NOT NULL AND r_{name} <> '\\N')"

    def integer(name, kind):
        return (f"CASE WHEN {present(name)} AND regexp_full_match(r_{name}, '[+-]?[0-9]+') "
                f"THEN TRY_CAST(r_{name} AS {kind}) END")

    def unescape(name):
        return (f"CASE WHEN r_{name} = '\\N' THEN NULL ELSE array_to_string(list_transform("
                f"string_split(r_{name}, '\\\\'), lambda p: replace(replace(p, '\\t', chr(9)), '\\n', "
                f"chr(10))), '\\') END")

    raws = ", ".join(f"{raw(n)} AS r_{n}" for n in export.EXPORT_FIELDS)
    typed = ", ".join(
        [f"{integer('user_id', 'BIGINT')} AS user_id", f"{integer('post_id', 'BIGINT')} AS post_id",
         f"{unescape('action')} AS action",
         f"CASE WHEN {present('time')} AND regexp_full_match(r_time, "
         f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
         f"THEN try_strptime(r_time, '%Y-%m-%d %H:%M:%S') END AS time",
         f"{integer('gender', 'INTEGER')} AS gender", f"{integer('age', 'INTEGER')} AS age",
         f"{unescape('country')} AS country", f"{unescape('city')} AS city",
         f"{unescape('os')} AS os", f"{unescape('source')} AS source",
         f"{integer('exp_group', 'INTEGER')} AS exp_group"])
    checks = " AND ".join(
        ["hdr IS NOT NULL", "len(f) = len(hdr)", "user_id IS NOT NULL", "post_id IS NOT NULL",
         "time IS NOT NULL"]
        + [f"NOT ({present(n)} AND {n} IS NULL)" for n in export.INT_FIELDS])
    return f"""
l AS (SELECT batch_id, line_no, regexp_replace(line, '\\r$', '') AS s FROM lines),
h AS (SELECT batch_id, string_split(s, chr(9)) AS hdr FROM l WHERE line_no = 1),
d AS (SELECT l.batch_id, l.line_no, string_split(s, chr(9)) AS f, hdr
      FROM l LEFT JOIN h USING (batch_id) WHERE line_no > 1 AND s <> ''),
r AS (SELECT batch_id, line_no, f, hdr, {raws} FROM d),
t AS (SELECT batch_id, line_no, f, hdr, r_gender, r_age, r_exp_group, {typed} FROM r)
SELECT batch_id, line_no, user_id, post_id, action, time, gender, age, country, city, os, source,
       exp_group
FROM t WHERE {checks}
"""


FEED_EXPORT_INGEST_SQL = f"WITH lines AS (SELECT * FROM feed_export_lines), {_parse_sql()}"

FEED_EXPORT_MERGE_SQL = f"""
WITH c AS (SELECT batch_id, string_agg(line_no || chr(1) || line, chr(2) ORDER BY line_no) AS body
           FROM feed_export_lines GROUP BY batch_id),
rep AS (SELECT DISTINCT b.batch_id FROM c AS b JOIN c AS a ON a.body = b.body AND a.batch_id < b.batch_id),
lines AS (SELECT * FROM feed_export_lines WHERE batch_id NOT IN (SELECT batch_id FROM rep)),
{_parse_sql()}
"""


def _written_field(name: str) -> str:
    if name == "time":
        return "strftime(t, '%Y-%m-%d %H:%M:%S')"
    return (f"coalesce(replace(replace(replace(CAST({name} AS VARCHAR), '\\', '\\\\'), chr(9), '\\t'), "
            f"chr(10), '\\n'), '\\N')")


FEED_EXPORT_WRITE_JOB_SQL = f"""
WITH r AS (SELECT d AS batch_date, t, concat_ws(chr(9), {", ".join(map(_written_field, export.EXPORT_FIELDS))})
                  AS line
           FROM ({FEED}))
SELECT batch_date, 1 + row_number() OVER (PARTITION BY batch_date ORDER BY t, line) AS line_no, line
FROM r
UNION ALL SELECT DISTINCT batch_date, 1, concat_ws(chr(9), {", ".join(f"'{n}'" for n in export.EXPORT_FIELDS)})
FROM r
"""
