"""Typing, validation and writing of tab-separated feed export batches.

Each batch arrives as lines; line 1 is a header naming the fields in the
order the data lines use. Parsing is column logic only: the header row of
each batch is joined to its data lines, fields are picked by their header
position, escapes are decoded with ``split``/``transform``, and numeric and
time fields are checked with anchored patterns plus ``try_cast``. Invalid
lines are kept with the reason they failed, for a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field names a header may carry, in the order of the typed feed table.
EXPORT_FIELDS = ["user_id", "post_id", "action", "time", "gender", "age", "country", "city", "os",
                 "source", "exp_group"]
TYPED_COLUMNS = ["batch_id", "line_no", *EXPORT_FIELDS]
TYPED_DDL = ("batch_id bigint, line_no int, user_id bigint, post_id bigint, action string, "
             "time timestamp, gender int, age int, country string, city string, os string, "
             "source string, exp_group int")
STRING_FIELDS = ["action", "country", "city", "os", "source"]
INT_FIELDS = ["gender", "age", "exp_group"]

NULL_TOKEN = "\\N"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Anchored with \A and \z so a trailing line terminator never passes as part of a number.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

QUARANTINE_COLUMNS = ["batch_id", "line_no", "line", "reason"]


def strip_carriage_return(line: Column) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(line, r"\r\z", "")


def unescape(raw: Column) -> Column:
    """Decode ``\\t``, ``\\n`` and ``\\\\``; the whole field ``\\N`` is NULL.

    Splitting on escaped backslashes first means no piece holds one, so the
    remaining escapes are replaced inside pieces and the pieces re-joined with
    a single backslash: every escape is read left to right exactly once.
    """
    pieces = F.split(raw, r"\\\\", -1)
    decoded = F.transform(pieces, lambda p: F.replace(F.replace(p, F.lit("\\t"), F.lit("\t")),
                                                      F.lit("\\n"), F.lit("\n")))
    return F.when(raw == F.lit(NULL_TOKEN), F.lit(None).cast("string")) \
        .otherwise(F.array_join(decoded, "\\"))


def _integer(raw: Column, kind: str) -> Column:
    """``raw`` as an integer of ``kind`` if it is written as one and fits, else NULL."""
    return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast(kind))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its typed fields and, if invalid, the first failing check.

    Columns: ``batch_id, line_no, line`` (as received), the eleven typed
    fields, and ``reason`` (NULL for a valid line).
    """
    text = lines.withColumn("text", strip_carriage_return(F.col("line")))
    headers = (text.filter(F.col("line_no") == 1)
               .select("batch_id", F.split("text", "\t", -1).alias("header")))
    data = (text.filter((F.col("line_no") > 1) & (F.col("text") != F.lit("")))
            .join(headers, "batch_id", "left")
            .withColumn("fields", F.split("text", "\t", -1)))
    counted = F.col("header").isNotNull() & (F.size("fields") == F.size("header"))
    raw = {}
    for name in EXPORT_FIELDS:
        pos = F.array_position("header", F.lit(name))
        raw[name] = F.when(counted & (pos > 0), F.element_at("fields", pos.cast("int")))
    present = {n: raw[n].isNotNull() & (raw[n] != F.lit(NULL_TOKEN)) for n in EXPORT_FIELDS}

    typed = {
        "user_id": F.when(present["user_id"], _integer(raw["user_id"], "bigint")),
        "post_id": F.when(present["post_id"], _integer(raw["post_id"], "bigint")),
        "time": F.when(present["time"] & raw["time"].rlike(TIME_PATTERN),
                       F.try_to_timestamp(raw["time"], F.lit(TIME_FORMAT))),
    }
    for name in INT_FIELDS:
        typed[name] = F.when(present[name], _integer(raw[name], "int"))
    for name in STRING_FIELDS:
        typed[name] = unescape(raw[name])

    def bad_int(name):
        return present[name] & typed[name].isNull()

    reason = (F.when(F.col("header").isNull(), F.lit("no_header"))
              .when(~counted, F.lit("field_count"))
              .when(typed["user_id"].isNull(), F.lit("user_id"))
              .when(typed["post_id"].isNull(), F.lit("post_id"))
              .when(typed["time"].isNull(), F.lit("time")))
    for name in INT_FIELDS:
        reason = reason.when(bad_int(name), F.lit(name))
    return data.select("batch_id", "line_no", "line",
                       *[typed[n].alias(n) for n in EXPORT_FIELDS], reason.alias("reason"))


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def escape(value: Column) -> Column:
    """A value as a field of an export line; the inverse of ``unescape``."""
    text = F.replace(value.cast("string"), F.lit("\\"), F.lit("\\\\"))
    text = F.replace(F.replace(text, F.lit("\t"), F.lit("\\t")), F.lit("\n"), F.lit("\\n"))
    return F.coalesce(text, F.lit(NULL_TOKEN))


def format_lines(feed: DataFrame) -> DataFrame:
    """Each feed row as a tab-separated line: ``batch_date, time, line``; the date is that of ``time``."""
    fields = [F.date_format(name, TIME_FORMAT) if name == "time" else F.col(name)
              for name in EXPORT_FIELDS]
    return feed.select(F.to_date("time").alias("batch_date"), "time",
                       F.concat_ws("\t", *map(escape, fields)).alias("line"))
