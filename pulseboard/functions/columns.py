"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so it runs
inside whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a raw action before it is compared:
# space, tab, newline, carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

LIKE = "like"
VIEW = "view"

DAY_SECONDS = 86400


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_action(c: str | Column = "action") -> Column:
    """The action trimmed of white space and lower-cased (``' Like\\t'`` -> ``'like'``)."""
    return F.lower(F.btrim(col(c), F.lit(WHITESPACE)))


def is_like(c: str | Column = "action") -> Column:
    return F.coalesce(clean_action(c) == F.lit(LIKE), F.lit(False))


def is_view(c: str | Column = "action") -> Column:
    return F.coalesce(clean_action(c) == F.lit(VIEW), F.lit(False))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=None)


def date_lit(value: dt.date | str) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A UTC timestamp literal; the string form keeps it independent of the Python zone."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp")


def utc_day(c: str | Column = "time") -> Column:
    """Calendar day of a timestamp (the session zone is UTC)."""
    return F.to_date(col(c))


def in_days(c: str | Column, first: dt.date | str, last: dt.date | str) -> Column:
    """``first <= day(c) <= last`` written on the raw timestamp.

    Comparing the raw column against two literals lets Parquet min/max
    statistics and partition pruning skip row groups outside the range.
    """
    start = as_date(first)
    stop = as_date(last) + dt.timedelta(days=1)
    return (col(c) >= ts_lit(start)) & (col(c) < ts_lit(stop))


def on_days(c: str | Column, days) -> Column:
    """``day(c)`` is one of ``days``, as one range for each run of days, which still prunes the scan."""
    runs: list[list[dt.date]] = []
    for day in sorted({as_date(d) for d in days}):
        if runs and day - runs[-1][1] == dt.timedelta(days=1):
            runs[-1][1] = day
        else:
            runs.append([day, day])
    return reduce(or_, (in_days(c, first, last) for first, last in runs), F.lit(False))


def floor_time(c: str | Column, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket holding ``c``, aligned to the epoch (and so to the hour)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(col(c)) / F.lit(step)) * F.lit(step))


def epoch_seconds(c: str | Column) -> Column:
    return F.unix_micros(col(c)) / F.lit(1_000_000.0)


def hour_minute(c: str | Column) -> Column:
    return F.date_format(col(c), "HH:mm")


def md5_bucket(c: str | Column, buckets: int) -> Column:
    """Stable user bucket: the first 8 hex digits of md5 of the decimal id, modulo ``buckets``.

    The same rule is easy to state in any SQL engine, so bucket membership can
    be checked outside Spark.
    """
    head = F.substring(F.md5(col(c).cast("string")), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(buckets)).cast("int")


def deviation(current: str | Column, previous: str | Column) -> Column:
    """``1 - min/max`` of two values: 1 when exactly one is 0, NULL if either is NULL or both are 0."""
    cur, prev = col(current), col(previous)
    # least/greatest skip NULLs, so a missing side has to be ruled out first.
    both = cur.isNotNull() & prev.isNotNull()
    return F.when(both, F.lit(1.0) - F.try_divide(F.least(cur, prev), F.greatest(cur, prev)))
