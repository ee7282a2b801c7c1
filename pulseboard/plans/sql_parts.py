"""Fragments shared by the reference SQL statements (DuckDB dialect).

Each job module keeps, next to its Spark code, a SQL statement that states the
same result over views named after the tables. Tests run those statements in
DuckDB and compare. Timestamps are normalised to naive UTC with
``make_timestamp(epoch_us(...))`` so the statements do not depend on the
session zone.
"""

# The action trimmed of space, tab, newline, carriage return, form feed and
# vertical tab, then lower-cased.
CLEAN_ACTION = "lower(trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))"

FEED = f"""SELECT user_id, post_id, action, {CLEAN_ACTION} AS act,
       make_timestamp(epoch_us(time)) AS t, CAST(make_timestamp(epoch_us(time)) AS DATE) AS d,
       gender, age, country, city, os, source, exp_group,
       make_timestamp(epoch_us(inserted_at)) AS ins
FROM feed_actions"""

MESSAGES = """SELECT user_id, receiver_id, make_timestamp(epoch_us(time)) AS t,
       CAST(make_timestamp(epoch_us(time)) AS DATE) AS d, gender, age, os,
       make_timestamp(epoch_us(inserted_at)) AS ins
FROM message_actions"""


def date_sql(value) -> str:
    return f"DATE '{value.isoformat()}'"


def ts_sql(value) -> str:
    return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
