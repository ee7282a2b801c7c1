"""Export lines written from known values parse back to exactly those values."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pulseboard.operators import export

# Made-up field values for the test: text may hold tabs, newlines, backslashes
# and the literal two characters backslash-N, which must not read as NULL.
text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab \t\n\\NÉя")), max_size=8))
small = st.one_of(st.none(), st.integers(-2 ** 31, 2 ** 31 - 1))
row = st.fixed_dictionaries({
    "user_id": st.integers(-2 ** 63, 2 ** 63 - 1), "post_id": st.integers(0, 2 ** 63 - 1),
    "action": text, "time": st.datetimes(dt.datetime(2000, 1, 1), dt.datetime(2030, 12, 31)),
    "gender": small, "age": small, "country": text, "city": text, "os": text, "source": text,
    "exp_group": small,
})


def escape(value):
    if value is None:
        return "\\N"
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    return str(value).replace("\\", "\\\\").replace("\t", "\\t").replace("\n", "\\n")


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=20), order=st.permutations(export.EXPORT_FIELDS),
       crlf=st.booleans())
def test_lines_round_trip(spark, rows, order, crlf):
    end = "\r" if crlf else ""
    lines = [(1, 1, "\t".join(order) + end)]
    lines += [(1, i + 2, "\t".join(escape(r[f]) for f in order) + end) for i, r in enumerate(rows)]
    df = spark.createDataFrame([(b, n, t, dt.datetime(2025, 1, 1)) for b, n, t in lines],
                               "batch_id bigint, line_no int, line string, received_at timestamp")
    parsed = {r["line_no"]: r for r in export.parse_lines(df).collect()}
    assert len(parsed) == len(rows)
    for i, expected in enumerate(rows):
        got = parsed[i + 2]
        assert got["reason"] is None
        for field in export.EXPORT_FIELDS:
            want = expected[field]
            if field == "time":
                want = want.replace(microsecond=0)
            assert got[field] == want, (field, got[field], want)
