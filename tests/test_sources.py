"""The external readers return typed DataFrames."""

import os
import tempfile

import pytest
from pyspark.sql import types as T

from pulseboard.sources.external import read_query, read_tsv


def test_read_tsv_types_columns_and_nulls(spark):
    folder = tempfile.mkdtemp(prefix="pulseboard-tsv-")
    with open(os.path.join(folder, "part.tsv"), "w") as out:
        out.write("user_id\tage\tos\n1\t30\tiOS\n2\t\\N\tAndroid\n")
    schema = T.StructType([T.StructField("user_id", T.LongType()),
                           T.StructField("age", T.IntegerType()),
                           T.StructField("os", T.StringType())])
    rows = sorted(read_tsv(spark, folder, schema).collect())
    assert [tuple(r) for r in rows] == [(1, 30, "iOS"), (2, None, "Android")]


def test_partitioned_query_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        read_query(spark, "jdbc:none", "SELECT 1", partition_column="id")
