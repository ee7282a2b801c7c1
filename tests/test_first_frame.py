"""The rank test also works on the first DataFrame of a session, here one in its own process."""

import os
import subprocess
import sys

SCRIPT = """
from pyspark.sql import SparkSession
from pulseboard.operators.significance import mann_whitney
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
rows = [("a", 1.0), ("b", 2.0), ("b", 3.0), ("a", 4.0)]
found = mann_whitney(spark.createDataFrame(rows, "sample string, value double")).first()
print("found", found.u, found.p_value)
"""


def test_rank_test_on_the_first_frame():
    repository = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", SCRIPT], cwd=repository, capture_output=True,
                          text=True, timeout=120)
    assert "found 2.0 1.0" in done.stdout, done.stderr[-2000:]
