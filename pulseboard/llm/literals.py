"""Arrays as constants of a query."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(values: list, kind: str = "array<bigint>") -> Column:
    """A constant of the type ``kind``, sent as one string and not as a literal for each value."""
    return F.from_json(F.lit(json.dumps(values)), kind)
