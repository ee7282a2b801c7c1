"""Distribution tails for p-values, evaluated on the JVM.

Spark has no ``erf`` or incomplete beta function, but it ships Apache Commons
Math, which ``reflect`` can call. These columns are only ever applied to
aggregated rows (one row per comparison), never to event rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseboard.functions.columns import col

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"

# Two-sided 80% band of a normal distribution: z at the 90th percentile.
Z_80 = 1.2815516


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return F.reflect(F.lit(_BETA), F.lit("regularizedBeta"),
                     x.cast("double"), a.cast("double"), b.cast("double")).cast("double")


def student_t_two_sided(t: str | Column, df: str | Column) -> Column:
    """``P(|T| >= |t|)`` for Student's t with ``df`` degrees of freedom.

    Uses ``I(df / (df + t^2); df/2, 1/2)``; NULL when ``t`` or ``df`` is NULL,
    not finite, or ``df`` is not positive.
    """
    t, df = col(t), col(df)
    ok = t.isNotNull() & df.isNotNull() & (df > 0) & ~F.isnan(t) & ~F.isnan(df) \
        & (F.abs(t) < F.lit(float("inf")))
    x = df / (df + t * t)
    p = regularized_beta(x, df / F.lit(2.0), F.lit(0.5))
    return F.when(ok, F.least(F.lit(1.0), p))


def normal_two_sided(z: str | Column) -> Column:
    """``P(|Z| >= z)`` for a standard normal: 1 where ``z`` is not above 0."""
    z = col(z)
    ok = z.isNotNull() & ~F.isnan(z)
    p = F.reflect(F.lit(_ERF), F.lit("erfc"), (z / F.lit(math.sqrt(2.0))).cast("double")) \
        .cast("double")
    return F.when(ok, F.least(F.lit(1.0), p))
