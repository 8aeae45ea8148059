"""Distribution functions as JVM-side column expressions.

The slope p-value is a regularized incomplete beta function and normal quantiles an
inverse error function, both of the commons-math library that ships with Spark.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def slope_p_value(r2: Column, n: Column) -> Column:
    """Two-sided p-value of a least-squares slope from r^2 and n points (n - 2 degrees of freedom).

    NULL when n < 3. r^2 and the result are clamped to [0, 1].
    """
    r2c = F.least(F.greatest(r2, F.lit(0.0)), F.lit(1.0))
    p = F.reflect(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                  F.lit(1.0) - r2c, ((n - 2) / 2.0).cast("double"), F.lit(0.5)).cast("double")
    return F.when((n >= 3) & r2.isNotNull(), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def normal_two_sided(z: Column) -> Column:
    """Probability that a standard normal value is at least as far from 0 as ``z``."""
    return F.reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"),
                     (F.abs(z) / math.sqrt(2.0)).cast("double")).cast("double")


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile, sqrt 2 * erfInv(2p - 1)."""
    inv = F.reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfInv"),
                    (p * 2.0 - 1.0).cast("double")).cast("double")
    return inv * math.sqrt(2.0)
