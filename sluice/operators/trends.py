"""Trends over years from ranks: no distribution is assumed, and single outliers hardly matter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.stats import normal_two_sided
from .lookup import null_safe_join
from .prefix import prefix_aggregate


def _middles(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The two middle values per group of ``keys`` as ``__low`` and ``__high``, equal for an odd count.

    Rows are first counted per distinct value. The middles are read off running
    counts, so no group has to fit into one task.
    """
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    upto = prefix_aggregate(counts, keys, value, {"__upto": ("sum", "__n", True)})
    totals = counts.groupBy(*keys).agg(F.sum("__n").alias("__total"))
    return null_safe_join(upto, totals, keys).groupBy(*keys).agg(
        F.min(F.when(2 * F.col("__upto") >= F.col("__total"), F.col(value))).alias("__low"),
        F.min(F.when(2 * F.col("__upto") > F.col("__total"), F.col(value))).alias("__high"))


def lower_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The median of ``value`` per group of ``keys``, the lower middle one for an even count."""
    return _middles(rows, keys, value).select(*keys, F.col("__low").alias(value))


def medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The median of ``value`` per group of ``keys``, the mean of the middle two for an even count."""
    return _middles(rows, keys, value).select(*keys, ((F.col("__low") + F.col("__high")) / 2).alias(value))


def _middle(ordered: Column) -> Column:
    """The median of a sorted array, NULL for an empty one."""
    size = F.size(ordered)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def yearly_trend(yearly: DataFrame, keys: list[str], year: str, value: str) -> DataFrame:
    """Test per group of ``keys`` whether its yearly values rise or fall; one row per group and year.

    ``slope`` is the median of the slopes between all pairs of years, and ``s`` the
    number of rises less that of falls. ``p_value`` is the two-sided probability of
    ``s`` without a trend, by the normal approximation with corrections for ties and
    continuity; NULL where no other ``s`` was possible. A group has a row per year at
    most, so its pairs stay few.
    """
    per_group = yearly.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_years"), F.min(year).alias("first_year"), F.max(year).alias("last_year"),
        F.collect_list(F.struct(F.col(year).alias("y"), F.col(value).alias("v"))).alias("__years"))
    years, n = F.col("__years"), F.col("n_years")
    slopes = F.flatten(F.transform(years, lambda a: F.transform(
        F.filter(years, lambda b: b.y > a.y), lambda b: (b.v - a.v) / (b.y - a.y))))
    equal = F.transform(years, lambda a: F.size(F.filter(years, lambda b: b.v == a.v)).cast("long"))
    ties = F.aggregate(equal, F.lit(0).cast("long"), lambda total, t: total + (t - 1) * (2 * t + 5))
    tested = per_group.withColumns({"__slopes": F.array_sort(slopes), "__w": (n * (n - 1) * (2 * n + 5) - ties) / 18})
    s = F.aggregate("__slopes", F.lit(0).cast("long"), lambda total, m: total + F.signum(m).cast("long"))
    tested = tested.withColumns({"slope": _middle(F.col("__slopes")), "s": s})
    z = F.greatest(F.abs(F.col("s")) - 1, F.lit(0)) / F.sqrt("__w")
    return (tested.withColumn("p_value", F.when(F.col("__w") > 0, normal_two_sided(z)))
            .drop("__years", "__slopes", "__w"))
