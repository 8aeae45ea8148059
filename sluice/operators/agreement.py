"""How values of a group agree: outliers by robust scores, and correlation of ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stats import normal_two_sided
from ..session import checkpoint_dir
from .lookup import null_safe_join
from .prefix import prefix_aggregate
from .trends import medians


def robust_scores(rows: DataFrame, keys: list[str], value: str, least: int) -> DataFrame:
    """Rows of groups of at least ``least`` rows, with the group's ``center`` and size, and each row's ``score``.

    A score is the distance from the group's median in standard deviations, which are
    estimated from the median distance, or from the mean distance where over half of
    the values are equal. A few wild values therefore hide neither themselves nor
    others. A group of equal values has scores of 0.
    """
    checkpoint_dir(rows.sparkSession)
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_results"))
    large = null_safe_join(rows, sizes, keys).where(F.col("n_results") >= least).checkpoint()
    centers = medians(large, keys, value).withColumnRenamed(value, "center")
    apart = null_safe_join(large, centers, keys).withColumn("__apart", F.abs(F.col(value) - F.col("center")))
    spread = null_safe_join(medians(apart, keys, "__apart").withColumnRenamed("__apart", "__median"),
                            apart.groupBy(*keys).agg(F.avg("__apart").alias("__mean")), keys)
    distance = F.col(value) - F.col("center")
    score = (F.when(F.col("__median") > 0, 0.6745 * distance / F.col("__median"))
             .when(F.col("__mean") > 0, distance / (1.2533 * F.col("__mean"))).otherwise(0.0))
    return null_safe_join(apart, spread, keys).withColumn("score", score).drop("__apart", "__median", "__mean")


def _with_rank(rows: DataFrame, keys: list[str], value: str, rank: str) -> DataFrame:
    """Each row's rank by ``value`` within its group; equal values share the mean of their ranks."""
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    upto = prefix_aggregate(counts, keys, value, {"__upto": ("sum", "__n", True)})
    ranks = upto.select(*keys, value, (F.col("__upto") - (F.col("__n") - 1) / 2).alias(rank))
    return null_safe_join(rows, ranks, [*keys, value])


def rank_correlation(rows: DataFrame, keys: list[str], x: str, y: str, counted: str) -> DataFrame:
    """Per group of ``keys`` the correlation ``rho`` of the ranks of ``x`` and ``y``, with its two-sided ``p_value``.

    Also the number of rows as ``n_pairs`` and of distinct values of ``counted`` as
    ``n_counted``. ``rho`` is NULL where all of ``x`` or all of ``y`` are equal.
    """
    ranked = _with_rank(_with_rank(rows, keys, x, "__x"), keys, y, "__y")
    varies = (F.min("__x") < F.max("__x")) & (F.min("__y") < F.max("__y"))
    rho = F.try_divide(F.covar_pop("__x", "__y"), F.stddev_pop("__x") * F.stddev_pop("__y"))
    found = ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_pairs"), F.count_distinct(counted).alias("n_counted"),
                                      F.when(varies, F.least(F.greatest(rho, F.lit(-1.0)), F.lit(1.0))).alias("rho"))
    return found.withColumn("p_value", F.when(F.col("rho").isNotNull(),
                                              normal_two_sided(F.col("rho") * F.sqrt(F.col("n_pairs") - 1))))
