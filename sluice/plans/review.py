"""Reports for data stewards: results to check, the precision of measurements, likely causes of poor scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.agreement import rank_correlation, robust_scores
from ..operators.trends import medians
from ..session import checkpoint_dir
from .analysis import habitat_stressor_match
from .chemistry import RESULT_COLUMNS, latest_result_rows
from .common import Tables
from .published import chemistry_values


def suspect_results(spark: SparkSession, data_dir: str, least: int = 10, limit: float = 3.5) -> DataFrame:
    """Published chemistry results far from what their station usually shows for the analyte, matrix and unit.

    Values are compared as logarithms, so that a unit error of a thousand stands out as
    much upwards as downwards. Censored results and groups of under ``least`` results
    take no part. A result is listed if its robust score exceeds ``limit``.
    """
    keys = ["StationCode", "Analyte", "MatrixDisplay", "Unit"]
    value = F.col("ResultDisplay")
    rows = chemistry_values(Tables(spark, data_dir)).where(
        ~F.coalesce("Censored", F.lit(False)) & ~F.isnan(value) & (value > 0) & (value < float("inf")))
    scored = robust_scores(rows.select("ResultRowID", *keys, value.alias("value"), F.log(value).alias("x")),
                           keys, "x", least)
    return scored.where(F.abs("score") > limit).select(
        "ResultRowID", *keys, "value", F.exp("center").alias("usual_value"), "score", "n_results")


def replicate_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well repeated chemistry measurements agree, per kind of replicate, analyte, unit and year.

    Laboratory replicates measure one sample twice; field replicates are two samples of
    one station and day. The difference of a pair is in percent of its mean.
    """
    result, lab, field = F.col("Result"), F.col("ResultsReplicate"), F.col("CollectionReplicate")
    rows = latest_result_rows(Tables(spark, data_dir).wq_results.select(*RESULT_COLUMNS)).where(
        ~F.isnan(result) & (result > 0) & (result < float("inf"))
        & ~F.coalesce(F.col("ResultQualCode").isin("ND", "DNQ"), F.lit(False)))
    day = F.col("SampleDate").cast("date").cast("timestamp_ntz")

    def measured(kind: str, at, sample, number):
        return F.struct(F.lit(kind).alias("kind"), at.alias("at"), sample.cast("int").alias("sample"),
                        number.cast("int").alias("number"))

    kinds = F.array(F.when(lab.isin(1, 2), measured("lab", F.col("SampleDate"), field, lab)),
                    F.when((lab == 1) & field.isin(1, 2), measured("field", day, F.lit(0), field)))
    same = ["StationCode", "SampleTypeCode", "MatrixName", "Analyte", "Unit"]
    # NULL equals nothing, so a row without one of these values has no partner.
    parts = rows.select(*same, "Result", F.explode(kinds).alias("m")).select(*same, "Result", "m.*").dropna()
    pairs = parts.groupBy(*same, "kind", "at", "sample").agg(
        F.avg(F.when(F.col("number") == 1, F.col("Result"))).alias("a"),
        F.avg(F.when(F.col("number") == 2, F.col("Result"))).alias("b")).dropna()
    keys = ["kind", "Analyte", "Unit", "year"]
    checkpoint_dir(spark)
    differences = pairs.select("kind", "Analyte", "Unit", F.year("at").alias("year"), (
        200 * (F.abs(F.col("a") - F.col("b")) / (F.col("a") + F.col("b")))).alias("difference")).checkpoint()
    middle = medians(differences, keys, "difference").withColumnRenamed("difference", "median_difference")
    return (differences.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_pairs"), F.avg("difference").alias("mean_difference"),
                                           F.max("difference").alias("max_difference"))
            .join(middle, keys).select(*keys, "n_pairs", "mean_difference", "median_difference", "max_difference"))


def habitat_stressor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each chemistry analyte goes along with habitat scores, to rank likely causes of poor condition.

    ``rho`` is negative where high values come with poor scores. Scores are paired with
    the latest chemistry in the year before them.
    """
    scores = Tables(spark, data_dir).phab_scores.select("PhabResultID", F.col("Analyte").alias("habitat_index"))
    checkpoint_dir(spark)
    pairs = habitat_stressor_match(spark, data_dir).join(scores, "PhabResultID").select(
        "habitat_index", "Analyte", "Unit", "StationCode", F.round("score", 9).alias("score"),
        F.round("value", 9).alias("value")).checkpoint()
    return (rank_correlation(pairs, ["habitat_index", "Analyte", "Unit"], "score", "value", "StationCode")
            .withColumnRenamed("n_counted", "n_stations")
            .select("habitat_index", "Analyte", "Unit", "n_pairs", "n_stations", "rho", "p_value"))
