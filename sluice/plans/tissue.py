"""Tissue jobs: grade fish tissue results and publish annual averages per station and species.

Composites average in two steps (set, then year); individual fish take one
grouped aggregation that yields every estimator, then a choice per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators.enrich import attach_region, attach_site_category, flag_programs
from ..operators.extracts import extract_tissue
from ..operators.quality import assess_quality, harmonize_tissue_columns
from ..operators.tissue import (BASE_KEYS, INDIVIDUAL_KEYS, average_composite_sets,
                                average_composites_annual, choose_estimator,
                                individual_averages, individual_group_stats,
                                length_adjusted_rows, round_half_even, screen_tissue)
from ..operators.screening import first_screen, tissue_screens
from .common import Tables
from .stations import station_catalog_from

SUMMARY_COLUMNS = BASE_KEYS + [
    "LocationCode", "ResultType", "Result", "N_in_Avg", "ND_in_Avg", "TLAvgLength_mm",
    "Censored", "DisplayText", "Region", "DataQuality",
]


def graded_tissue(t: Tables, program: str = config.DEFAULT_PROGRAM) -> DataFrame:
    """The program's tissue results, renamed to the shared column names and graded."""
    return assess_quality(harmonize_tissue_columns(extract_tissue(t.tissue_results, program)),
                          t.station_datums)


def screened_tissue(t: Tables) -> DataFrame:
    return screen_tissue(graded_tissue(t))


def individuals_of(screened: DataFrame) -> DataFrame:
    return screened.filter(F.col("CompositeIndividual") == "Individual")


def composites_of(screened: DataFrame) -> DataFrame:
    return screened.filter(F.col("CompositeIndividual") == "Composite")


def shown_tissue(screened: DataFrame) -> DataFrame:
    """Individual-fish estimates and composite averages, rounded, with display columns."""
    individual = individual_averages(individual_group_stats(individuals_of(screened)))
    composite = average_composites_annual(average_composite_sets(composites_of(screened)))
    df = individual.unionByName(composite.select(*individual.columns))
    censored = F.col("ND_in_Avg") > 0
    return df.withColumns({
        "Result": round_half_even(F.col("Result")),
        "TLAvgLength_mm": round_half_even(F.col("TLAvgLength_mm")),
        "Censored": censored,
        "DisplayText": F.when(censored, F.lit(config.ND_IN_AVERAGE_NOTE)),
        "AnalyteGroup1": F.lit("Tissue"),
        "MatrixDisplay": F.lit("tissue"),
        "DataQuality": F.lit(config.NOT_ASSESSED),
        "AnalyteDisplay": F.col("DWC_AnalyteWFraction"),
        "LastSampleDate": F.date_format("LatestDate", "yyyy-MM-dd'T'HH:mm:ss"),
    })


def build_tissue_summary(screened: DataFrame, catalog: DataFrame, sites: DataFrame,
                         flag_lists: dict[str, list[str]] | None = None) -> DataFrame:
    """The published tissue averages: those shown, with region, flags and site category."""
    df = attach_region(shown_tissue(screened), catalog)
    df = flag_programs(df, flag_lists, parent="ParentProjectName")
    return attach_site_category(df, sites)


def tissue_summary_from(t: Tables) -> DataFrame:
    return build_tissue_summary(screened_tissue(t), station_catalog_from(t), t.reference_sites)


# Queries over the stored tables ------------------------------------------------------------


def tissue_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tissue results of the default program, columns unchanged."""
    return extract_tissue(Tables(spark, data_dir).tissue_results).select(
        "TissueResultRowID", "ProgramName", "StationCode", "Analyte", "Result")


def tissue_quality_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extracted tissue result renamed to the shared names and graded."""
    return graded_tissue(Tables(spark, data_dir)).select(
        "TissueResultRowID", "ResultQualCode", "MatrixName", "ResultsReplicate", "Datum",
        "DataQuality", "DataQualityIndicator")


def tissue_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screened tissue rows with substituted values, location codes and sample kind."""
    return screened_tissue(Tables(spark, data_dir)).select(
        "TissueResultRowID", "SampleYear", "TissuePrep", "ResultDisplay", "ND",
        "LocationCodeBOG", "CompositeIndividual")


def composite_set_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, latest date and counts per composite sample set."""
    sets = average_composite_sets(composites_of(screened_tissue(Tables(spark, data_dir))))
    return sets.select(*BASE_KEYS, "TissueResultRowID", "LocationCodeBOG", "Result",
                       "LatestDate", "ND_in_Set", "N_in_Set")


def composite_annual_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted annual means of composite set means."""
    sets = average_composite_sets(composites_of(screened_tissue(Tables(spark, data_dir))))
    return average_composites_annual(sets).select(
        *BASE_KEYS, "Result", "TLAvgLength_mm", "N_in_Avg", "ND_in_Avg", "LatestDate",
        "ResultType", "LocationCode")


def _individual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return individual_group_stats(individuals_of(screened_tissue(Tables(spark, data_dir))))


def individual_fish_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, means and errors per individual-fish group, also for fish of 305 mm or more."""
    return _individual_stats(spark, data_dir).select(
        *INDIVIDUAL_KEYS, "n", "nd", "mean_y", "two_se", "mean_length", "latest", "n_305",
        "mean_305", "two_se_305")


def length_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of result on length per individual-fish group, with its p-value."""
    return _individual_stats(spark, data_dir).select(
        *INDIVIDUAL_KEYS, "n", "slope", "intercept", "pred_350",
        "p_value", "adj_mean", "adj_se")


def length_adjusted_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each individual fish's residual and its result adjusted to 350 mm."""
    individuals = individuals_of(screened_tissue(Tables(spark, data_dir)))
    rows = length_adjusted_rows(individuals, individual_group_stats(individuals))
    return rows.select("TissueResultRowID", "StationCode", "CommonName", "SampleYear", "residual",
                       "adjusted")


def tissue_model_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three estimates per individual-fish group, unrounded, with the one published."""
    stats = choose_estimator(_individual_stats(spark, data_dir))
    return stats.select(*INDIVIDUAL_KEYS, "n", "nd", "mean_y", "two_se", "mean_length", "n_305",
                        "mean_305", "two_se_305", "slope", "intercept", "p_value", "adj_mean",
                        "adj_se", "chosen")


def tissue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published annual tissue averages."""
    return tissue_summary_from(Tables(spark, data_dir)).select(*SUMMARY_COLUMNS)


# Reference SQL (DuckDB dialect, tables as views under their names) for the queries above.

TISSUE_EXTRACT_SQL = """
SELECT TissueResultRowID, ProgramName, StationCode, Analyte, Result
FROM tissue_results WHERE ProgramName = 'Statewide Ambient Monitoring Program'
"""


TISSUE_SCREEN_RULES = ["grade", "not_first_replicate", "unusable_result", "empty_qualified",
                       "missing_date", "dry_weight", "no_fish_kind", "kept"]


def tissue_screening_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many graded tissue results each screen removes before averaging, every rule listed.

    Rows that are neither an individual fish nor a composite (no or zero fish
    count) are charged to ``no_fish_kind``.
    """
    graded = graded_tissue(Tables(spark, data_dir))
    counts = (graded.withColumn("rule", first_screen(tissue_screens()))
              .groupBy("rule").agg(F.count(F.lit(1)).alias("n")))
    rules = spark.createDataFrame([(r,) for r in TISSUE_SCREEN_RULES], "rule string")
    return (rules.join(F.broadcast(counts), "rule", "left")
            .select("rule", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


_BASE_KEY_LIST = """StationCode, StationName, CommonName, FinalID, TissueName, TissuePrep,
       DWC_AnalyteWFraction, Unit, SampleYear, ProgramName, ParentProjectName, ProjectCode,
       ProjectName, TargetLatitude, TargetLongitude, Datum"""

# The published tissue summary stated over its built parts, registered as the views ``stats``
# (one row per individual-fish group with its summary and length-line statistics),
# ``composites`` (composite annual averages) and ``catalog`` (the station catalog), plus the
# stored lookups. The site category is joined for its row multiplicity only.
PUBLISHED_TISSUE_SUMMARY_FROM_PARTS_SQL = f"""
WITH pick AS (
  SELECT *,
         CASE WHEN NOT COALESCE(CommonName IN ('Largemouth Bass', 'Smallmouth Bass',
                                               'Spotted Bass')
                                AND DWC_AnalyteWFraction = 'Mercury, Total', false) THEN 3
              WHEN COALESCE(p_value <= 0.05 AND n >= 7, false) THEN 1
              WHEN COALESCE(max_x >= 305, false) THEN 2
              ELSE 3 END AS k
  FROM stats),
rows_ AS (
  SELECT {_BASE_KEY_LIST}, LocationCodeBOG AS LocationCode,
         CASE k WHEN 1 THEN 'Average of 350 mm Length-Adjusted'
                WHEN 2 THEN 'Average of Individuals >=305 mm'
                ELSE 'Average of Individuals' END AS rt,
         CASE k WHEN 1 THEN adj_mean WHEN 2 THEN mean_305 ELSE mean_y END AS Result,
         CAST(CASE k WHEN 2 THEN n_305 ELSE n END AS BIGINT) AS N_in_Avg,
         CAST(nd AS BIGINT) AS ND_in_Avg,
         CASE k WHEN 1 THEN 350.0 ELSE mean_length END AS TLAvgLength_mm
  FROM pick
  UNION ALL
  SELECT {_BASE_KEY_LIST}, LocationCode, ResultType AS rt, Result, N_in_Avg, ND_in_Avg,
         TLAvgLength_mm
  FROM composites)
SELECT {', '.join('a.' + k.strip() for k in _BASE_KEY_LIST.split(','))}, a.LocationCode,
       CASE WHEN a.LocationCode IS NULL OR a.LocationCode = 'NA' THEN a.rt
            ELSE a.rt || ' ' || a.LocationCode END AS ResultType,
       round_even(a.Result * 100.0, 0) / 100.0 AS Result, a.N_in_Avg, a.ND_in_Avg,
       round_even(a.TLAvgLength_mm * 100.0, 0) / 100.0 AS TLAvgLength_mm,
       COALESCE(a.ND_in_Avg > 0, false) AS Censored,
       CASE WHEN a.ND_in_Avg > 0 THEN 'Calculation includes ND results' END AS DisplayText,
       COALESCE(CAST(c.Region AS VARCHAR),
                CASE WHEN regexp_matches(substr(a.StationCode, 1, 1), '^[0-9]$')
                     THEN substr(a.StationCode, 1, 1) END) AS Region,
       'Not assessed' AS DataQuality
FROM rows_ a
LEFT JOIN catalog c ON a.StationCode = c.StationCode
LEFT JOIN reference_sites r ON lower(a.StationCode) = lower(r.cedenid)
"""
