"""Analyses of published values: trends, likely causes of poor habitat scores, changes between refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedupe import version_order
from ..operators.matching import latest_before
from ..operators.quality import assess_quality
from ..operators.trends import lower_medians, yearly_trend
from ..session import checkpoint_dir
from .chemistry import RESULT_COLUMNS, shown_chemistry
from .common import Tables
from .published import (chemistry_records, chemistry_values, habitat_records, habitat_values, seconds,
                        tissue_records, toxicity_records)

SERIES = ["StationCode", "Analyte", "Unit"]


def chemistry_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether, and how fast, each station's yearly median of an analyte rises or falls.

    ``slope`` is per year in the results' unit; a small ``p_value`` means that the
    direction is unlikely to be chance.
    """
    rows = chemistry_values(Tables(spark, data_dir)).select(
        *SERIES, F.year(F.col("SampleDate").cast("timestamp_ntz")).alias("year"), "ResultDisplay")
    return yearly_trend(lower_medians(rows, [*SERIES, "year"], "ResultDisplay"), SERIES, "year", "ResultDisplay")


def habitat_stressor_match(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Each habitat score beside the latest chemistry at its station in the ``days`` before.

    One row per score, analyte and unit; several results of that latest time are averaged.
    """
    t = Tables(spark, data_dir)
    checkpoint_dir(spark)
    scores = habitat_values(t).select("PhabResultID", "StationCode", F.col("ResultDisplay").alias("score"),
                                      seconds(F.col("SampleDate")).alias("at")).checkpoint()
    readings = chemistry_values(t, scores, days * 86400).groupBy(*SERIES, "SampleDate").agg(
        F.avg("ResultDisplay").alias("value"), F.count(F.lit(1)).alias("n_results"))
    readings = readings.withColumn("at", seconds(F.col("SampleDate")))
    matched = latest_before(scores, readings, "StationCode", ["Analyte", "Unit"], "at", days * 86400)
    return matched.select("PhabResultID", "Analyte", "Unit", "StationCode", "score",
                          F.col("reading.SampleDate").alias("chemistry_date"), "reading.value", "reading.n_results")


def station_data_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each station has to offer: analytes per dataset, with their dates and latest value.

    A result counts once however often lookups repeat it. ``latest_value`` is the
    greatest value of the last date.
    """
    t = Tables(spark, data_dir)
    parts = {"chemistry": (chemistry_records(t), "Analyte", "SampleDate", "ResultDisplay"),
             "habitat": (habitat_records(t), "AnalyteDisplay", "SampleDate", "ResultDisplay"),
             "toxicity": (toxicity_records(t), "AnalyteDisplay", "SampleDate", "MeanDisplay"),
             "tissue": (tissue_records(t), "DWC_AnalyteWFraction", "LastSampleDate", "Result")}
    rows = None
    for dataset, (records, analyte, date, value) in parts.items():
        own = records.select("StationCode", F.lit(dataset).alias("dataset"), F.col(analyte).alias("analyte"), "Unit",
                             F.col(date).alias("date"), F.col(value).alias("value"))
        rows = own if rows is None else rows.unionByName(own)
    keys = ["StationCode", "dataset", "analyte", "Unit"]
    per_date = rows.groupBy(*keys, "date").agg(F.max("value").alias("value"))
    return per_date.groupBy(*keys).agg(
        F.count("date").alias("n_dates"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.max_by("value", "date").alias("latest_value"))


def export_change_report(spark: SparkSession, data_dir: str, old: str | dt.date = "2025-01-01",
                         new: str | dt.date = "2026-01-01") -> DataFrame:
    """Published chemistry results that were added, removed or changed between two refresh dates.

    The state at a date is what the export publishes from the versions of each result
    known before that day. A result counts once whatever its datum listings, with the
    grade first in text order. Results whose version is the same at both dates can't
    have changed and are neither graded nor shuffled again.
    """
    t = Tables(spark, data_dir)
    results = t.wq_results.select(*RESULT_COLUMNS)
    version = version_order(results, "ResultRowID", "LastUpdateDate", ["Result"])

    def known(day) -> Column:
        return F.max(F.when(F.col("LastUpdateDate") < F.lit(str(day)).cast("timestamp_ntz"), version))

    versions = results.groupBy("ResultRowID").agg(known(old).alias("old"), known(new).alias("new"))
    moved = versions.where(~F.col("old").eqNullSafe(F.col("new")))
    states = moved.select("ResultRowID", F.explode(F.create_map(F.lit("old"), "old", F.lit("new"), "new"))
                          .alias("state", "row")).where(F.col("row").isNotNull())
    shown = shown_chemistry(assess_quality(states.select("ResultRowID", "state", "row.*"), t.station_datums))

    def at(state: str, column: str) -> Column:
        return F.min(F.when(F.col("state") == state, F.col(column)))

    both = shown.groupBy("ResultRowID").agg(
        at("old", "ResultDisplay").alias("old_value"), at("new", "ResultDisplay").alias("new_value"),
        at("old", "DataQuality").alias("old_grade"), at("new", "DataQuality").alias("new_grade"))
    same = F.col("old_value").eqNullSafe(F.col("new_value")) & F.col("old_grade").eqNullSafe(F.col("new_grade"))
    change = (F.when(F.col("old_grade").isNull(), "added").when(F.col("new_grade").isNull(), "removed")
              .when(~same, "changed"))
    return both.select("ResultRowID", change.alias("change"), "old_value", "new_value", "old_grade",
                       "new_grade").where(F.col("change").isNotNull())
