"""Published values for analysis: each record once, with its shown value, without lookup columns.

The exports repeat a record for every datum listing and group listing of its
station and analyte. Trends, comparisons and matches count records, so they start
here. Records graded MetaData or Reject record take no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.text import format_timestamp, normalize_matrix, scrub_text_column
from ..operators.extracts import extract_habitat, extract_tissue, extract_toxicity
from ..operators.lookup import maybe_broadcast
from ..operators.quality import assess_quality, harmonize_tissue_columns
from ..operators.tissue import screen_tissue
from ..session import checkpoint_dir
from .chemistry import RESULT_COLUMNS, latest_result_rows, shown_chemistry
from .common import Tables
from .habitat import shown_habitat
from .tissue import shown_tissue
from .toxicity import shown_toxicity


def one_datum(datums: DataFrame) -> DataFrame:
    """One datum per station. An unknown one never decides whether a record is rejected."""
    return datums.groupBy("StationCode").agg(F.min("Datum").alias("Datum"))


def accepted(shown: DataFrame) -> DataFrame:
    """The shown records that are neither quality-control nor rejected ones."""
    return shown.where(~F.col("DataQuality").isin(config.DENIED_GRADES))


def _shortly_before(rows: DataFrame, events: DataFrame, within: int) -> DataFrame:
    """Raw rows without most of those that are not up to ``within`` seconds before an event at their station.

    ``events`` has a StationCode and a time ``at`` in seconds. Time is cut into buckets
    of ``within``, so what precedes an event lies in its bucket or the one before.
    """
    def bucket(at: Column) -> Column:
        return F.floor(at / F.lit(within)).cast("long")

    own = bucket(F.col("at"))
    wanted = events.select(F.col("StationCode").alias("__place"), F.explode(F.array(own, own - 1)).alias("__bucket")).distinct()
    return rows.join(maybe_broadcast(wanted), (
        (scrub_text_column(F.col("StationCode")) == F.col("__place"))
        & (bucket(seconds(format_timestamp(F.col("SampleDate")))) == F.col("__bucket"))), "left_semi")


def chemistry_records(t: Tables, before: DataFrame | None = None, within: int = 0) -> DataFrame:
    """The latest version of each published chemistry result: id, station, analyte, matrix, unit, date and value.

    A caller that needs only results up to ``within`` seconds before some events (StationCode,
    at) names these as ``before``; most of the other results are then not graded.
    """
    latest = latest_result_rows(t.wq_results.select(*RESULT_COLUMNS))
    if before is not None:
        # Kept, since Spark would otherwise look at the grades of all results first.
        checkpoint_dir(t.spark)
        latest = _shortly_before(latest, before, within).checkpoint()
    return accepted(shown_chemistry(assess_quality(latest, one_datum(t.station_datums)))).select(
        "ResultRowID", "StationCode", "Analyte", normalize_matrix(F.col("MatrixName")).alias("MatrixDisplay"), "Unit",
        "SampleDate", "ResultDisplay", "Censored")


def chemistry_values(t: Tables, before: DataFrame | None = None, within: int = 0) -> DataFrame:
    return chemistry_records(t, before, within).where(F.col("ResultDisplay").isNotNull())


def habitat_records(t: Tables) -> DataFrame:
    """The published habitat scores: id, station, index, unit, date and value."""
    graded = assess_quality(extract_habitat(t.phab_scores), one_datum(t.station_datums))
    return accepted(shown_habitat(graded)).select(
        "PhabResultID", "StationCode", "AnalyteDisplay", "Unit", "SampleDate", "ResultDisplay")


def habitat_values(t: Tables) -> DataFrame:
    return habitat_records(t).where(F.col("ResultDisplay").isNotNull())


def toxicity_records(t: Tables) -> DataFrame:
    """The published toxicity tests, which carry no grade: id, station, analyte, unit, date and mean."""
    return shown_toxicity(extract_toxicity(t.tox_replicates)).select(
        "ToxID", "StationCode", "AnalyteDisplay", "Unit", "SampleDate", "MeanDisplay")


def tissue_records(t: Tables) -> DataFrame:
    """The published tissue averages: station, analyte, unit, latest sample date and average."""
    graded = assess_quality(harmonize_tissue_columns(extract_tissue(t.tissue_results)), one_datum(t.station_datums))
    return shown_tissue(screen_tissue(graded)).select(
        "StationCode", "DWC_AnalyteWFraction", "Unit", "LastSampleDate", "Result")


def seconds(date_text: Column) -> Column:
    """Seconds from 1970 of the exports' date text, whatever the session's time zone."""
    at = date_text.cast("timestamp_ntz")
    return (F.datediff(at, F.lit("1970-01-01").cast("date")).cast("long") * 86400
            + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at))
