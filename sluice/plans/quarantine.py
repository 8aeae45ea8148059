"""Records that the export screens remove, kept whole with the rule that removed each.

Data stewards correct them at the source. Every input row is either published or
in quarantine, however many datums its station lists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedupe import dedupe_ignoring
from ..operators.extracts import extract_habitat, extract_tissue, extract_toxicity
from ..operators.quality import assess_quality, clean_records, harmonize_tissue_columns
from ..operators.screening import (chemistry_screens, first_screen, habitat_screens, tissue_screens,
                                   toxicity_screens)
from ..sources.snapshots import read_snapshot, write_snapshot
from ..sources.tables import null_tokens_to_null
from .common import Tables
from .published import one_datum
from .refresh import default_run_date, job_folder
from .toxicity import REPLICATE_LEVEL_COLUMNS, comparable_toxicity

KEPT = "kept"


def charged(rows: DataFrame, prepare: Callable[[DataFrame], DataFrame],
            screens: list[tuple[str, Column]]) -> DataFrame:
    """``rows`` unchanged, with the first screen that drops each after ``prepare``, or ``kept``."""
    whole = rows.withColumn("__row", F.struct(*[F.col(f"`{c}`") for c in rows.columns]))
    return prepare(whole).select("__row.*", first_screen(screens, KEPT).alias("rule"))


def _cleaned(rows: DataFrame) -> DataFrame:
    return clean_records(null_tokens_to_null(rows))


def charged_chemistry(t: Tables) -> DataFrame:
    return charged(t.wq_results, _cleaned, chemistry_screens())


def charged_habitat(t: Tables) -> DataFrame:
    return charged(extract_habitat(t.phab_scores), _cleaned, habitat_screens())


def charged_toxicity(t: Tables) -> DataFrame:
    """Tests that pass all screens are charged to ``repeated_test`` if another entry of it is published."""
    rows = charged(extract_toxicity(t.tox_replicates), lambda whole: whole, toxicity_screens())
    passed = comparable_toxicity(rows.where(F.col("rule") == KEPT))
    shown = dedupe_ignoring(passed, REPLICATE_LEVEL_COLUMNS, "ToxID").select(
        F.col("ToxID").alias("__shown"))
    repeated = (F.col("rule") == KEPT) & F.col("__shown").isNull()
    return (rows.join(shown, F.col("ToxID") == F.col("__shown"), "left")
            .withColumn("rule", F.when(repeated, "repeated_test").otherwise(F.col("rule"))).drop("__shown"))


def charged_tissue(t: Tables) -> DataFrame:
    def graded(rows: DataFrame) -> DataFrame:
        return assess_quality(harmonize_tissue_columns(rows), one_datum(t.station_datums))

    return charged(extract_tissue(t.tissue_results), graded, tissue_screens())


#: Per dataset its screened rows and their id column.
DATASETS: dict[str, tuple[Callable[[Tables], DataFrame], str]] = {
    "chemistry": (charged_chemistry, "ResultRowID"),
    "habitat": (charged_habitat, "PhabResultID"),
    "toxicity": (charged_toxicity, "ToxID"),
    "tissue": (charged_tissue, "TissueResultRowID"),
}


def write_quarantine(t: Tables, root: str, run_date: str) -> DataFrame:
    """Write each dataset's dropped rows, whole and with their rule, to ``root``; an overview of all.

    A second run on the same date replaces the first. The overview is read from the
    written tables: ``dataset, row_id, StationCode, rule``, one row per dropped row.
    """
    overview = None
    for dataset, (screened, row_id) in DATASETS.items():
        write_snapshot(screened(t).where(F.col("rule") != KEPT), root, dataset, run_date)
        rows = read_snapshot(t.spark, root, dataset, run_date).select(
            F.lit(dataset).alias("dataset"), F.col(row_id).cast("string").alias("row_id"), "StationCode", "rule")
        overview = rows if overview is None else overview.unionByName(rows)
    return overview


def screened_out_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's quarantine of all four datasets, written to side tables and listed."""
    return write_quarantine(Tables(spark, data_dir), job_folder(spark, data_dir, "quarantine"), default_run_date())
