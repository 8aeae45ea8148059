"""Source extracts: the rows of one program that the downstream jobs work on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.text import strip_whitespace
from ..sources.tables import null_tokens_to_null
from .lookup import maybe_broadcast


def extract_chemistry(raw: DataFrame, analytes: DataFrame | list[str],
                      program: str = config.DEFAULT_PROGRAM,
                      project: str = config.DEFAULT_TREND_PROJECT,
                      analyte_col: str = "CedenAnalyteName") -> DataFrame:
    """One program's results: every analyte for ``project``, listed analytes for other projects.

    A NULL Program or ParentProject drops the row. The analyte list may be a
    DataFrame (joined as a checked-size broadcast of distinct names) or a Python
    list. In the rows kept StationName is stripped, then null tokens become NULL.
    """
    df = raw.filter((F.col("Program") == program) & F.col("ParentProject").isNotNull())
    trend = F.col("ParentProject") == project
    if isinstance(analytes, list):
        listed = F.col("Analyte").isin(analytes)
        out = df.filter(trend | F.coalesce(listed, F.lit(False)))
    else:
        names = maybe_broadcast(analytes.select(F.col(analyte_col).alias("__name")).distinct()
                                .withColumn("__listed", F.lit(True)))
        out = (df.join(names, F.col("Analyte") == F.col("__name"), "left")
               .filter(trend | F.col("__listed").isNotNull())
               .drop("__name", "__listed"))
    return null_tokens_to_null(out.withColumn("StationName", strip_whitespace(F.col("StationName"))))


def extract_habitat(raw: DataFrame, programs: list[str] | None = None,
                    analytes: list[str] | None = None) -> DataFrame:
    """Index scores (CSCI, IPI) of the habitat programs, StationName stripped."""
    programs = config.HABITAT_PROGRAMS if programs is None else programs
    analytes = config.HABITAT_ANALYTES if analytes is None else analytes
    return (raw.filter(F.col("Program").isin(programs) & F.col("Analyte").isin(analytes))
            .withColumn("StationName", strip_whitespace(F.col("StationName"))))


def extract_toxicity(raw: DataFrame, program: str = config.DEFAULT_PROGRAM) -> DataFrame:
    """One program's tests: first collection and lab replicate, with a test mean."""
    return raw.filter((F.col("Program") == program) & F.col("Mean").isNotNull()
                      & (F.col("CollectionReplicate") == 1) & (F.col("LabReplicate") == 1))


def extract_tissue(raw: DataFrame, program: str = config.DEFAULT_PROGRAM) -> DataFrame:
    """One program's tissue results, columns unchanged."""
    return raw.filter(F.col("ProgramName") == program)
