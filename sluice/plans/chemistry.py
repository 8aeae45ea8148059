"""Chemistry jobs: extract, grade, screen and enrich water chemistry results for publication.

The whole chain is one lazy plan. Its only exchanges besides the station
catalog are broadcasts of size-checked lookups, so the fact rows are never
shuffled between extract and export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.nondetect import substitute_nondetects
from ..functions.text import format_timestamp, normalize_matrix, scrub_text, strip_apostrophes
from ..operators.dedupe import latest_version
from ..operators.enrich import (attach_analyte_groups, attach_region, attach_site_category,
                                flag_programs)
from ..operators.extracts import extract_chemistry
from ..operators.quality import assess_quality, attach_datum as attach_datum_op
from ..operators.screening import apply_screens, chemistry_screens, first_screen
from ..sources.current_table import merge_into
from .common import EDGE_SPACE_SQL, Tables
from .stations import repaired_coordinates, station_catalog_from

EXPORT_COLUMNS = [
    "ResultRowID", "StationCode", "Analyte", "SampleDate", "ResultDisplay", "DisplayText",
    "Censored", "MatrixDisplay", "AnalyteGroup1", "AnalyteGroup2", "AnalyteGroup3", "Region",
    "Bioassessment", "Bioaccumulation", "Fhab", "Spot", "StationCategory", "DataQuality",
]

# What grading, screening and display read of a result. Analyses take only these along when they
# look for the latest versions; free text and laboratory dates stay where they are.
RESULT_COLUMNS = [
    "ResultRowID", "LastUpdateDate", "Result", "StationCode", "TargetLatitude", "TargetLongitude",
    "SampleDate", "SampleTypeCode", "CollectionReplicate", "ResultsReplicate", "MatrixName", "Analyte",
    "Unit", "ResultQualCode", "MDL", "QACode", "BatchVerification",
]

SCREEN_RULES = ["qa_station", "brk_code", "sentinel_result", "matrix_not_water_or_sediment",
                "blank_matrix", "unusable_result", "empty_qualified", "missing_date",
                "not_first_replicate", "kept"]


def shown_chemistry(graded: DataFrame) -> DataFrame:
    """The graded rows that pass the export's screens, with date text, display value and censoring.

    Reject records are kept: the dashboard shows them with their grade.
    """
    df = apply_screens(graded, chemistry_screens())
    nd = substitute_nondetects(F.col("Result"), F.col("ResultQualCode"), F.col("MDL"))
    analyte = strip_apostrophes(F.col("Analyte"))
    return df.withColumns({
        "SampleDate": format_timestamp(F.col("SampleDate")),
        "ResultDisplay": nd["value"],
        "DisplayText": nd["note"],
        "Censored": nd["nd"] == 1,
        "Analyte": analyte,
        "AnalyteDisplay": analyte,
    })


def build_chemistry(graded: DataFrame, groups: DataFrame, catalog: DataFrame,
                    sites: DataFrame, flag_lists: dict[str, list[str]] | None = None) -> DataFrame:
    """The published chemistry rows: those shown, with groups, region, flags and site category."""
    df = attach_analyte_groups(shown_chemistry(graded), groups)
    df = df.withColumn("MatrixDisplay", normalize_matrix(F.col("MatrixName")))
    df = attach_region(df, catalog)
    df = flag_programs(df, flag_lists)
    return attach_site_category(df, sites)


def graded_chemistry(t: Tables, raw: DataFrame | None = None) -> DataFrame:
    return assess_quality(t.wq_results if raw is None else raw, t.station_datums)


def chemistry_export_from(t: Tables, raw: DataFrame | None = None) -> DataFrame:
    """The export of ``raw`` chemistry rows (all stored rows by default)."""
    return build_chemistry(graded_chemistry(t, raw), t.analyte_groups, station_catalog_from(t),
                           t.reference_sites)


# Queries over the stored tables ------------------------------------------------------------


def chemistry_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw results of the default program, its analytes, station names stripped."""
    t = Tables(spark, data_dir)
    out = extract_chemistry(t.wq_results, t.analyte_groups)
    return out.select("ResultRowID", "Program", "ParentProject", "StationCode", "StationName",
                      "Analyte", "Result", "LastUpdateDate")


def chemistry_quality_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chemistry result cleaned and graded, one row per result and datum listing."""
    return graded_chemistry(Tables(spark, data_dir)).select(
        "ResultRowID", "StationCode", "TargetLatitude", "TargetLongitude", "Datum",
        "DataQuality", "DataQualityIndicator")


def chemistry_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published chemistry table."""
    return chemistry_export_from(Tables(spark, data_dir)).select(*EXPORT_COLUMNS)


def nondetect_substitution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display value, note and ND flag of every chemistry result."""
    wq = Tables(spark, data_dir).wq_results
    nd = substitute_nondetects(F.col("Result"), F.col("ResultQualCode"), F.col("MDL"))
    return wq.select("ResultRowID", nd["value"].alias("ResultDisplay"),
                     nd["note"].alias("DisplayText"), nd["nd"].alias("ND"))


def chemistry_screening(raw: DataFrame) -> DataFrame:
    """Raw rows with the first export screen that drops each (``kept`` when none)."""
    rows = repaired_coordinates(raw)
    screens = chemistry_screens(lat="latitude", lon="longitude")
    return rows.withColumn("rule", first_screen(screens))


def chemistry_screening_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw chemistry rows each export screen removes, all rules listed."""
    charged = chemistry_screening(Tables(spark, data_dir).wq_results)
    counts = charged.groupBy("rule").agg(F.count(F.lit(1)).alias("n"))
    rules = spark.createDataFrame([(r,) for r in SCREEN_RULES], "rule string")
    return (rules.join(F.broadcast(counts), "rule", "left")
            .select("rule", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed latitude and longitude of every chemistry and habitat row."""
    t = Tables(spark, data_dir)
    chem = repaired_coordinates(t.wq_results).select(
        F.lit("chemistry").alias("dataset"), F.col("ResultRowID").alias("row_id"),
        "latitude", "longitude")
    hab = repaired_coordinates(t.phab_scores).select(
        F.lit("habitat").alias("dataset"), F.col("PhabResultID").alias("row_id"),
        "latitude", "longitude")
    return chem.unionByName(hab)


def text_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chemistry rows with control characters, pipes and quotes replaced by spaces."""
    return scrub_text(Tables(spark, data_dir).wq_results).select(
        "ResultRowID", "StationName", "SampleComments", "QACode")


def program_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four statewide-program flags of every chemistry result."""
    return flag_programs(Tables(spark, data_dir).wq_results).select(
        "ResultRowID", *config.PROGRAM_FLAG_LISTS.keys())


def attach_datum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chemistry result with its station's datum ('NR' when unknown)."""
    t = Tables(spark, data_dir)
    return attach_datum_op(t.wq_results.select("ResultRowID", "StationCode"), t.station_datums) \
        .select("ResultRowID", "StationCode", "Datum")


def attach_site_category_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chemistry result with the reference-site category of its station."""
    t = Tables(spark, data_dir)
    return attach_site_category(t.wq_results.select("ResultRowID", "StationCode"),
                                t.reference_sites)


def attach_region_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chemistry result with its station's region from the catalog."""
    t = Tables(spark, data_dir)
    return attach_region(t.wq_results.select("ResultRowID", "StationCode"),
                         station_catalog_from(t)).select("ResultRowID", "StationCode", "Region")


def attach_analyte_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chemistry, habitat and toxicity rows with the three analyte group columns."""
    t = Tables(spark, data_dir)
    facts = (t.wq_results.select(F.lit("chemistry").alias("dataset"),
                                 F.col("ResultRowID").alias("row_id"), "Analyte")
             .unionByName(t.phab_scores.select(F.lit("habitat").alias("dataset"),
                                               F.col("PhabResultID").alias("row_id"), "Analyte"))
             .unionByName(t.tox_replicates.select(F.lit("toxicity").alias("dataset"),
                                                  F.col("ToxID").alias("row_id"), "Analyte")))
    return attach_analyte_groups(facts, t.analyte_groups)


def latest_result_rows(rows: DataFrame) -> DataFrame:
    """One row per ResultRowID: its latest version (see ``latest_version``).

    Equally late versions are told apart by the columns that decide what is published,
    so the same one is taken whichever other columns ``rows`` has.
    """
    return latest_version(rows, "ResultRowID", "LastUpdateDate",
                          [c for c in RESULT_COLUMNS[2:] if c in rows.columns])


def merge_revisions(spark: SparkSession, table_root: str, batch: DataFrame,
                    compact_every: int = 16) -> int:
    """Upsert a batch of raw chemistry rows into the current table at ``table_root``.

    Keeps the latest version of each ResultRowID; replaying a batch changes nothing.
    """
    return merge_into(spark, table_root, batch, latest_result_rows, compact_every)


def chemistry_revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current chemistry table: the latest version of every result row."""
    current = latest_result_rows(Tables(spark, data_dir).wq_results)
    return current.select("ResultRowID", "LastUpdateDate", "Result", "QACode", "StationCode",
                          "Analyte")


# Reference SQL (DuckDB dialect, tables as views under their names) for the queries above.

DATUM_PER_RESULT_SQL = """
SELECT w.ResultRowID, w.StationCode, COALESCE(d.Datum, 'NR') AS Datum
FROM wq_results w LEFT JOIN station_datums d ON w.StationCode = d.StationCode
"""

SITE_CATEGORY_PER_RESULT_SQL = """
SELECT w.ResultRowID, w.StationCode, r.StationCategory
FROM wq_results w LEFT JOIN reference_sites r ON lower(w.StationCode) = lower(r.cedenid)
"""

PROGRAM_FLAGS_SQL = """
SELECT ResultRowID,
  COALESCE(ParentProject IN ('Stream Condition Survey', 'Perennial Stream Census',
                             'Reference Reach Study'), false) AS Bioassessment,
  COALESCE(ParentProject IN ('Sportfish Lakes Survey', 'Sportfish Rivers Survey',
                             'Tissue Trend Network'), false) AS Bioaccumulation,
  COALESCE(ParentProject IN ('Harmful Algal Bloom Response'), false) AS Fhab,
  COALESCE(ParentProject IN ('Stream Pollution Trend Sites'), false) AS Spot
FROM wq_results
"""

NONDETECT_SUBSTITUTION_SQL = """
WITH r AS (
  SELECT ResultRowID, Result, MDL, ResultQualCode AS q,
         COALESCE(Result IS NULL OR isnan(Result) OR (Result < 0 AND MDL > 0), false) AS none
  FROM wq_results)
SELECT ResultRowID,
  CASE WHEN q = 'ND' AND none THEN 0.5 * MDL
       WHEN q = 'DNQ' AND none THEN MDL
       ELSE Result END AS ResultDisplay,
  CASE WHEN q = 'ND' AND none THEN 'ND result displayed as 1/2 the MDL'
       WHEN q = 'ND' THEN 'ND result displayed as the reported value'
       WHEN q = 'DNQ' AND none THEN 'DNQ result displayed as the MDL'
       WHEN q = 'DNQ' THEN 'DNQ result displayed as the reported value' END AS DisplayText,
  CASE WHEN q = 'ND' THEN 1 ELSE 0 END AS ND
FROM r
"""

COORDINATE_REPAIR_SQL = """
WITH p AS (
  SELECT 'chemistry' AS dataset, ResultRowID AS row_id,
         TRY_CAST(trim(TargetLatitude) AS DOUBLE) AS lat,
         TRY_CAST(trim(TargetLongitude) AS DOUBLE) AS lon
  FROM wq_results
  UNION ALL
  SELECT 'habitat', PhabResultID, TRY_CAST(trim(TargetLatitude) AS DOUBLE),
         TRY_CAST(trim(TargetLongitude) AS DOUBLE)
  FROM phab_scores),
q AS (
  SELECT dataset, row_id, CASE WHEN NOT isnan(lat) THEN lat END AS latitude,
         CASE WHEN NOT isnan(lon) THEN lon END AS lon2
  FROM p)
SELECT dataset, row_id, latitude,
       CASE WHEN lon2 > 0 AND lon2 < 10000 THEN -lon2 ELSE lon2 END AS longitude
FROM q
"""

TEXT_SCRUB_SQL = """
SELECT ResultRowID,
  translate(StationName, chr(9) || chr(13) || chr(10) || chr(12) || chr(11) || '|"', '       ')
    AS StationName,
  translate(SampleComments, chr(9) || chr(13) || chr(10) || chr(12) || chr(11) || '|"', '       ')
    AS SampleComments,
  translate(QACode, chr(9) || chr(13) || chr(10) || chr(12) || chr(11) || '|"', '       ')
    AS QACode
FROM wq_results
"""

LATEST_RESULT_VERSION_SQL = """
SELECT ResultRowID, LastUpdateDate, Result, QACode, StationCode, Analyte
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ResultRowID
    ORDER BY LastUpdateDate DESC NULLS LAST, Result DESC NULLS LAST,
             StationCode DESC NULLS LAST, TargetLatitude DESC NULLS LAST,
             TargetLongitude DESC NULLS LAST, SampleDate DESC NULLS LAST,
             SampleTypeCode DESC NULLS LAST, CollectionReplicate DESC NULLS LAST,
             ResultsReplicate DESC NULLS LAST, MatrixName DESC NULLS LAST,
             Analyte DESC NULLS LAST, Unit DESC NULLS LAST, ResultQualCode DESC NULLS LAST,
             MDL DESC NULLS LAST, QACode DESC NULLS LAST, BatchVerification DESC NULLS LAST,
             Program DESC NULLS LAST, ParentProject DESC NULLS LAST, ProjectCode DESC NULLS LAST,
             StationName DESC NULLS LAST, CollectionDepth DESC NULLS LAST, RL DESC NULLS LAST,
             SampleComments DESC NULLS LAST,
             CalibrationDate DESC NULLS LAST, PrepPreservationDate DESC NULLS LAST,
             DigestExtractDate DESC NULLS LAST, AnalysisDate DESC NULLS LAST) AS rn
  FROM wq_results)
WHERE rn = 1
"""

SCREENING_AUDIT_SQL = """
WITH p AS (
  SELECT *, TRY_CAST(trim(TargetLatitude) AS DOUBLE) AS lat0,
         TRY_CAST(trim(TargetLongitude) AS DOUBLE) AS lon0,
         COALESCE(Result IS NULL OR isnan(Result), false) AS no_result
  FROM wq_results),
c AS (
  SELECT CASE
    WHEN COALESCE(StationCode IN ('FIELDQA', 'FIELDQA_AMBIENT'), false) THEN 'qa_station'
    WHEN COALESCE(QACode = 'BRK', false) THEN 'brk_code'
    WHEN COALESCE(Result = -88, false) THEN 'sentinel_result'
    WHEN NOT COALESCE(regexp_matches(MatrixName, '(?i)samplewater|sediment'), false)
      THEN 'matrix_not_water_or_sediment'
    WHEN COALESCE(contains(MatrixName, 'blank'), false) THEN 'blank_matrix'
    WHEN no_result AND (MDL IS NULL OR isnan(MDL) OR COALESCE(MDL < 0, false)) THEN 'unusable_result'
    WHEN no_result AND COALESCE(ResultQualCode IN ('=', 'NR'), false) THEN 'empty_qualified'
    WHEN SampleDate IS NULL OR lat0 IS NULL OR isnan(lat0) OR lon0 IS NULL OR isnan(lon0)
      THEN 'missing_date'
    WHEN NOT COALESCE(CollectionReplicate = 1 AND ResultsReplicate = 1, false)
      THEN 'not_first_replicate'
    ELSE 'kept' END AS rule
  FROM p),
rules AS (
  SELECT * FROM (VALUES ('qa_station'), ('brk_code'), ('sentinel_result'),
    ('matrix_not_water_or_sediment'), ('blank_matrix'), ('unusable_result'),
    ('empty_qualified'), ('missing_date'), ('not_first_replicate'), ('kept')) AS t(rule))
SELECT rules.rule, CAST(COUNT(c.rule) AS BIGINT) AS n
FROM rules LEFT JOIN c ON rules.rule = c.rule
GROUP BY rules.rule
"""

ANALYTE_GROUPS_PER_ROW_SQL = """
WITH f AS (
  SELECT 'chemistry' AS dataset, ResultRowID AS row_id, replace(Analyte, '''', '') AS Analyte
  FROM wq_results
  UNION ALL SELECT 'habitat', PhabResultID, replace(Analyte, '''', '') FROM phab_scores
  UNION ALL SELECT 'toxicity', ToxID, replace(Analyte, '''', '') FROM tox_replicates)
SELECT f.dataset, f.row_id, f.Analyte, g.AnalyteGroup1, g.AnalyteGroup2, g.AnalyteGroup3
FROM f LEFT JOIN analyte_groups g ON f.Analyte = g.CedenAnalyteName
"""

# The extract's null tokens in DuckDB terms.
_EXTRACT_NULL_TOKENS_SQL = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
  '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'nan', 'null')"""

CHEMISTRY_EXTRACT_SQL = f"""
WITH kept AS (
  SELECT ResultRowID, Program, ParentProject, StationCode,
         regexp_replace(StationName, {EDGE_SPACE_SQL}, '', 'g') AS StationName,
         Analyte, Result, LastUpdateDate
  FROM wq_results
  WHERE Program = 'Statewide Ambient Monitoring Program' AND ParentProject IS NOT NULL
    AND (ParentProject = 'Stream Pollution Trend Sites'
         OR Analyte IN (SELECT CedenAnalyteName FROM analyte_groups)))
SELECT ResultRowID, Program,
       CASE WHEN ParentProject NOT IN {_EXTRACT_NULL_TOKENS_SQL} THEN ParentProject END AS ParentProject,
       CASE WHEN StationCode NOT IN {_EXTRACT_NULL_TOKENS_SQL} THEN StationCode END AS StationCode,
       CASE WHEN StationName NOT IN {_EXTRACT_NULL_TOKENS_SQL} THEN StationName END AS StationName,
       CASE WHEN Analyte NOT IN {_EXTRACT_NULL_TOKENS_SQL} THEN Analyte END AS Analyte,
       Result, LastUpdateDate
FROM kept
"""

# The published chemistry table stated over its two built inputs, registered as the views
# ``graded`` (graded chemistry rows) and ``catalog`` (the station catalog), plus the lookups.
PUBLISHED_CHEMISTRY_FROM_GRADED_SQL = """
WITH kept AS (
  SELECT * FROM graded
  WHERE NOT COALESCE(StationCode IN ('FIELDQA', 'FIELDQA_AMBIENT'), false)
    AND NOT COALESCE(QACode = 'BRK', false)
    AND NOT COALESCE(Result = -88, false)
    AND COALESCE(regexp_matches(lower(MatrixName), 'samplewater|sediment'), false)
    AND NOT COALESCE(contains(MatrixName, 'blank'), false)
    AND NOT ((Result IS NULL OR isnan(Result))
             AND (MDL IS NULL OR isnan(MDL) OR MDL < 0
                  OR COALESCE(ResultQualCode IN ('=', 'NR'), false)))
    AND SampleDate IS NOT NULL AND TargetLatitude IS NOT NULL AND TargetLongitude IS NOT NULL
    AND COALESCE(CollectionReplicate = 1 AND ResultsReplicate = 1, false)),
shown AS (
  SELECT *, COALESCE(ResultQualCode = 'ND', false) AS is_nd,
         COALESCE(ResultQualCode = 'DNQ', false) AS is_dnq,
         COALESCE(Result IS NULL OR isnan(Result) OR (Result < 0 AND MDL > 0), false) AS none,
         replace(Analyte, '''', '') AS analyte_name
  FROM kept)
SELECT s.ResultRowID, s.StationCode, s.analyte_name AS Analyte,
       strftime(s.SampleDate, '%Y-%m-%dT%H:%M:%S') AS SampleDate,
       CASE WHEN s.is_nd AND s.none THEN 0.5 * s.MDL
            WHEN s.is_dnq AND s.none THEN s.MDL
            ELSE s.Result END AS ResultDisplay,
       CASE WHEN s.is_nd AND s.none THEN 'ND result displayed as 1/2 the MDL'
            WHEN s.is_nd THEN 'ND result displayed as the reported value'
            WHEN s.is_dnq AND s.none THEN 'DNQ result displayed as the MDL'
            WHEN s.is_dnq THEN 'DNQ result displayed as the reported value' END AS DisplayText,
       s.is_nd AS Censored,
       CASE WHEN contains(s.MatrixName, 'samplewater') THEN 'samplewater'
            WHEN contains(s.MatrixName, 'sediment') THEN 'sediment'
            ELSE s.MatrixName END AS MatrixDisplay,
       g.AnalyteGroup1, g.AnalyteGroup2, g.AnalyteGroup3,
       COALESCE(CAST(c.Region AS VARCHAR),
                CASE WHEN regexp_matches(substr(s.StationCode, 1, 1), '^[0-9]$')
                     THEN substr(s.StationCode, 1, 1) END) AS Region,
       COALESCE(s.ParentProject IN ('Stream Condition Survey', 'Perennial Stream Census',
                                    'Reference Reach Study'), false) AS Bioassessment,
       COALESCE(s.ParentProject IN ('Sportfish Lakes Survey', 'Sportfish Rivers Survey',
                                    'Tissue Trend Network'), false) AS Bioaccumulation,
       COALESCE(s.ParentProject IN ('Harmful Algal Bloom Response'), false) AS Fhab,
       COALESCE(s.ParentProject IN ('Stream Pollution Trend Sites'), false) AS Spot,
       r.StationCategory, s.DataQuality
FROM shown s
LEFT JOIN analyte_groups g ON s.analyte_name = g.CedenAnalyteName
LEFT JOIN catalog c ON s.StationCode = c.StationCode
LEFT JOIN reference_sites r ON lower(s.StationCode) = lower(r.cedenid)
"""
