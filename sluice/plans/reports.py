"""Monitoring reports over the extracts and graded tables: quality mix, duplicates, ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config, schemas
from ..operators.dedupe import duplicate_ids
from ..operators.quality import unknown_qa_codes as unknown_codes
from ..sources.tables import stored_schema
from .chemistry import chemistry_export_from, graded_chemistry, latest_result_rows
from .common import Tables
from .habitat import graded_habitat
from .tissue import graded_tissue


def input_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns that a stored table lacks or holds with another type (no rows: valid)."""
    actual = {name: stored_schema(spark, data_dir, name) for name in schemas.TABLES}
    return schemas.schema_problems_df(spark, actual)


def require_valid_inputs(spark: SparkSession, data_dir: str) -> None:
    """Stop before any job runs when a stored table does not carry what the jobs need."""
    problems = input_schema_check(spark, data_dir).collect()
    if problems:
        listed = ", ".join(f"{r.table_name}.{r.column_name} ({r.problem})" for r in problems)
        raise ValueError(f"input tables are not valid: {listed}")


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded records per dataset, program and grade, with each one's share of its dataset."""
    t = Tables(spark, data_dir)
    parts = [
        graded_chemistry(t).select(F.lit("chemistry").alias("dataset"),
                                   F.col("Program").alias("program"), "DataQuality"),
        graded_habitat(t).select(F.lit("habitat").alias("dataset"),
                                 F.col("Program").alias("program"), "DataQuality"),
        graded_tissue(t).select(F.lit("tissue").alias("dataset"),
                                F.col("ProgramName").alias("program"), "DataQuality"),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counts = rows.groupBy("dataset", "program", "DataQuality").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("dataset").agg(F.sum("n").alias("__total"))
    return (counts.join(F.broadcast(totals), "dataset")
            .select("dataset", "program", "DataQuality", "n",
                    (F.col("n") / F.col("__total")).alias("share")))


def quality_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each 'column:code' reason decides a chemistry grade, and in how many records."""
    graded = graded_chemistry(Tables(spark, data_dir)).filter(
        F.col("DataQualityIndicator").isNotNull())
    pieces = F.split("DataQualityIndicator", "; ")
    per_row = graded.select("DataQuality", pieces.alias("__all"),
                            F.explode(F.array_distinct(pieces)).alias("reason"))
    times = F.size(F.filter("__all", lambda p: p == F.col("reason")))
    return (per_row.groupBy("DataQuality", "reason")
            .agg(F.sum(times).cast("long").alias("n"), F.count(F.lit(1)).alias("rows")))


def reject_rate_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per program and year: graded chemistry records, rejects, QC records and the reject share."""
    graded = graded_chemistry(Tables(spark, data_dir))
    dq = F.col("DataQuality")
    return (graded.groupBy("Program", F.year("SampleDate").alias("year"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(dq == config.GRADE_LABELS[6]).alias("n_reject"),
                 F.count_if(dq == config.GRADE_LABELS[0]).alias("n_metadata"))
            .withColumn("reject_share", F.col("n_reject") / F.col("n")))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids returned more than once by the source, with copies and distinct versions."""
    t = Tables(spark, data_dir)
    wq = duplicate_ids(t.wq_results, "ResultRowID").select(
        F.lit("chemistry").alias("dataset"), F.col("ResultRowID").cast("string").alias("row_id"),
        "copies", "distinct_versions")
    tissue = duplicate_ids(t.tissue_results, "TissueResultRowID").select(
        F.lit("tissue").alias("dataset"), F.col("TissueResultRowID").alias("row_id"),
        "copies", "distinct_versions")
    return wq.unionByName(tissue)


def unknown_qa_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """QA code pieces missing from the rule book, counted per dataset."""
    t = Tables(spark, data_dir)
    parts = [unknown_codes(t.wq_results.select("QACode")).withColumn("dataset", F.lit("chemistry")),
             unknown_codes(t.phab_scores.select("QACode")).withColumn("dataset", F.lit("habitat")),
             unknown_codes(t.tissue_results.select("QACode")).withColumn("dataset", F.lit("tissue"))]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("dataset", "code", "n")


def approx_distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct stations per analyte and year (HyperLogLog++, about 1% error).

    Each station code is first hashed to a 64-bit number: the sketch fed the
    short, similar code strings directly fills its registers unevenly (errors
    of over 10% were measured on twenty-odd stations), while the hashed codes
    spread evenly. Distinct codes keep distinct hashes (a 64-bit collision is
    negligible); NULL codes stay NULL and are not counted.
    """
    wq = Tables(spark, data_dir).wq_results
    code = F.col("StationCode")
    hashed = F.when(code.isNotNull(), F.xxhash64(code))
    return (wq.filter(F.col("Analyte").isNotNull() & F.col("SampleDate").isNotNull())
            .groupBy("Analyte", F.year("SampleDate").alias("year"))
            .agg(F.approx_count_distinct(hashed, rsd=0.01).alias("stations"),
                 F.count(F.lit(1)).alias("n_rows")))


PERCENTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def result_percentiles_approx(spark: SparkSession, data_dir: str,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of chemistry results per analyte and unit (rank error 1/accuracy)."""
    wq = Tables(spark, data_dir).wq_results
    r = F.col("Result")
    usable = wq.filter(r.isNotNull() & ~F.isnan(r) & (r != config.RESULT_SENTINEL))
    q = F.percentile_approx(r, PERCENTILES, accuracy)
    agg = usable.groupBy("Analyte", "Unit").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    names = ["p05", "p25", "p50", "p75", "p95"]
    return agg.select("Analyte", "Unit", "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def station_analyte_annual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published chemistry (latest version of each result) per station, analyte, unit and year."""
    t = Tables(spark, data_dir)
    current = chemistry_export_from(t, raw=latest_result_rows(t.wq_results))
    disp = F.col("ResultDisplay")
    year = F.year(F.to_timestamp("SampleDate", "yyyy-MM-dd'T'HH:mm:ss"))
    return (current.groupBy("StationCode", "Analyte", "Unit", year.alias("year"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("Censored")).alias("n_nd"),
                 F.avg(disp).alias("mean_value"), F.min(disp).alias("min_value"),
                 F.max(disp).alias("max_value"),
                 F.count_if(F.col("DataQuality") == config.GRADE_LABELS[6]).alias("n_reject")))


# Reference SQL (DuckDB dialect, tables as views under their names) for the queries above.

REPEATED_ROWS_SQL = """
SELECT 'chemistry' AS dataset, CAST(ResultRowID AS VARCHAR) AS row_id,
       CAST(COUNT(*) AS BIGINT) AS copies, CAST(COUNT(DISTINCT w) AS BIGINT) AS distinct_versions
FROM wq_results w GROUP BY ResultRowID HAVING COUNT(*) > 1
UNION ALL
SELECT 'tissue', TissueResultRowID, CAST(COUNT(*) AS BIGINT), CAST(COUNT(DISTINCT t) AS BIGINT)
FROM tissue_results t GROUP BY TissueResultRowID HAVING COUNT(*) > 1
"""
