"""Declared schemas of the raw extracts and lookup tables.

Jobs read with these schemas instead of inferring them, and
:func:`schema_problems` reports tables that do not carry what the jobs need.
Extra columns are always allowed and pass through the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, L, TS = (T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(),
                  T.TimestampNTZType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WQ_RESULTS = _schema(
    ("ResultRowID", L), ("Program", S), ("ParentProject", S), ("ProjectCode", S),
    ("StationCode", S), ("StationName", S), ("TargetLatitude", S), ("TargetLongitude", S),
    ("SampleDate", TS), ("CollectionDepth", D), ("SampleTypeCode", S),
    ("CollectionReplicate", I), ("ResultsReplicate", I), ("MatrixName", S),
    ("Analyte", S), ("Unit", S), ("Result", D), ("ResultQualCode", S), ("MDL", D), ("RL", D),
    ("QACode", S), ("BatchVerification", S), ("SampleComments", S),
    ("CalibrationDate", TS), ("PrepPreservationDate", TS), ("DigestExtractDate", TS),
    ("AnalysisDate", TS), ("LastUpdateDate", TS),
)

PHAB_SCORES = _schema(
    ("PhabResultID", L), ("Program", S), ("ParentProject", S), ("StationCode", S),
    ("StationName", S), ("TargetLatitude", S), ("TargetLongitude", S), ("SampleDate", TS),
    ("SampleTypeCode", S), ("MatrixName", S), ("CollectionReplicate", I), ("Analyte", S),
    ("Unit", S), ("Result", D), ("ResultQualCode", S), ("QACode", S),
    ("BatchVerification", S), ("LastUpdateDate", TS),
)

TOX_REPLICATES = _schema(
    ("ToxID", L), ("Program", S), ("ParentProject", S), ("StationCode", S), ("StationName", S),
    ("TargetLatitude", D), ("TargetLongitude", D), ("SampleDate", TS), ("SampleTypeCode", S),
    ("MatrixName", S), ("OrganismName", S), ("Analyte", S), ("Unit", S),
    ("CollectionReplicate", I), ("LabReplicate", I), ("OrganismPerRep", I),
    ("Result", D), ("Mean", D), ("ResultQualCode", S), ("Treatment", S), ("UnitTreatment", S),
    ("TreatmentConcentration", D), ("ToxBatchStartDate", TS), ("ToxResultQACode", S),
    ("ToxResultComments", S),
)

TISSUE_RESULTS = _schema(
    ("TissueResultRowID", S), ("ProgramName", S), ("ParentProjectName", S), ("ProjectCode", S),
    ("ProjectName", S), ("StationCode", S), ("StationName", S), ("TargetLatitude", D),
    ("TargetLongitude", D), ("SampleDate", TS), ("CommonName", S), ("FinalID", S),
    ("TissueName", S), ("TissuePrep", S), ("CompositeCompositeID", S),
    ("CompositeReplicate", I), ("NumberFishperComp", I), ("TLAvgLength_mm", D),
    ("Analyte", S), ("DWC_AnalyteWFraction", S), ("Unit", S), ("Result", D),
    ("ResQualCode", S), ("MDL", D), ("QACode", S), ("BatchVerification", S),
    ("SampleTypeCode", S), ("Matrix", S), ("CollectionReplicate", I), ("ResultReplicate", I),
    ("EarliestDateSampled", TS), ("LatestDateSampled", TS), ("CompositeSampleDate", TS),
    ("HomogonizedDate", TS), ("AnalysisDate", TS),
)

STATION_DATUMS = _schema(("StationCode", S), ("Datum", S))
REFERENCE_SITES = _schema(("cedenid", S), ("StationCategory", S))
ANALYTE_GROUPS = _schema(
    ("CedenAnalyteName", S), ("AnalyteGroup1", S), ("AnalyteGroup2", S), ("AnalyteGroup3", S))
REGION_BOUNDS = _schema(("boundary_id", L), ("rb", I), ("rb_name", S), ("geometry", S))
REGION_FIXES = _schema(("StationCode", S), ("Region", I), ("seq", I))

TABLES: dict[str, T.StructType] = {
    "wq_results": WQ_RESULTS,
    "phab_scores": PHAB_SCORES,
    "tox_replicates": TOX_REPLICATES,
    "tissue_results": TISSUE_RESULTS,
    "station_datums": STATION_DATUMS,
    "analyte_groups": ANALYTE_GROUPS,
    "reference_sites": REFERENCE_SITES,
    "region_bounds": REGION_BOUNDS,
    "region_fixes": REGION_FIXES,
}


def schema_problems_df(spark: SparkSession, actual: dict[str, T.StructType],
                       required: dict[str, T.StructType] | None = None) -> DataFrame:
    """One row per (table, required column) that is missing or has another type.

    ``actual`` maps table names to the schemas found on storage (schemas come
    from file footers, so no data is read). Extra columns are never reported.
    """
    required = TABLES if required is None else required
    rows = []
    for table, want in required.items():
        have = {f.name: f.dataType for f in actual.get(table, T.StructType([])).fields}
        for field in want.fields:
            if field.name not in have:
                rows.append((table, field.name, "missing"))
            elif have[field.name] != field.dataType:
                rows.append((table, field.name, "type"))
    out = T.StructType([T.StructField("table_name", S), T.StructField("column_name", S),
                        T.StructField("problem", S)])
    return spark.createDataFrame(rows, out)


def require_columns(df: DataFrame, required: T.StructType, what: str = "input") -> None:
    """Raise ValueError, before any job runs, when ``df`` lacks a required column or type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    bad = [f"{f.name} ({'missing' if f.name not in have else 'type ' + have[f.name].simpleString()})"
           for f in required.fields if have.get(f.name) != f.dataType]
    if bad:
        raise ValueError(f"{what} does not carry the required columns: {', '.join(bad)}")
