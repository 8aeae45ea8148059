"""Quality grading: worked cases, and every stored row against a plain-Python grader."""

from __future__ import annotations

import datetime as dt
import math
import re

import pandas as pd
import pytest
from sluice import config
from sluice.operators.quality import attach_datum, clean_records, grade_records
from sluice.plans import chemistry, tissue

from .frames import assert_same_rows, duckdb_frame

# Text that means "no value"; it becomes NULL before any rule looks at it.
MISSING = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
           "<NA>", "N/A", "NA", "NULL", "NaN", "nan", "null"]
SCRUB = str.maketrans({c: " " for c in "\t\r\n\f\x0b|\""})


def _number(text, negate_lost_sign=False):
    if text is None:
        return None
    try:
        v = float(text)
    except (TypeError, ValueError):
        return None
    if math.isnan(v):
        return None
    if negate_lost_sign and 0 < v < 10000:
        v = -v
    return v


def python_grade(row: dict) -> tuple[str, str | None]:
    """The grading rules written out plainly, one record at a time."""
    qa_book = config.qa_code_book()
    hits = []
    if row["QACode"] is not None:
        for piece in row["QACode"].split(","):
            if piece in qa_book:
                hits.append(("QACode", piece, qa_book[piece]))
    sc = row["StationCode"]
    if sc is not None and "000NONPJ" in sc:
        hits.append(("StationCode", "000NONPJ", 0))
    elif sc in config.QA_STATIONS:
        hits.append(("StationCode", sc, 0))
    if row["Analyte"] is not None and re.search("[Ss]urrogate", row["Analyte"]):
        hits.append(("Analyte", row["Analyte"], 0))
    q, result = row["ResultQualCode"], row["Result"]
    if q == "ND":
        positive = result is not None and not math.isnan(result) and result > 0
        hits.append(("ResultQualCode", q, 6 if positive else 1))
    elif q in config.RESULT_QUALIFIER_BOOK:
        hits.append(("ResultQualCode", q, config.RESULT_QUALIFIER_BOOK[q]))
    bv = row.get("BatchVerification")
    if bv in config.BATCH_VERIFICATION_BOOK:
        hits.append(("BatchVerification", bv, config.BATCH_VERIFICATION_BOOK[bv]))
    if row["TargetLatitude"] == -88:
        hits.append(("TargetLatitude", "-88", 0))
    if row["SampleTypeCode"] in config.QC_SAMPLE_TYPES:
        hits.append(("SampleTypeCode", row["SampleTypeCode"], 0))
    if row["SampleDate"] is not None and row["SampleDate"].year == 1950:
        hits.append(("SampleDate", "", 0))
    if row["MatrixName"] in config.QC_MATRICES:
        hits.append(("MatrixName", row["MatrixName"], 0))
    if row["Datum"] == "NR":
        hits.append(("Datum", "NR", 3))
    if not hits:
        return "Unknown data quality", None
    scores = [h[2] for h in hits]
    if min(scores) == 0:
        return "MetaData", None
    top = max(scores)
    reason = "; ".join(f"{c}:{k}" for c, k, s in hits if s == top) if top > 1 else None
    return config.GRADE_LABELS[top], reason


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_grades_match_plain_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    raw = duckdb_frame(data_dir, """
        SELECT w.*, COALESCE(d.Datum, 'NR') AS Datum
        FROM wq_results w LEFT JOIN station_datums d ON w.StationCode = d.StationCode""")
    rows = []
    for rec in raw.to_dict("records"):
        rec = {k: (None if (isinstance(v, float) and math.isnan(v) and k != "Result") else v)
               for k, v in rec.items()}
        rec = {k: (None if isinstance(v, str) and v in MISSING else v) for k, v in rec.items()}
        rec = {k: (v.translate(SCRUB) if isinstance(v, str) else v) for k, v in rec.items()}
        rec["TargetLatitude"] = _number(rec["TargetLatitude"])
        rec["TargetLongitude"] = _number(rec["TargetLongitude"], negate_lost_sign=True)
        if rec["SampleDate"] is not None and not isinstance(rec["SampleDate"], dt.datetime):
            rec["SampleDate"] = rec["SampleDate"].to_pydatetime()
        grade, reason = python_grade(rec)
        rows.append((rec["ResultRowID"], rec["StationCode"], rec["TargetLatitude"],
                     rec["TargetLongitude"], rec["Datum"], grade, reason))
    expected = pd.DataFrame(rows, columns=["ResultRowID", "StationCode", "TargetLatitude",
                                           "TargetLongitude", "Datum", "DataQuality",
                                           "DataQualityIndicator"])
    actual = chemistry.chemistry_quality_grade(spark, data_dir).toPandas()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tissue_grades_match_plain_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    raw = duckdb_frame(data_dir, """
        SELECT t.* EXCLUDE (ResQualCode, Matrix, ResultReplicate),
               t.ResQualCode AS ResultQualCode, t.Matrix AS MatrixName,
               t.ResultReplicate AS ResultsReplicate, COALESCE(d.Datum, 'NR') AS Datum
        FROM tissue_results t LEFT JOIN station_datums d ON t.StationCode = d.StationCode
        WHERE t.ProgramName = 'Statewide Ambient Monitoring Program'""")
    rows = []
    for rec in raw.to_dict("records"):
        rec = {k: (None if (isinstance(v, float) and math.isnan(v) and k != "Result") else v)
               for k, v in rec.items()}
        rec = {k: (None if isinstance(v, str) and v in MISSING else v) for k, v in rec.items()}
        rec = {k: (v.translate(SCRUB) if isinstance(v, str) else v) for k, v in rec.items()}
        rec["TargetLatitude"] = _number(rec["TargetLatitude"])
        rec["TargetLongitude"] = _number(rec["TargetLongitude"], negate_lost_sign=True)
        if rec["SampleDate"] is not None and not isinstance(rec["SampleDate"], dt.datetime):
            rec["SampleDate"] = rec["SampleDate"].to_pydatetime()
        grade, reason = python_grade(rec)
        replicate = rec["ResultsReplicate"]
        rows.append((rec["TissueResultRowID"], rec["ResultQualCode"], rec["MatrixName"],
                     None if pd.isna(replicate) else int(replicate), rec["Datum"], grade, reason))
    expected = pd.DataFrame(rows, columns=["TissueResultRowID", "ResultQualCode", "MatrixName",
                                           "ResultsReplicate", "Datum", "DataQuality",
                                           "DataQualityIndicator"])
    actual = tissue.tissue_quality_grade(spark, data_dir).toPandas()
    assert_same_rows(actual, expected)

BASE = dict(QACode="None", StationCode="101ABC001", Analyte="Copper, Total", ResultQualCode="=",
            Result=1.0, BatchVerification="VAC", TargetLatitude="38.5", TargetLongitude="-121.5",
            SampleTypeCode="Grab", SampleDate=dt.datetime(2020, 5, 1), MatrixName="samplewater",
            Datum="NAD83")

CASES = [
    ({}, "Passed", None),
    ({"QACode": "J,H"}, "Some review needed", "QACode:J; QACode:H"),
    ({"QACode": "J, R"}, "Some review needed", "QACode:J"),
    ({"QACode": "J", "Datum": "NR"}, "Spatial accuracy unknown", "Datum:NR"),
    ({"QACode": "IP", "BatchVerification": "VAC,VQI"}, "Extensive review needed",
     "QACode:IP; BatchVerification:VAC,VQI"),
    ({"BatchVerification": "NR"}, "Unknown data quality", "BatchVerification:NR"),
    ({"ResultQualCode": "ND"}, "Reject record", "ResultQualCode:ND"),
    ({"ResultQualCode": "ND", "Result": None}, "Passed", None),
    ({"QACode": "R", "SampleTypeCode": "LabBlank"}, "MetaData", None),
    ({"TargetLatitude": "-88"}, "MetaData", None),
    ({"SampleDate": dt.datetime(1950, 1, 1)}, "MetaData", None),
    ({"TargetLatitude": "0.0"}, "Passed", None),
    ({"QACode": None, "ResultQualCode": None, "BatchVerification": None, "Analyte": None},
     "Unknown data quality", None),
    ({"StationCode": "510000NONPJ"}, "MetaData", None),
]


@pytest.mark.parametrize("change,grade,reason", CASES)
def test_worked_cases(spark, change, grade, reason):
    row = {**BASE, **change}
    schema = ("QACode string, StationCode string, Analyte string, ResultQualCode string, "
              "Result double, BatchVerification string, TargetLatitude string, "
              "TargetLongitude string, SampleTypeCode string, SampleDate timestamp_ntz, "
              "MatrixName string, Datum string")
    df = spark.createDataFrame([tuple(row[k] for k in BASE)], schema)
    out = grade_records(clean_records(df)).select("DataQuality", "DataQualityIndicator").first()
    assert (out[0], out[1]) == (grade, reason)


def test_missing_datum_defaults_to_nr(spark):
    facts = spark.createDataFrame([("A",), ("B",), (None,)], "StationCode string")
    datums = spark.createDataFrame([("A", "NAD83"), ("A", "WGS84"), ("B", None)],
                                   "StationCode string, Datum string")
    got = sorted((str(r[0]), r[1]) for r in attach_datum(facts, datums).collect())
    assert got == [("A", "NAD83"), ("A", "WGS84"), ("B", "NR"), ("None", "NR")]


def test_grading_plan_has_no_shuffle(spark, sf001):
    plan = chemistry.chemistry_quality_grade(spark, sf001)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "Exchange hashpartitioning" not in text and "SortMergeJoin" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text
