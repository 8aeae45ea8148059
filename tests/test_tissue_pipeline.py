"""The tissue averaging pipeline against a plain pandas computation over the stored rows."""

from __future__ import annotations

import math
import re

import pandas as pd
import pytest

from sluice.operators.tissue import BASE_KEYS, INDIVIDUAL_KEYS
from sluice.plans import tissue

from .frames import assert_same_rows, duckdb_frame
from .test_quality import SCRUB, python_grade


def _screened(data_dir: str) -> pd.DataFrame:
    raw = duckdb_frame(data_dir, """
        SELECT t.*, COALESCE(d.Datum, 'NR') AS Datum
        FROM tissue_results t LEFT JOIN station_datums d ON t.StationCode = d.StationCode
        WHERE t.ProgramName = 'Statewide Ambient Monitoring Program'""")
    raw = raw.rename(columns={"ResQualCode": "ResultQualCode", "Matrix": "MatrixName",
                              "ResultReplicate": "ResultsReplicate"})
    out = []
    for rec in raw.to_dict("records"):
        rec = {k: (None if isinstance(v, float) and math.isnan(v) and k not in ("Result",) else v)
               for k, v in rec.items()}
        rec = {k: (v.translate(SCRUB) if isinstance(v, str) else v) for k, v in rec.items()}
        for k in ("SampleDate",):
            if rec[k] is not None and pd.isna(rec[k]):
                rec[k] = None
        lon = rec["TargetLongitude"]
        if lon is not None and 0 < lon < 10000:
            rec["TargetLongitude"] = -lon
        grade, _ = python_grade({**rec, "BatchVerification": rec["BatchVerification"]})
        result, mdl, q = rec["Result"], rec["MDL"], rec["ResultQualCode"]
        missing = result is None or math.isnan(result)
        if grade in ("MetaData", "Reject record"):
            continue
        if any(rec[c] != 1 for c in ("CollectionReplicate", "CompositeReplicate", "ResultsReplicate")):
            continue
        if (missing or result < 0) and (mdl is None or mdl < 0):
            continue
        if missing and q in ("=", "NR"):
            continue
        if rec["SampleDate"] is None or rec["Unit"] in ("ug/g dw", "NR dw"):
            continue
        fish = rec["NumberFishperComp"]
        if fish is None or fish < 1:
            continue
        none = missing or (result < 0 and mdl is not None and mdl > 0)
        if q == "ND":
            value, nd = (0.5 * mdl if mdl is not None else None) if none else result, 1
        elif q == "DNQ":
            value, nd = (mdl if none else result), 0
        else:
            value, nd = result, 0
        m = re.search("(?i)(L[1-3]BOG)", rec["CompositeCompositeID"] or "")
        rec.update(TissuePrep=rec["TissuePrep"] if rec["TissuePrep"] is not None else "None",
                   SampleYear=rec["SampleDate"].year, ResultDisplay=value, ND=nd,
                   LocationCodeBOG=m.group(1)[:2] if m else "NA",
                   CompositeIndividual="Individual" if fish == 1 else "Composite")
        out.append(rec)
    return pd.DataFrame(out)


def _group_rows(frame: pd.DataFrame, keys: list[str]):
    clean = frame[keys].astype(object).where(frame[keys].notna(), None)
    for key, idx in clean.groupby(keys, dropna=False, sort=False).groups.items():
        yield key, frame.loc[idx]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_individual_summary_matches_pandas(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    screened = _screened(data_dir)
    ind = screened[screened["CompositeIndividual"] == "Individual"]
    rows = []
    for key, g in _group_rows(ind, INDIVIDUAL_KEYS):
        y = g["ResultDisplay"].astype(float)
        x = g["TLAvgLength_mm"].astype(float)
        yv = y.dropna()
        big = y[x >= 305].dropna()
        def two_se(v):
            return 2 * v.std(ddof=1) / math.sqrt(len(v)) if len(v) >= 2 else None
        rows.append(list(key) + [len(yv), int(g["ND"].sum()), yv.mean() if len(yv) else None,
                                 two_se(yv), x.mean() if x.notna().any() else None,
                                 len(big), big.mean() if len(big) else None, two_se(big)])
    cols = INDIVIDUAL_KEYS + ["n", "nd", "mean_y", "two_se", "mean_length", "n_305", "mean_305",
                              "two_se_305"]
    expected = pd.DataFrame(rows, columns=cols)
    actual = tissue.individual_fish_summary(spark, data_dir).toPandas()[cols]
    assert_same_rows(actual, expected, rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_composite_sets_match_pandas(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    screened = _screened(data_dir)
    comp = screened[screened["CompositeIndividual"] == "Composite"]
    set_keys = BASE_KEYS + ["NumberFishperComp", "MDL", "TLAvgLength_mm", "TissueResultRowID",
                            "LocationCodeBOG"]
    comp = comp.dropna(subset=set_keys)
    rows = []
    for key, g in _group_rows(comp, set_keys):
        y = g["ResultDisplay"].astype(float).dropna()
        rows.append(list(key[:len(BASE_KEYS)]) + [key[-2], key[-1], y.mean() if len(y) else None,
                                                  int(g["ND"].sum()), len(y)])
    cols = BASE_KEYS + ["TissueResultRowID", "LocationCodeBOG", "Result", "ND_in_Set", "N_in_Set"]
    expected = pd.DataFrame(rows, columns=cols)
    actual = tissue.composite_set_averages(spark, data_dir).toPandas()[cols]
    assert_same_rows(actual, expected, rel=1e-9)
