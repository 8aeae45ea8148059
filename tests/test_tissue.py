"""Tissue averaging: estimator choice on worked cases, composite averaging, rounding, laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.functions.text import location_code
from sluice.operators.tissue import (BASE_KEYS, average_composite_sets, average_composites_annual,
                                     choose_estimator, individual_group_stats, length_adjusted_rows,
                                     round_half_even)

LENGTHS = [250, 280, 300, 320, 350, 380, 420]


def _fish(spark, results, lengths, species="Largemouth Bass"):
    base = {k: None for k in BASE_KEYS}
    base.update(StationCode="101ABC001", CommonName=species, DWC_AnalyteWFraction="Mercury, Total",
                SampleYear=2020, TissuePrep="None")
    rows = []
    for i, (y, x) in enumerate(zip(results, lengths)):
        rows.append({**base, "LocationCodeBOG": "NA", "TissueResultRowID": f"T{i}",
                     "ResultDisplay": y, "TLAvgLength_mm": float(x), "ND": 0,
                     "SampleDate": dt.datetime(2020, 6, 1)})
    schema = ", ".join(f"{k} string" for k in BASE_KEYS if k not in
                       ("SampleYear", "TargetLatitude", "TargetLongitude"))
    schema += (", SampleYear int, TargetLatitude double, TargetLongitude double, "
               "LocationCodeBOG string, TissueResultRowID string, ResultDisplay double, "
               "TLAvgLength_mm double, ND int, SampleDate timestamp_ntz")
    names = [f.split()[0] for f in schema.split(", ")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


CASES = [
    ([.20, .26, .27, .35, .38, .47, .52], LENGTHS, "Largemouth Bass",
     "Average of 350 mm Length-Adjusted", 0.391860, 7, 350.0, 1.579118e-5),
    ([.40, .20, .50, .30, .20, .50, .32], LENGTHS, "Largemouth Bass",
     "Average of Individuals >=305 mm", 0.33, 4, 328.5714, 0.952300),
    ([.20, .26, .27, .35, .38, .47], LENGTHS[:6], "Largemouth Bass",
     "Average of Individuals >=305 mm", 0.40, 3, 313.3333, 2.995287e-4),
    ([.10] * 7, LENGTHS, "Largemouth Bass", "Average of Individuals >=305 mm", 0.10, 4, 328.5714,
     None),
    ([.20, .26, .27, .35, .38, .47, .52], LENGTHS, "Common Carp", "Average of Individuals", 0.35,
     7, 328.5714, 1.579118e-5),
]


@pytest.mark.parametrize("ys,xs,species,label,result,n,length,p", CASES)
def test_estimator_choice(spark, ys, xs, species, label, result, n, length, p):
    stats = choose_estimator(individual_group_stats(_fish(spark, ys, xs, species))).first()
    assert stats["chosen"] == label
    assert stats["Result"] == pytest.approx(result, abs=1e-5)
    assert stats["N_in_Avg"] == n
    assert stats["TLAvgLength_mm"] == pytest.approx(length, abs=1e-3)
    if p is None:
        assert stats["p_value"] is None
    else:
        assert stats["p_value"] == pytest.approx(p, rel=1e-5)


def test_adjusted_standard_error(spark):
    stats = individual_group_stats(_fish(spark, [.20, .26, .27, .35, .38, .47, .52], LENGTHS)).first()
    assert stats["adj_se"] == pytest.approx(0.00597151, rel=1e-5)


def test_residuals_sum_to_zero_and_adjusted_mean_is_prediction(spark):
    fish = _fish(spark, [.20, .26, .27, .35, .38, .47, .52], LENGTHS)
    stats = individual_group_stats(fish)
    rows = length_adjusted_rows(fish, stats)
    agg = rows.agg(F.sum("residual"), F.avg("adjusted")).first()
    assert abs(agg[0]) < 1e-12
    assert agg[1] == pytest.approx(stats.first()["pred_350"], rel=1e-12)


def test_composite_two_step_average(spark):
    base = {k: "x" for k in BASE_KEYS}
    base.update(SampleYear=2020, TargetLatitude=38.0, TargetLongitude=-121.0)
    recs = [("A", 1.0, 0.1), ("A", 3.0, 0.1), ("B", 8.0, 0.1), ("C", 5.0, None)]
    rows = [{**base, "NumberFishperComp": 5, "MDL": mdl, "TLAvgLength_mm": 300.0,
             "TissueResultRowID": rid, "LocationCodeBOG": "NA", "ResultDisplay": y, "ND": 0,
             "SampleDate": dt.datetime(2020, 1, 1)} for rid, y, mdl in recs]
    cols = BASE_KEYS + ["NumberFishperComp", "MDL", "TLAvgLength_mm", "TissueResultRowID",
                        "LocationCodeBOG", "ResultDisplay", "ND", "SampleDate"]
    types = {"SampleYear": "int", "TargetLatitude": "double", "TargetLongitude": "double",
             "NumberFishperComp": "int", "MDL": "double", "TLAvgLength_mm": "double",
             "ResultDisplay": "double", "ND": "int", "SampleDate": "timestamp_ntz"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in cols)
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    annual = average_composites_annual(average_composite_sets(df)).first()
    assert annual["Result"] == 5.0 and annual["N_in_Avg"] == 3


def test_location_code_and_rounding(spark):
    df = spark.createDataFrame([("xL2BOGy",), ("xl2bog",), ("L4BOG",), (None,)], "c string")
    assert [r[0] for r in df.select(location_code(F.col("c"))).collect()] == ["L2", "l2", "NA", "NA"]
    nums = spark.createDataFrame([(1.015,), (0.545,), (0.125,)], "v double")
    assert [r[0] for r in nums.select(round_half_even(F.col("v"))).collect()] == [1.01, 0.55, 0.12]
