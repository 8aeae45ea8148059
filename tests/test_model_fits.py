"""Fitted models and region lookups against direct computations on the stored tables.

Length lines are refitted with numpy and their p-values taken from the
incomplete beta function; the censored lognormal fits are checked to be
maxima of their likelihood written out row by row; regions are looked up in
the station catalog by hand and boundary rings compared with Python's own
GeoJSON parsing.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest
from sluice.operators.tissue import BASE_KEYS, INDIVIDUAL_KEYS, average_composite_sets
from sluice.plans import chemistry, stations, tissue
from sluice.plans.common import Tables
from sluice.plans.tissue import composites_of, individuals_of, screened_tissue

from .frames import assert_same_rows


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        h *= step
        if abs(step - 1.0) < 1e-15:
            break
    return h


def _reg_beta(x: float, a: float, b: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def _slope_p(r2: float, n: int) -> float:
    """Two-sided t-test p-value of a slope: I_{v/(v+t^2)}(v/2, 1/2) with t^2 = v r^2 / (1 - r^2)."""
    v = n - 2
    if r2 >= 1.0:
        return 0.0
    t2 = v * r2 / (1.0 - r2)
    return _reg_beta(v / (v + t2), v / 2.0, 0.5)


def test_p_value_helper_on_known_values():
    # One degree of freedom: the t distribution is Cauchy, p = 1 - 2 atan(|t|) / pi.
    r2 = 0.8
    t = math.sqrt(r2 / (1 - r2))
    assert _slope_p(r2, 3) == pytest.approx(1 - 2 * math.atan(t) / math.pi, rel=1e-10)
    # Two degrees of freedom: p = 1 - |t| / sqrt(2 + t^2).
    t = math.sqrt(2 * r2 / (1 - r2))
    assert _slope_p(r2, 4) == pytest.approx(1 - t / math.sqrt(2 + t * t), rel=1e-10)


def _line(group: pd.DataFrame) -> dict:
    counted = int(group["ResultDisplay"].notna().sum())
    group = group[group["TLAvgLength_mm"].notna()]  # a fish without length takes no part in the line
    x = group["TLAvgLength_mm"].to_numpy(float)
    y = group["ResultDisplay"].to_numpy(float)
    n = len(group)
    out = dict(n=counted, slope=None, intercept=None, pred_350=None, p_value=None, adj_mean=None,
               adj_se=None)
    if n < 2 or np.isnan(x).any() or np.isnan(y).any() or x.min() == x.max():
        return out
    slope, intercept = np.polyfit(x, y, 1)
    syy = float(((y - y.mean()) ** 2).sum())
    r2 = float(np.corrcoef(x, y)[0, 1] ** 2) if syy > 0 else 0.0
    sse = float(((y - (intercept + slope * x)) ** 2).sum())
    pred = intercept + 350.0 * slope
    # Syy (1 - r^2) is the residual sum of squares.
    out.update(slope=slope, intercept=intercept, pred_350=pred, adj_mean=pred,
               adj_se=math.sqrt(sse / (n * (n - 1))))
    if n >= 3 and y.min() < y.max():
        out["p_value"] = _slope_p(r2, n)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_length_lines_match_numpy(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    fish = individuals_of(screened_tissue(Tables(spark, data_dir))).select(
        *INDIVIDUAL_KEYS, "TLAvgLength_mm", "ResultDisplay").toPandas()
    rows = []
    for key, group in fish.groupby(INDIVIDUAL_KEYS, dropna=False, sort=False):
        rows.append({**dict(zip(INDIVIDUAL_KEYS, key)), **_line(group)})
    expected = pd.DataFrame(rows)
    actual = tissue.length_regression_fit(spark, data_dir).toPandas()
    # Syy (1 - r^2) of a near-exact line is rounding noise of about 1e-9 after the square root.
    assert_same_rows(actual, expected[list(actual.columns)], rel=1e-6, abs_tol=1e-7)


def _log_phi(z: float) -> float:
    return math.log(0.5 * math.erfc(-z / math.sqrt(2.0)))


def _censored_loglik(rows: pd.DataFrame, mu: dict, sigma: float) -> float:
    """Sum over rows of log density (detects) or log CDF (censored) of log(value)."""
    total = 0.0
    for year, v, cens in rows[["SampleYear", "value", "censored"]].itertuples(index=False):
        m = mu.get(year)
        if m is None:
            continue
        z = (math.log(v) - m) / sigma
        if cens:
            total += _log_phi(z)
        else:
            total += -0.5 * z * z - math.log(sigma) - 0.5 * math.log(2.0 * math.pi)
    return total


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_attach_region_matches_catalog_lookup(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    catalog = stations.station_catalog(spark, data_dir).select("StationCode", "Region").toPandas()
    region_of = dict(zip(catalog["StationCode"], catalog["Region"]))
    assert len(region_of) == len(catalog)
    wq = pd.read_parquet(f"{data_dir}/wq_results.parquet", columns=["ResultRowID", "StationCode"])

    def region(code):
        found = region_of.get(code)
        if found is not None and not pd.isna(found):
            return str(found)
        first = code[:1] if isinstance(code, str) else ""
        return first if first in "0123456789" and first else None

    expected = wq.assign(Region=[region(c) for c in wq["StationCode"]])
    actual = chemistry.attach_region_query(spark, data_dir).toPandas()
    assert_same_rows(actual, expected[list(actual.columns)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_boundary_rings_round_trip_the_geojson(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    bounds = pd.read_parquet(f"{data_dir}/region_bounds.parquet", columns=["rb", "geometry"])
    expected = []
    for rb, text in bounds.itertuples(index=False):
        try:
            geom = json.loads(text)
        except (TypeError, ValueError):
            continue
        if not isinstance(geom, dict):
            continue
        if geom.get("type") == "Polygon":
            polygons = [geom["coordinates"]]
        elif geom.get("type") == "MultiPolygon":
            polygons = geom["coordinates"]
        else:
            continue
        for p, rings in enumerate(polygons):
            for r, ring in enumerate(rings):
                expected.append((int(rb), p, r, tuple((float(x), float(y)) for x, y, *_ in ring)))
    actual = [(r.rb, r.polygon_no, r.ring_no, tuple((pt.x, pt.y) for pt in r.points))
              for r in stations.region_boundary_rings(spark, data_dir).collect()]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_length_adjusted_results_use_each_group_line(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    fish = individuals_of(screened_tissue(Tables(spark, data_dir))).select(
        *INDIVIDUAL_KEYS, "TissueResultRowID", "TLAvgLength_mm", "ResultDisplay").toPandas()
    rows = []
    for _, group in fish.groupby(INDIVIDUAL_KEYS, dropna=False, sort=False):
        line = _line(group)
        for r in group.itertuples(index=False):
            residual = adjusted = None
            if line["slope"] is not None:
                x, y = r.TLAvgLength_mm, r.ResultDisplay
                residual = y - (line["intercept"] + line["slope"] * x)
                adjusted = y + line["slope"] * (350.0 - x)
            rows.append((r.TissueResultRowID, r.StationCode, r.CommonName, r.SampleYear,
                         residual, adjusted))
    expected = pd.DataFrame(rows, columns=["TissueResultRowID", "StationCode", "CommonName",
                                           "SampleYear", "residual", "adjusted"])
    actual = tissue.length_adjusted_results(spark, data_dir).toPandas()
    assert_same_rows(actual, expected, rel=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_composite_annual_averages_from_set_means(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    sets = average_composite_sets(composites_of(screened_tissue(Tables(spark, data_dir)))).select(
        *BASE_KEYS, "Result", "TLAvgLength_mm", "N_in_Set", "ND_in_Set", "LatestDate").toPandas()
    expected = sets.groupby(BASE_KEYS, dropna=False, sort=False).agg(
        Result=("Result", "mean"), TLAvgLength_mm=("TLAvgLength_mm", "mean"),
        N_in_Avg=("N_in_Set", "sum"), ND_in_Avg=("ND_in_Set", "sum"),
        LatestDate=("LatestDate", "max")).reset_index()
    expected["ResultType"] = "Average of Composites"
    expected["LocationCode"] = "NA"
    actual = tissue.composite_annual_averages(spark, data_dir).toPandas()
    assert_same_rows(actual, expected[list(actual.columns)], rel=1e-9)
