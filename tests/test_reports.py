"""Monitoring reports against plain pandas computations over the same graded or published rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from sluice import config
from sluice.plans import reports
from sluice.plans.chemistry import chemistry_export_from, graded_chemistry, latest_result_rows
from sluice.plans.common import Tables

from .frames import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


def _keyed(frame: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """Group keys with NULL kept as a value (pandas drops NaN keys unless told otherwise)."""
    return frame.groupby(keys, dropna=False, sort=False)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reject_rate_by_program(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    graded = graded_chemistry(Tables(spark, data_dir)).select(
        "Program", "SampleDate", "DataQuality").toPandas()
    graded["year"] = pd.to_datetime(graded["SampleDate"]).dt.year.astype("Int64")
    dq = graded["DataQuality"]
    graded["rej"] = (dq == "Reject record").astype(int)
    graded["meta"] = (dq == "MetaData").astype(int)
    expected = _keyed(graded, ["Program", "year"]).agg(
        n=("rej", "size"), n_reject=("rej", "sum"), n_metadata=("meta", "sum")).reset_index()
    expected["reject_share"] = expected["n_reject"] / expected["n"]
    actual = reports.reject_rate_by_program(spark, data_dir).toPandas()
    assert_same_rows(actual, expected[list(actual.columns)])


@pytest.mark.parametrize("folder", FOLDERS)
def test_quality_reason_counts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    graded = graded_chemistry(Tables(spark, data_dir)).select(
        "DataQuality", "DataQualityIndicator").toPandas()
    n: dict[tuple, int] = {}
    rows: dict[tuple, int] = {}
    for grade, text in graded.itertuples(index=False, name=None):
        if text is None:
            continue
        pieces = text.split("; ")
        for p in pieces:
            n[(grade, p)] = n.get((grade, p), 0) + 1
        for p in set(pieces):
            rows[(grade, p)] = rows.get((grade, p), 0) + 1
    expected = pd.DataFrame([(g, p, n[(g, p)], rows[(g, p)]) for g, p in n],
                            columns=["DataQuality", "reason", "n", "rows"])
    actual = reports.quality_reason_counts(spark, data_dir).toPandas()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_unknown_qa_codes(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    book = config.qa_code_book()
    counts: dict[tuple, int] = {}
    for dataset, table in [("chemistry", "wq_results"), ("habitat", "phab_scores"),
                           ("tissue", "tissue_results")]:
        codes = pd.read_parquet(f"{data_dir}/{table}.parquet", columns=["QACode"])["QACode"]
        for text in codes:
            if text is None:
                continue
            for piece in text.split(","):
                if piece not in book:
                    counts[(dataset, piece)] = counts.get((dataset, piece), 0) + 1
    expected = pd.DataFrame([(d, c, k) for (d, c), k in counts.items()],
                            columns=["dataset", "code", "n"])
    actual = reports.unknown_qa_codes(spark, data_dir).toPandas()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_station_analyte_annual_stats(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    t = Tables(spark, data_dir)
    current = chemistry_export_from(t, raw=latest_result_rows(t.wq_results))
    pub = current.select("StationCode", "Analyte", "Unit", "SampleDate", "Censored",
                         "ResultDisplay", "DataQuality").toPandas()
    pub["year"] = pd.to_datetime(pub["SampleDate"], format="%Y-%m-%dT%H:%M:%S").dt.year.astype("Int64")
    pub["nd"] = pub["Censored"].fillna(False).astype(int)
    pub["rej"] = (pub["DataQuality"] == "Reject record").astype(int)
    expected = _keyed(pub, ["StationCode", "Analyte", "Unit", "year"]).agg(
        n=("nd", "size"), n_nd=("nd", "sum"), mean_value=("ResultDisplay", "mean"),
        min_value=("ResultDisplay", "min"), max_value=("ResultDisplay", "max"),
        n_reject=("rej", "sum")).reset_index()
    actual = reports.station_analyte_annual_stats(spark, data_dir).toPandas()
    assert_same_rows(actual, expected[list(actual.columns)], rel=1e-7)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_stations_is_close_to_exact(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    wq = pd.read_parquet(f"{data_dir}/wq_results.parquet",
                         columns=["Analyte", "SampleDate", "StationCode"])
    wq = wq[wq["Analyte"].notna() & wq["SampleDate"].notna()]
    wq["year"] = pd.to_datetime(wq["SampleDate"]).dt.year
    exact = wq.groupby(["Analyte", "year"]).agg(stations=("StationCode", "nunique"),
                                                n_rows=("StationCode", "size"))
    actual = reports.approx_distinct_stations(spark, data_dir).toPandas().set_index(
        ["Analyte", "year"])
    assert len(actual) == len(exact)
    joined = exact.join(actual, rsuffix="_approx")
    assert (joined["n_rows"] == joined["n_rows_approx"]).all()
    err = (joined["stations"] - joined["stations_approx"]).abs()
    assert (err <= 0.05 * joined["stations"]).all()


@pytest.mark.parametrize("folder", FOLDERS)
def test_result_percentiles_are_ranks_of_the_data(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    wq = pd.read_parquet(f"{data_dir}/wq_results.parquet", columns=["Analyte", "Unit", "Result"])
    r = wq["Result"]
    wq = wq[r.notna() & (r != config.RESULT_SENTINEL)]
    groups = {k: np.sort(g["Result"].to_numpy()) for k, g in _keyed(wq, ["Analyte", "Unit"])}
    actual = reports.result_percentiles_approx(spark, data_dir).toPandas()
    assert len(actual) == len(groups)
    names = ["p05", "p25", "p50", "p75", "p95"]
    for row in actual.itertuples(index=False):
        key = tuple(None if (isinstance(v, float) and math.isnan(v)) else v
                    for v in (row.Analyte, row.Unit))
        values = next(v for k, v in groups.items()
                      if tuple(None if pd.isna(x) else x for x in k) == key)
        assert row.n == len(values)
        for p, name in zip(reports.PERCENTILES, names):
            got = getattr(row, name)
            assert got in values
            # The rank of the value returned is within 0.01 * n of ceil(p * n).
            target = max(1, math.ceil(p * len(values)))
            slack = 0.01 * len(values)
            first = np.searchsorted(values, got, "left") + 1
            last = np.searchsorted(values, got, "right")
            assert first <= target + slack and last >= target - slack
