"""Steward reports against direct computations in plain Python."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.operators.agreement import rank_correlation, robust_scores
from sluice.plans import review
from sluice.plans.analysis import habitat_stressor_match
from sluice.plans.chemistry import chemistry_export_from, latest_result_rows
from sluice.plans.common import Tables


def _same(a, b) -> bool:
    return a == b if a is None or b is None else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _scores(values: list[float]) -> list[float]:
    center = statistics.median(values)
    apart = [abs(v - center) for v in values]
    middle, mean = statistics.median(apart), statistics.fmean(apart)
    unit = middle / 0.6745 if middle else 1.2533 * mean
    return [(v - center) / unit if unit else 0.0 for v in values]


def test_robust_scores_of_odd_groups(spark):
    groups = {"even": [1.0, 2.0, 4.0, 90.0], "mostly equal": [3.0, 3.0, 3.0, 3.0, 8.0], "equal": [2.0] * 4,
              None: [5.0, 1.0, 7.0], "small": [1.0, 2.0]}
    rows = spark.createDataFrame([(k, v) for k, own in groups.items() for v in own], "k string, v double")
    got = defaultdict(list)
    for r in robust_scores(rows, ["k"], "v", 3).collect():
        assert r.n_results == len(groups[r.k]) and _same(r.center, statistics.median(groups[r.k]))
        got[r.k].append((r.v, r.score))
    assert got.keys() == groups.keys() - {"small"}
    for k, own in got.items():
        want = sorted(zip(groups[k], _scores(groups[k]), strict=True))
        assert all(_same(a, b) for x, y in zip(sorted(own), want, strict=True) for a, b in zip(x, y, strict=True)), k


def test_suspect_results_match_the_published_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    t = Tables(spark, data_dir)
    rows = {r.ResultRowID: r for r in chemistry_export_from(t, latest_result_rows(t.wq_results)).where(
        "DataQuality not in ('MetaData', 'Reject record') and not Censored and ResultDisplay > 0")
        .select("ResultRowID", "StationCode", "Analyte", "MatrixDisplay", "Unit", "ResultDisplay").collect()}
    groups = defaultdict(list)
    for r in rows.values():
        if math.isfinite(r.ResultDisplay):
            groups[r[1:5]].append(r)
    want = {}
    for own in groups.values():
        if len(own) >= 5:
            scores = _scores([math.log(r.ResultDisplay) for r in own])
            want |= {r.ResultRowID: (s, len(own)) for r, s in zip(own, scores, strict=True) if abs(s) > 2}
    got = {r.ResultRowID: (r.score, r.n_results) for r in review.suspect_results(spark, data_dir, 5, 2.0).collect()}
    assert want and got.keys() == want.keys()
    assert all(_same(got[k][0], want[k][0]) and got[k][1] == want[k][1] for k in want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replicates_match_a_direct_comparison(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    sets = defaultdict(lambda: defaultdict(list))
    for r in latest_result_rows(Tables(spark, data_dir).wq_results).collect():
        if r.Result is None or not 0 < r.Result < math.inf or r.ResultQualCode in ("ND", "DNQ") or r.SampleDate is None:
            continue
        same = (r.StationCode, r.SampleTypeCode, r.MatrixName, r.Analyte, r.Unit)
        if None in same:
            continue
        if r.ResultsReplicate in (1, 2) and r.CollectionReplicate is not None:
            sets["lab", *same, r.SampleDate, r.CollectionReplicate][r.ResultsReplicate].append(r.Result)
        if r.ResultsReplicate == 1 and r.CollectionReplicate in (1, 2):
            sets["field", *same, r.SampleDate.date(), None][r.CollectionReplicate].append(r.Result)
    want = defaultdict(list)
    for key, own in sets.items():
        if len(own) == 2:
            a, b = map(statistics.fmean, own.values())
            want[key[0], key[4], key[5], key[6].year].append(100 * abs(a - b) / ((a + b) / 2))
    got = {tuple(r[:4]): r[4:] for r in review.replicate_precision(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for key, d in want.items():
        expected = (len(d), statistics.fmean(d), statistics.median(d), max(d))
        assert all(_same(a, b) for a, b in zip(got[key], expected, strict=True)), key


def _ranks(values: list[float]) -> list[float]:
    return [sum(v < x for v in values) + (sum(v == x for v in values) + 1) / 2 for x in values]


def _rho(x: list[float], y: list[float]) -> float | None:
    return statistics.correlation(_ranks(x), _ranks(y)) if len(set(x)) > 1 and len(set(y)) > 1 else None


def test_rank_correlation_with_ties_and_single_pairs(spark):
    groups = {"ties": ([1.0, 1.0, 2.0, 5.0], [4.0, 3.0, 3.0, 1.0]), "one": ([1.0], [1.0]), "flat": ([1.0, 2.0], [3.0, 3.0]),
              None: ([1.0, 2.0, 3.0], [10.0, 20.0, 900.0])}
    rows = spark.createDataFrame([(k, a, b, "s") for k, (x, y) in groups.items() for a, b in zip(x, y, strict=True)],
                                 "k string, x double, y double, s string")
    got = {r.k: r for r in rank_correlation(rows, ["k"], "x", "y", "s").collect()}
    for k, (x, y) in groups.items():
        assert got[k].n_pairs == len(x) and got[k].n_counted == 1 and _same(got[k].rho, _rho(x, y)), k
        assert (got[k].p_value is None) == (got[k].rho is None)


def test_stressor_correlation_matches_its_pairs(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    index = {r.PhabResultID: r.Analyte for r in Tables(spark, data_dir).phab_scores.select("PhabResultID", "Analyte").collect()}
    groups = defaultdict(list)
    for r in habitat_stressor_match(spark, data_dir).where(F.col("value").isNotNull()).collect():
        groups[index[r.PhabResultID], r.Analyte, r.Unit].append((round(r.score, 9), round(r.value, 9), r.StationCode))
    got = {tuple(r[:3]): r for r in review.habitat_stressor_correlation(spark, data_dir).collect()}
    assert got and got.keys() == groups.keys()
    for key, own in groups.items():
        x, y, stations = zip(*own, strict=True)
        rho = _rho(x, y)
        assert (got[key].n_pairs, got[key].n_stations) == (len(own), len(set(stations))) and _same(got[key].rho, rho), key
        if rho is not None:
            p = math.erfc(abs(rho) * math.sqrt(len(own) - 1) / math.sqrt(2))
            assert _same(got[key].p_value, p), key
