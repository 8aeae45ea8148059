"""Trends, stressor matches and change reports against direct computations over the published exports."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sluice.operators.matching import latest_before
from sluice.operators.trends import lower_medians, yearly_trend
from sluice.plans import analysis
from sluice.plans.chemistry import chemistry_export_from, latest_result_rows
from sluice.plans.common import Tables
from sluice.plans.published import _shortly_before

DENIED = ("MetaData", "Reject record")


@cache
def _published(spark, data_dir: str, before: str | None = None) -> list:
    """Whole export rows of the latest result versions, repeated by the lookups as published."""
    t = Tables(spark, data_dir)
    rows = t.wq_results if before is None else t.wq_results.where(
        F.col("LastUpdateDate") < F.lit(before).cast("timestamp_ntz"))
    return chemistry_export_from(t, latest_result_rows(rows)).select(
        "ResultRowID", "StationCode", "Analyte", "Unit", "SampleDate", "ResultDisplay", "DataQuality").collect()


def _usable(row) -> bool:
    return row.DataQuality not in DENIED and row.ResultDisplay is not None


def _trend(values: dict[int, float]) -> tuple:
    """Slope, s and p-value straight from their definitions."""
    years, n = sorted(values), len(values)
    pairs = [(values[b] - values[a], b - a) for a, b in combinations(years, 2)]
    s = sum((rise > 0) - (rise < 0) for rise, _ in pairs)
    counts = [list(values.values()).count(v) for v in set(values.values())]
    w = (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in counts)) / 18
    p = 2 * (1 - statistics.NormalDist().cdf(max(abs(s) - 1, 0) / math.sqrt(w))) if w else None
    slope = statistics.median(rise / gap for rise, gap in pairs) if pairs else None
    return n, years[0], years[-1], slope, s, p


def _close(a, b) -> bool:
    return a == b if a is None or b is None or isinstance(a, (str, int)) else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trends_match_their_definition(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    results = defaultdict(dict)
    for r in filter(_usable, _published(spark, data_dir)):
        results[r.StationCode, r.Analyte, r.Unit, int(r.SampleDate[:4])][r.ResultRowID] = r.ResultDisplay
    series = defaultdict(dict)
    for (*key, year), own in results.items():
        series[tuple(key)][year] = statistics.median_low(own.values())
    got = {tuple(r)[:3]: tuple(r)[3:] for r in analysis.chemistry_trends(spark, data_dir).collect()}
    assert got.keys() == series.keys()
    for key, values in series.items():
        assert all(map(_close, got[key], _trend(values))), (key, got[key], _trend(values))


@pytest.mark.parametrize("values", [
    {2001: 1.0}, {2001: 1.0, 2005: 3.0}, {2001: 2.0, 2002: 2.0, 2003: 2.0},  # no other s was possible
    {2001: 5.0, 2002: 3.0, 2004: 3.0, 2005: 1.0, 2009: 0.5}, {y: float((y * 7) % 5) for y in range(2000, 2012)}])
def test_trend_of_one_series(spark, values):
    rows = spark.createDataFrame([(None, y, v) for y, v in values.items()], "unit string, year int, value double")
    (got,) = yearly_trend(rows, ["unit"], "year", "value").collect()
    assert all(map(_close, tuple(got)[1:], _trend(values)))


def test_even_counts_take_the_lower_middle(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 4.0), ("a", 2.0), ("a", 9.0), (None, 3.0), ("b", 5.0), ("b", 5.0)],
                                 "k string, v double")
    assert {(r.k, r.v) for r in lower_medians(rows, ["k"], "v").collect()} == {("a", 2.0), (None, 3.0), ("b", 5.0)}


def test_window_edges_to_the_second(spark):
    events = spark.createDataFrame([("e", "p", 1000), ("early", "p", 50), ("elsewhere", "q", 1000)], "id string, place string, at long")
    readings = spark.createDataFrame(
        [("p", s, at, at / 2) for s, at in [("at its time", 1000), ("at its time", 999), ("after", 1001), ("first second", 900),
                                            ("too old", 899), (None, 950), (None, 930)]],
        "place string, series string, at long, value double")
    got = latest_before(events, readings, "place", ["series"], "at", 100).collect()
    assert {(r.id, r.series, r.reading.at, r.reading.value) for r in got} == {
        ("e", "at its time", 1000, 500.0), ("e", "first second", 900, 450.0), ("e", None, 950, 475.0)}


def test_results_far_from_every_score_are_not_graded(spark):
    events = spark.createDataFrame([("p", 1000), ("p", 1050), ("a b", 2000), (None, 1000)], "StationCode string, at long")
    rows = spark.createDataFrame(
        [(station, at, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=at)) for station in ["p", "a|b", "q", None]
         for at in range(0, 3000, 50)] + [("p", -1, None)], "StationCode string, at long, SampleDate timestamp_ntz")
    got = {(r.StationCode, r["at"]) for r in _shortly_before(rows, events, 100).collect()}
    assert got >= {("p", at) for at in range(900, 1051, 50)} | {("a|b", at) for at in (1900, 1950, 2000)}
    assert got <= {("p", at) for at in range(900, 1100, 50)} | {("a|b", at) for at in range(1900, 2100, 50)}


def test_readings_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def value(at):
        computed.add(1)
        return float(at)

    times = spark.range(100).select(F.lit("a").alias("place"), F.col("id").alias("at"))
    readings = times.select("place", F.lit("s").alias("series"), "at", value("at").alias("value"))
    got = latest_before(times, readings, "place", ["series"], "at", 10).collect()
    assert {(r["at"], r.reading.value) for r in got} == {(i, float(i)) for i in range(100)}
    assert computed.value == 100


def _state(spark, data_dir: str, day: str) -> dict:
    state = {}
    for r in _published(spark, data_dir, day):
        grade = min(r.DataQuality, state.get(r.ResultRowID, (None, r.DataQuality))[1])
        state[r.ResultRowID] = (r.ResultDisplay, grade)
    return state


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_change_report_is_the_difference_of_two_states(spark, data_root, folder):
    data_dir, days = f"{data_root}/{folder}", ("2025-01-01", "2026-01-01")
    old, new = (_state(spark, data_dir, day) for day in days)
    expected = {}
    for i in old.keys() | new.keys():
        if old.get(i) != new.get(i):
            change = "added" if i not in old else "removed" if i not in new else "changed"
            expected[i] = (change, *old.get(i, (None, None)), *new.get(i, (None, None)))

    def report(*between) -> dict:
        return {r.ResultRowID: (r.change, r.old_value, r.old_grade, r.new_value, r.new_grade)
                for r in analysis.export_change_report(spark, data_dir, *between).collect()}

    got = report(*days)
    assert got and got == expected
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert report(*reversed(days)) == {i: (swapped[c], *after, *before) for i, (c, *values) in got.items()
                                       for before, after in [(values[:2], values[2:])]}
    assert report(days[0], days[0]) == {}
