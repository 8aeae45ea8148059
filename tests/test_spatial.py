"""Region polygons, containment with holes and borders, nearest region and the projection."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from sluice.functions.coords import albers_xy, albers_xy_py

SQUARE_WITH_HOLE = {"type": "Polygon", "coordinates": [
    [[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]],
    [[4, 4], [6, 4], [6, 6], [4, 6], [4, 4]]]}
RIGHT_SQUARE = {"type": "MultiPolygon", "coordinates": [
    [[[10, 0], [20, 0], [20, 10], [10, 10], [10, 0]]]]}


@pytest.fixture
def planar(spark):
    bounds = spark.createDataFrame(
        [(1, json.dumps(SQUARE_WITH_HOLE)), (2, json.dumps(RIGHT_SQUARE)), (3, "not json"),
         (4, json.dumps({"type": "Point", "coordinates": [1, 1]}))], "rb int, geometry string")
    points = spark.createDataFrame([("a", 2.0, 2.0), ("b", 5.0, 5.0), ("c", 10.0, 5.0),
                                    ("d", 25.0, 5.0)], "id string, x double, y double")
    return bounds, points


def _distance(px: float, py: float, ring: list[list[float]]) -> float:
    """Distance from a point to a ring, measured edge by edge."""
    least = math.inf
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        dx, dy = bx - ax, by - ay
        t = min(1.0, max(0.0, ((px - ax) * dx + (py - ay) * dy) / (dx * dx + dy * dy)))
        least = min(least, math.hypot(px - ax - t * dx, py - ay - t * dy))
    return least


@pytest.mark.parametrize("lon,lat,x,y", [(-120, 0, 0.0, -4000000.0), (-120, 38, 0.0, -1819.3),
                                         (-121.5, 38.5, -130662.2, 54796.4)])
def test_projection(spark, lon, lat, x, y):
    df = spark.createDataFrame([(float(lon), float(lat))], "lon double, lat double")
    px, py = albers_xy(F.col("lon"), F.col("lat"))
    got = df.select(px, py).first()
    assert got[0] == pytest.approx(x, abs=0.1) and got[1] == pytest.approx(y, abs=0.1)
    assert albers_xy_py(lon, lat) == pytest.approx((got[0], got[1]), abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_agrees_with_containment(spark, data_root, folder):
    from sluice.plans import stations
    data_dir = f"{data_root}/{folder}"
    contained: dict = {}
    for r in stations.point_in_region(spark, data_dir).collect():
        contained.setdefault((r.StationCode, r.latitude, r.longitude), set())
        if r.rb is not None:
            contained[(r.StationCode, r.latitude, r.longitude)].add(r.rb)
    nearest = {(r.StationCode, r.latitude, r.longitude): (r.rb, r.distance_m)
               for r in stations.nearest_region(spark, data_dir).collect()}
    assert set(nearest) == set(contained)
    for key, rbs in contained.items():
        rb, dist = nearest[key]
        if rbs:
            assert (rb, dist) == (min(rbs), 0.0)
        else:
            assert dist > 0
