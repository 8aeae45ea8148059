"""Coordinate cleaning and the state's equal-area projection (EPSG:3310)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import strip_whitespace


#: Decimal digits with an optional sign, point and exponent. The cast to double reads more
#: than that: type suffixes ("38.5d") and hexadecimal numbers.
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(c: Column, data_type: T.DataType | None = None) -> Column:
    """Text or number as a double; unparseable text, empty text and NaN give NULL."""
    if isinstance(data_type, T.StringType) or data_type is None:
        text = strip_whitespace(c)
        v = F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))
    else:
        v = c.cast("double")
    return F.when(~F.isnan(v), v)


def clean_latitude(c: Column, data_type: T.DataType | None = None) -> Column:
    """A latitude as a number or NULL; no range check, so -88 and 0 stay."""
    return parse_number(c, data_type)


def clean_longitude(c: Column, data_type: T.DataType | None = None) -> Column:
    """As clean_latitude, then a value strictly between 0 and 10000 is negated (a lost minus sign)."""
    v = parse_number(c, data_type)
    return F.when((v > 0) & (v < 10000), -v).otherwise(v)


# EPSG:3310, NAD83 / California Albers: Albers equal-area conic on the GRS80
# ellipsoid, standard parallels 34 and 40.5, latitude of origin 0, central
# meridian -120, false easting 0, false northing -4,000,000 m.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
ALBERS_LAT1, ALBERS_LAT2, ALBERS_LAT0, ALBERS_LON0 = 34.0, 40.5, 0.0, -120.0
FALSE_EASTING, FALSE_NORTHING = 0.0, -4000000.0

_F = 1.0 / GRS80_INV_F
_E2 = _F * (2.0 - _F)
_E = math.sqrt(_E2)


def _q(phi: float) -> float:
    s = math.sin(phi)
    return (1 - _E2) * (s / (1 - _E2 * s * s) + math.atanh(_E * s) / _E)


def _m(phi: float) -> float:
    s = math.sin(phi)
    return math.cos(phi) / math.sqrt(1 - _E2 * s * s)


_P1, _P2, _P0 = (math.radians(v) for v in (ALBERS_LAT1, ALBERS_LAT2, ALBERS_LAT0))
_N = (_m(_P1) ** 2 - _m(_P2) ** 2) / (_q(_P2) - _q(_P1))
_C = _m(_P1) ** 2 + _N * _q(_P1)
_RHO0 = GRS80_A * math.sqrt(_C - _N * _q(_P0)) / _N


def albers_xy_py(lon: float, lat: float) -> tuple[float, float]:
    """Plain-Python projection of one point, for tests and small lookups."""
    phi = math.radians(lat)
    rho = GRS80_A * math.sqrt(_C - _N * _q(phi)) / _N
    theta = _N * math.radians(lon - ALBERS_LON0)
    return (FALSE_EASTING + rho * math.sin(theta),
            FALSE_NORTHING + _RHO0 - rho * math.cos(theta))


def albers_xy(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Project longitude/latitude degrees to EPSG:3310 metres as two JVM-side columns."""
    s = F.sin(F.radians(lat))
    q = F.lit(1 - _E2) * (s / (F.lit(1.0) - F.lit(_E2) * s * s) + F.atanh(F.lit(_E) * s) / F.lit(_E))
    rho = F.lit(GRS80_A) * F.sqrt(F.lit(_C) - F.lit(_N) * q) / F.lit(_N)
    theta = F.lit(_N) * F.radians(lon - F.lit(ALBERS_LON0))
    x = F.lit(FALSE_EASTING) + rho * F.sin(theta)
    y = F.lit(FALSE_NORTHING + _RHO0) - rho * F.cos(theta)
    return x, y
