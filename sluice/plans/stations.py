"""Station catalog and region assignment.

The catalog reduces chemistry, habitat and toxicity records to one row per
station (its latest record), then assigns each station a water-board region
by point-in-polygon on EPSG:3310 coordinates, falling back to the nearest
region, and applies manual corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.coords import albers_xy, clean_latitude, clean_longitude
from ..functions.text import format_timestamp, strip_whitespace
from ..operators.enrich import apply_region_fixes, first_site_category
from ..operators.extracts import extract_habitat, extract_toxicity
from ..operators.lookup import lookup_join
from ..operators.quality import assess_quality, attach_datum
from ..operators.spatial import (boundary_rings, nearest_regions, points_in_regions,
                                 region_shapes)
from .common import EDGE_SPACE_SQL, Tables

POINT_KEYS = ["StationCode", "latitude", "longitude"]


def repaired_coordinates(df: DataFrame) -> DataFrame:
    """latitude and longitude parsed from the raw text, longitudes with a lost minus sign repaired."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({
        "latitude": clean_latitude(F.col("TargetLatitude"), types["TargetLatitude"]),
        "longitude": clean_longitude(F.col("TargetLongitude"), types["TargetLongitude"]),
    })


def station_points(df: DataFrame) -> DataFrame:
    """Distinct (StationCode, latitude, longitude) with both coordinates present."""
    return (repaired_coordinates(df).select(*POINT_KEYS)
            .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .distinct())


def with_projection(points: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    x, y = albers_xy(F.col(lon), F.col(lat))
    return points.withColumns({"x": x, "y": y})


def region_shapes_of(bounds: DataFrame) -> DataFrame:
    return region_shapes(bounds)


def containing_regions(points: DataFrame, shapes: DataFrame, keys: list[str]) -> DataFrame:
    """Points with each region that strictly contains them (rb NULL when none)."""
    return points_in_regions(with_projection(points), shapes, keys)


def assign_regions(points: DataFrame, shapes: DataFrame, keys: list[str]) -> DataFrame:
    """Each distinct point (all its columns kept) with one region: the lowest containing rb,
    else the nearest region's rb.

    Containment counts as distance 0, so one nearest-region pass gives both
    rules at once without splitting the points into two branches.
    """
    return nearest_regions(with_projection(points), shapes, keys).drop("x", "y", "distance_m")


def catalog_candidates(chem_graded: DataFrame, habitat_graded: DataFrame,
                       toxicity: DataFrame) -> DataFrame:
    """Station records that may describe a station: usable grade, coordinates present.

    Each source is filtered on its grade before the union, and the grade
    itself is not carried further, so the grading rules are evaluated once.
    """
    cols = ["StationCode", "StationName", "TargetLatitude", "TargetLongitude", "SampleDate"]
    usable = F.col("DataQuality").isin(config.CATALOG_GRADES)
    tox = toxicity.withColumn("DataQuality", F.lit(config.NOT_ASSESSED))
    parts = [chem_graded.filter(usable).select(*cols), habitat_graded.filter(usable).select(*cols),
             tox.filter(usable).select(*[F.col(c).cast("double") if c.startswith("Target")
                                         else F.col(c) for c in cols])]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.filter(F.col("StationCode").isNotNull()
                        & ~F.col("StationCode").isin(config.CATALOG_DROP_STATIONS)
                        & F.col("TargetLatitude").isNotNull()
                        & F.col("TargetLongitude").isNotNull())


def latest_per_key(df: DataFrame, key: str, ts: str, tie_breakers: list[str]) -> DataFrame:
    """Each key's most recent row (NULL dates last), ties broken by ``tie_breakers`` ascending.

    A row_number() = 1 filter lets Spark insert a partial window group limit
    before the shuffle, so each task forwards at most one row per key and a
    hot station does not land whole in one task.
    """
    order = [F.col(ts).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_breakers]
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def build_station_catalog(chem_graded: DataFrame, habitat_graded: DataFrame, toxicity: DataFrame,
                          bounds: DataFrame, fixes: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per station with its latest name, coordinates and date, region and category."""
    latest = latest_per_key(catalog_candidates(chem_graded, habitat_graded, toxicity),
                            "StationCode", "SampleDate",
                            ["StationName", "TargetLatitude", "TargetLongitude"])
    stations = latest.select(
        "StationCode", strip_whitespace(F.col("StationName")).alias("StationName"),
        "TargetLatitude", "TargetLongitude",
        format_timestamp(F.col("SampleDate")).alias("LastSampleDate"))
    pts = stations.withColumns({"latitude": F.col("TargetLatitude"),
                                "longitude": F.col("TargetLongitude")})
    regions = assign_regions(pts, region_shapes_of(bounds), POINT_KEYS)
    out = apply_region_fixes(regions.withColumn("Region", F.col("rb").cast("string")), fixes)
    out = lookup_join(out, first_site_category(sites), F.lower(F.col("StationCode")), "__site",
                      keep=["StationCategory"])
    return out.select("StationCode", "StationName", "TargetLatitude", "TargetLongitude",
                      "LastSampleDate", "Region", "StationCategory")


def station_catalog_from(t: Tables) -> DataFrame:
    """Build the catalog from the stored tables, grading chemistry and habitat on the way."""
    chem = assess_quality(t.wq_results, t.station_datums)
    habitat = assess_quality(extract_habitat(t.phab_scores), t.station_datums)
    tox = attach_datum(extract_toxicity(t.tox_replicates), t.station_datums)
    return build_station_catalog(chem, habitat, tox, t.region_bounds, t.region_fixes,
                                 t.reference_sites)


# Queries over the stored tables ------------------------------------------------------------


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per monitoring station: latest record, coordinates, region and site category."""
    return station_catalog_from(Tables(spark, data_dir))


def latest_station_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chemistry station's most recent record with its stored name and repaired coordinates."""
    wq = repaired_coordinates(Tables(spark, data_dir).wq_results).filter(
        F.col("StationCode").isNotNull())
    latest = latest_per_key(wq, "StationCode", "SampleDate", ["StationName", "latitude", "longitude"])
    return latest.select("StationCode", "SampleDate", "StationName", "latitude", "longitude")


def region_boundary_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region boundary GeoJSON as one row per polygon ring with its vertex list."""
    return boundary_rings(Tables(spark, data_dir).region_bounds)


def project_station_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chemistry station points in EPSG:3310 metres (latitudes outside [-90, 90] are left out)."""
    pts = station_points(Tables(spark, data_dir).wq_results).filter(
        F.col("latitude").between(-90.0, 90.0))
    return with_projection(pts).select(*POINT_KEYS, "x", "y")


def point_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chemistry station point with every region that strictly contains it (NULL if none)."""
    t = Tables(spark, data_dir)
    found = containing_regions(station_points(t.wq_results), region_shapes_of(t.region_bounds),
                               POINT_KEYS)
    return found.select(*POINT_KEYS, F.col("rb").cast("int"))


def nearest_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chemistry station point with its nearest region and distance (0 when inside)."""
    t = Tables(spark, data_dir)
    found = nearest_regions(with_projection(station_points(t.wq_results)),
                            region_shapes_of(t.region_bounds), POINT_KEYS)
    return found.select(*POINT_KEYS, F.col("rb").cast("int"), "distance_m")


def region_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One region per chemistry station point: containing, else nearest, then manual fixes."""
    t = Tables(spark, data_dir)
    regions = assign_regions(station_points(t.wq_results), region_shapes_of(t.region_bounds),
                             POINT_KEYS)
    fixed = apply_region_fixes(regions.withColumn("Region", F.col("rb").cast("string")),
                               t.region_fixes)
    return fixed.select(*POINT_KEYS, "Region")


def station_datum_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station datum list as the grading jobs read it: all rows, repeated codes kept."""
    return Tables(spark, data_dir).station_datums.select("StationCode", "Datum")


def stations_without_datum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations seen in any dataset with no usable datum on file, with their record counts."""
    t = Tables(spark, data_dir)
    facts = (t.wq_results.select("StationCode")
             .unionByName(t.phab_scores.select("StationCode"))
             .unionByName(t.tox_replicates.select("StationCode"))
             .unionByName(t.tissue_results.select("StationCode"))
             .filter(F.col("StationCode").isNotNull()))
    counts = facts.groupBy("StationCode").agg(F.count(F.lit(1)).alias("n_records"))
    known = t.station_datums.filter(F.col("Datum").isNotNull()).select("StationCode").distinct()
    return counts.join(known, "StationCode", "left_anti").select("StationCode", "n_records")


# Reference SQL (DuckDB dialect, tables as views under their names) for the queries above.

STATION_DATUM_LIST_SQL = "SELECT StationCode, Datum FROM station_datums"

STATIONS_WITHOUT_DATUM_SQL = """
WITH f AS (
  SELECT StationCode FROM wq_results UNION ALL SELECT StationCode FROM phab_scores
  UNION ALL SELECT StationCode FROM tox_replicates UNION ALL SELECT StationCode FROM tissue_results)
SELECT StationCode, CAST(COUNT(*) AS BIGINT) AS n_records
FROM f
WHERE StationCode IS NOT NULL
  AND StationCode NOT IN (SELECT StationCode FROM station_datums
                          WHERE Datum IS NOT NULL AND StationCode IS NOT NULL)
GROUP BY StationCode
"""

LATEST_STATION_RECORD_SQL = """
WITH p AS (
  SELECT StationCode, SampleDate, StationName,
         TRY_CAST(trim(TargetLatitude) AS DOUBLE) AS lat0,
         TRY_CAST(trim(TargetLongitude) AS DOUBLE) AS lon0
  FROM wq_results WHERE StationCode IS NOT NULL),
q AS (
  SELECT StationCode, SampleDate, StationName,
         CASE WHEN NOT isnan(lat0) THEN lat0 END AS latitude,
         CASE WHEN lon0 > 0 AND lon0 < 10000 THEN -lon0 WHEN NOT isnan(lon0) THEN lon0 END
           AS longitude
  FROM p)
SELECT StationCode, SampleDate, StationName, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY StationCode ORDER BY SampleDate DESC NULLS LAST,
    StationName ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
  FROM q)
WHERE rn = 1
"""

# The station catalog stated over its built inputs, registered as the views ``chem`` and ``hab``
# (graded chemistry and habitat rows) and ``point_regions`` (StationCode, latitude, longitude
# and the rb that the containment-else-nearest rule gives the point), plus the stored tables.
STATION_CATALOG_FROM_GRADED_SQL = f"""
WITH usable AS (
  SELECT StationCode, StationName, TargetLatitude, TargetLongitude, SampleDate FROM chem
  WHERE DataQuality IN ('Passed', 'Some review needed', 'Spatial accuracy unknown',
                        'Unknown data quality', 'Extensive review needed', 'Not assessed')
  UNION ALL
  SELECT StationCode, StationName, TargetLatitude, TargetLongitude, SampleDate FROM hab
  WHERE DataQuality IN ('Passed', 'Some review needed', 'Spatial accuracy unknown',
                        'Unknown data quality', 'Extensive review needed', 'Not assessed')
  UNION ALL
  SELECT t.StationCode, t.StationName, t.TargetLatitude, t.TargetLongitude, t.SampleDate
  FROM tox_replicates t LEFT JOIN station_datums d ON t.StationCode = d.StationCode
  WHERE t.Program = 'Statewide Ambient Monitoring Program' AND t.Mean IS NOT NULL
    AND t.CollectionReplicate = 1 AND t.LabReplicate = 1),
latest AS (
  SELECT * FROM usable
  WHERE StationCode IS NOT NULL AND StationCode <> 'FIELDQA_AMBIENT'
    AND TargetLatitude IS NOT NULL AND TargetLongitude IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY StationCode
    ORDER BY SampleDate DESC NULLS LAST, StationName ASC NULLS LAST,
             TargetLatitude ASC NULLS LAST, TargetLongitude ASC NULLS LAST) = 1),
fix AS (
  SELECT StationCode, Region FROM region_fixes
  QUALIFY row_number() OVER (PARTITION BY StationCode ORDER BY seq DESC) = 1),
category AS (
  SELECT lower(cedenid) AS site, StationCategory FROM reference_sites
  QUALIFY row_number() OVER (PARTITION BY lower(cedenid) ORDER BY cedenid, StationCategory) = 1)
SELECT l.StationCode, regexp_replace(l.StationName, {EDGE_SPACE_SQL}, '', 'g') AS StationName,
       l.TargetLatitude, l.TargetLongitude,
       strftime(l.SampleDate, '%Y-%m-%dT%H:%M:%S') AS LastSampleDate,
       COALESCE(CAST(f.Region AS VARCHAR), CAST(p.rb AS VARCHAR)) AS Region, c.StationCategory
FROM latest l
LEFT JOIN point_regions p ON l.StationCode = p.StationCode AND l.TargetLatitude = p.latitude
                         AND l.TargetLongitude = p.longitude
LEFT JOIN fix f ON l.StationCode = f.StationCode
LEFT JOIN category c ON lower(l.StationCode) = c.site
"""
