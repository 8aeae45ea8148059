"""Each query with reference SQL returns the same multiset of rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from sluice.plans import (chemistry, oracles, reports, stations, tissue,
                          )

from .frames import assert_same_rows, duckdb_frame

QUERIES = {
    "chemistry_extract": chemistry.chemistry_extract,
    "attach_datum": chemistry.attach_datum,
    "attach_site_category": chemistry.attach_site_category_query,
    "attach_analyte_groups": chemistry.attach_analyte_groups_query,
    "program_flags": chemistry.program_flags,
    "nondetect_substitution": chemistry.nondetect_substitution,
    "coordinate_repair": chemistry.coordinate_repair,
    "text_scrub": chemistry.text_scrub,
    "chemistry_revision_merge": chemistry.chemistry_revision_merge,
    "chemistry_screening_audit": chemistry.chemistry_screening_audit,
    "station_datum_extract": stations.station_datum_extract,
    "stations_without_datum": stations.stations_without_datum,
    "latest_station_record": stations.latest_station_record,
    "tissue_extract": tissue.tissue_extract,
    "duplicate_row_report": reports.duplicate_row_report,
}


def test_every_reference_statement_has_a_query():
    assert set(oracles.ORACLES) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    actual = QUERIES[name](spark, data_dir).toPandas()
    expected = duckdb_frame(data_dir, oracles.ORACLES[name])
    assert_same_rows(actual, expected)
