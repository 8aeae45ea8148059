"""Index of the reference SQL kept beside each query, keyed by query name.

Each statement is DuckDB SQL over the stored tables registered as views under
their own names; the test suite compares the Spark query with it.
"""

from . import chemistry, reports, stations, tissue

ORACLES: dict[str, str] = {
    "chemistry_extract": chemistry.CHEMISTRY_EXTRACT_SQL,
    "attach_datum": chemistry.DATUM_PER_RESULT_SQL,
    "attach_site_category": chemistry.SITE_CATEGORY_PER_RESULT_SQL,
    "attach_analyte_groups": chemistry.ANALYTE_GROUPS_PER_ROW_SQL,
    "program_flags": chemistry.PROGRAM_FLAGS_SQL,
    "nondetect_substitution": chemistry.NONDETECT_SUBSTITUTION_SQL,
    "coordinate_repair": chemistry.COORDINATE_REPAIR_SQL,
    "text_scrub": chemistry.TEXT_SCRUB_SQL,
    "chemistry_revision_merge": chemistry.LATEST_RESULT_VERSION_SQL,
    "chemistry_screening_audit": chemistry.SCREENING_AUDIT_SQL,
    "station_datum_extract": stations.STATION_DATUM_LIST_SQL,
    "stations_without_datum": stations.STATIONS_WITHOUT_DATUM_SQL,
    "latest_station_record": stations.LATEST_STATION_RECORD_SQL,
    "tissue_extract": tissue.TISSUE_EXTRACT_SQL,
    "duplicate_row_report": reports.REPEATED_ROWS_SQL,
}
