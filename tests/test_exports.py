"""Published tables against DuckDB statements of their definitions.

Each statement starts from parts that have their own tests (graded rows, the
station catalog, per-point regions, individual-fish statistics, composite
averages) or from the stored tables, and checks that the published table
composes them as defined: screens, de-duplication, display values, analyte
groups, matrix labels, estimator choice, rounding, region fallback, program
flags and site category.
"""

from __future__ import annotations

import duckdb
import pytest

from sluice.operators.tissue import individual_group_stats
from sluice.plans import chemistry, tissue
from sluice.plans.common import Tables
from sluice.plans.tissue import individuals_of, screened_tissue
from sluice.plans.stations import (
                                  station_catalog_from)

from .frames import TABLE_NAMES, assert_same_rows


def _defined(data_dir: str, graded, catalog, sql: str):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    con.register("graded", graded.toPandas())
    con.register("catalog", catalog.select("StationCode", "Region").toPandas())
    return con.execute(sql).df()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chemistry_export_matches_its_definition(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    t = Tables(spark, data_dir)
    expected = _defined(data_dir, chemistry.graded_chemistry(t), station_catalog_from(t),
                        chemistry.PUBLISHED_CHEMISTRY_FROM_GRADED_SQL)
    actual = chemistry.chemistry_export(spark, data_dir).toPandas()
    assert_same_rows(actual, expected[list(actual.columns)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tissue_summary_matches_its_definition(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    t = Tables(spark, data_dir)
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    con.register("stats", individual_group_stats(individuals_of(screened_tissue(t))).toPandas())
    con.register("composites", tissue.composite_annual_averages(spark, data_dir).toPandas())
    con.register("catalog", station_catalog_from(t).select("StationCode", "Region").toPandas())
    expected = con.execute(tissue.PUBLISHED_TISSUE_SUMMARY_FROM_PARTS_SQL).df()
    actual = tissue.tissue_summary(spark, data_dir).toPandas()
    assert_same_rows(actual, expected[list(actual.columns)])
