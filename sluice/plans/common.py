"""Shared loading of raw tables and lookups for the table builders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table, spread

FACT_TABLES = {"wq_results", "phab_scores", "tox_replicates", "tissue_results"}


class Tables:
    """Lazy access to the raw extracts and lookups stored under one folder.

    Nothing is read until a job runs; each property returns a fresh plan over
    the stored table, so Catalyst prunes columns and pushes filters per use.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.data_dir, name)
        return spread(df) if name in FACT_TABLES else df

    @property
    def wq_results(self) -> DataFrame:
        return self.read("wq_results")

    @property
    def phab_scores(self) -> DataFrame:
        return self.read("phab_scores")

    @property
    def tox_replicates(self) -> DataFrame:
        return self.read("tox_replicates")

    @property
    def tissue_results(self) -> DataFrame:
        return self.read("tissue_results")

    @property
    def station_datums(self) -> DataFrame:
        return self.read("station_datums")

    @property
    def analyte_groups(self) -> DataFrame:
        return self.read("analyte_groups")

    @property
    def reference_sites(self) -> DataFrame:
        return self.read("reference_sites")

    @property
    def region_bounds(self) -> DataFrame:
        return self.read("region_bounds")

    @property
    def region_fixes(self) -> DataFrame:
        return self.read("region_fixes")


# Leading or trailing Unicode White_Space (as the station-name strip removes it), as a DuckDB
# regular expression for the reference SQL.
EDGE_SPACE_SQL = r"'^[[:space:]\x{1C}-\x{1F}\x{85}\p{Z}]+|[[:space:]\x{1C}-\x{1F}\x{85}\p{Z}]+$'"
