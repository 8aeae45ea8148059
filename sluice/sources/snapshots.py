"""Dated snapshots and CSV publication of raw extracts and exports.

Each snapshot is a folder partitioned by ``run_date``. Writing overwrites the
date's own folder, so a rerun on the same day replaces that day's rows, also by
none, and a rerun after a stop rewrites the same rows. Reading names the
partition path directly, so an absent run date is an error, not an empty table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_DATE = "run_date"

#: Rows of a published CSV file at most. A field may span lines, so one task reads a whole file.
ROWS_PER_FILE = 200_000


def _csv_writer(df: DataFrame):
    return (df.write.format("csv").option("header", True).option("escape", '"').option("encoding", "UTF-8")
            .option("maxRecordsPerFile", ROWS_PER_FILE)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def write_snapshot(df: DataFrame, root: str, name: str, run_date: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the ``run_date`` partition of ``root/name``; other dates are untouched."""
    path = os.path.join(root, name)
    writer = _csv_writer(df) if fmt == "csv" else df.write.format(fmt)
    writer.mode("overwrite").save(os.path.join(path, f"{RUN_DATE}={run_date}"))
    return path


def read_snapshot(spark: SparkSession, root: str, name: str, run_date: str,
                  fmt: str = "parquet", schema=None) -> DataFrame:
    """Rows written for one run date; raises when that date was never written."""
    path = os.path.join(root, name)
    reader = spark.read.format(fmt).option("basePath", path)
    if fmt == "csv":
        reader = (reader.option("header", True).option("escape", '"').option("multiLine", True)
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(os.path.join(path, f"{RUN_DATE}={run_date}"))
    return df.withColumn(RUN_DATE, F.lit(run_date))


def write_csv(df: DataFrame, path: str) -> str:
    """Replace ``path`` with a headed UTF-8 CSV folder (values equal, not bytes, to a single file)."""
    _csv_writer(df).mode("overwrite").csv(path)
    return path


def publish(df: DataFrame, root: str, name: str, run_date: str) -> str:
    """Keep a dated CSV copy of an export and make it the current one.

    The dated copy is written once; the current folder is then copied from it,
    so both hold the same rows and the export is computed a single time.
    """
    write_snapshot(df, os.path.join(root, "dated"), name, run_date, fmt="csv")
    dated = read_snapshot(df.sparkSession, os.path.join(root, "dated"), name, run_date,
                          fmt="csv",
                          schema=T.StructType(df.schema.fields + [T.StructField(RUN_DATE, T.StringType())]))
    return write_csv(dated.drop(RUN_DATE), os.path.join(root, "current", name))
