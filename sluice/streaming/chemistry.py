"""Chemistry results as a stream: grade on arrival, keep the latest graded version per result.

The stream reads new Parquet files of the raw table with its declared
schema. Grading is row-local (the datum lookup is a stream-static broadcast
join), and each micro-batch is upserted into a persistent current table (only the batch is
written; see :mod:`sluice.sources.current_table`).
Structured Streaming's checkpoint records which files each batch covered and
the upsert is idempotent, so a restart after a stop neither loses nor
repeats rows.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators.quality import assess_quality
from ..schemas import WQ_RESULTS
from ..session import checkpoint_dir
from ..sources.current_table import merge_into, read_current
from ..sources.tables import is_folder, read_table, table_path

# Text order of the grade labels, lowest first, for choosing between grades of one row.
_GRADE_TEXT_ORDER = sorted(set(config.GRADE_LABELS.values()) | {config.NOT_ASSESSED})


def _grade_preference() -> F.Column:
    """Higher for labels earlier in text order, so max() keeps the lowest label."""
    c = F.col("DataQuality")
    out = F.lit(-len(_GRADE_TEXT_ORDER) - 1)
    for i, label in reversed(list(enumerate(_GRADE_TEXT_ORDER))):
        out = F.when(c == label, F.lit(-i)).otherwise(out)
    return out


def latest_graded(rows: DataFrame) -> DataFrame:
    """One row per ResultRowID: latest LastUpdateDate, then greatest Result (NULL last),
    then the lowest grade label in text order, then the greatest whole row."""
    order = ["LastUpdateDate", "Result", "__grade_pref"]
    df = rows.withColumn("__grade_pref", _grade_preference())
    others = [c for c in df.columns if c not in order and c != "ResultRowID"]
    best = F.max(F.struct(*[F.col(f"`{c}`") for c in order + others])).alias("__best")
    out = df.groupBy("ResultRowID").agg(best)
    return out.select("ResultRowID", *[F.col(f"__best.`{c}`").alias(c) for c in rows.columns
                                       if c != "ResultRowID"]).select(*rows.columns)


def stream_source(spark: SparkSession, data_dir: str, table: str = "wq_results",
                  files_per_batch: int | None = None) -> DataFrame:
    """The raw table, one Parquet file or a folder of them, read as a stream."""
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(WQ_RESULTS)
    if not is_folder(spark, path):  # a stream reads folders; take this file of its folder
        reader, path = reader.option("pathGlobFilter", f"{table}.parquet"), data_dir
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _state_root(spark: SparkSession, job: str, data_dir: str) -> str:
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/sluice/{job}/{tag}"


def run_stream_grade(spark: SparkSession, data_dir: str, table_root: str, checkpoint: str,
                     datums: DataFrame) -> None:
    """Grade every new file of the raw table and upsert it into the current graded table."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, table_root, batch, latest_graded)

    graded = assess_quality(stream_source(spark, data_dir), datums)
    query = (graded.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def chemistry_stream_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current graded chemistry, one row per result, maintained from a stream of the raw table."""
    root = _state_root(spark, "chemistry_stream_grade", data_dir)
    datums = read_table(spark, data_dir, "station_datums")
    run_stream_grade(spark, data_dir, f"{root}/table", f"{root}/checkpoint", datums)
    current = read_current(spark, f"{root}/table", latest_graded)
    return current.select("ResultRowID", "LastUpdateDate", "StationCode", "Datum", "DataQuality",
                          "DataQualityIndicator")


def latest_station_year(rows: DataFrame) -> DataFrame:
    """One row per (StationCode, year, ResultRowID) with its latest update."""
    return (rows.groupBy("StationCode", "year", "ResultRowID")
            .agg(F.max("LastUpdateDate").alias("LastUpdateDate")))


def run_station_counts(spark: SparkSession, data_dir: str, table_root: str,
                       checkpoint: str) -> None:
    """Fold every new file into the (station, year, result row) state table."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, table_root, batch, latest_station_year)

    rows = stream_source(spark, data_dir).select(
        "StationCode", F.year("SampleDate").alias("year"), "ResultRowID", "LastUpdateDate")
    query = (rows.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def chemistry_stream_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct result rows and last update per station and sample year."""
    root = _state_root(spark, "chemistry_stream_station_counts", data_dir)
    run_station_counts(spark, data_dir, f"{root}/table", f"{root}/checkpoint")
    state = read_current(spark, f"{root}/table", latest_station_year)
    return (state.groupBy("StationCode", "year")
            .agg(F.count(F.lit(1)).alias("n_results"),
                 F.max("LastUpdateDate").alias("last_update")))
