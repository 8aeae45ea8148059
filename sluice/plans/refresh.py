"""The full monitoring refresh: extracts, datums, grading, station catalog, exports, tissue summary.

Steps run in dependency order and each writes its table before the next one
reads it, so the expensive graded tables and the catalog are computed once
and reused by every export. A refresh stopped part-way resumes where it
stopped: steps that it completed are skipped. After a finished refresh, another
one for the same run date does every step again and replaces its tables.
The run returns its log: per step the rows it wrote, counted while writing, and
whether an earlier run that stopped had already done it. The log is kept with the run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.extracts import extract_chemistry, extract_habitat, extract_tissue
from ..operators.quality import assess_quality, harmonize_tissue_columns
from ..operators.tissue import choose_estimator, individual_group_stats
from ..session import checkpoint_dir
from ..sources.snapshots import publish, read_snapshot, write_snapshot
from .chemistry import EXPORT_COLUMNS as CHEM_COLUMNS, build_chemistry, chemistry_export
from .common import Tables
from .habitat import build_habitat, habitat_export
from .stations import build_station_catalog, station_catalog
from .tissue import SUMMARY_COLUMNS, build_tissue_summary, individuals_of, screen_tissue, tissue_summary
from .toxicity import build_toxicity, graded_toxicity, toxicity_export
from .reports import require_valid_inputs

#: The steps in their order, each named for the table it writes.
STEPS = ["station_datum_extract", "chemistry_extract", "habitat_extract", "toxicity_extract",
         "tissue_extract", "chemistry_quality_grade", "habitat_quality_grade", "tissue_quality_grade",
         "station_catalog", "chemistry_export", "habitat_export", "toxicity_export", "tissue_summary",
         "tissue_model_diagnostics"]

FINISHED = "finished"

LOG_SCHEMA = "step string, run_date date, rows long, resumed boolean"


def _fs_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _done(spark: SparkSession, marker: str) -> bool:
    fs, p = _fs_path(spark, marker)
    return fs.exists(p)


def _mark(spark: SparkSession, marker: str, rows: int = 0) -> None:
    """Record a step and its rows as complete; written only after the step's output has committed."""
    fs, p = _fs_path(spark, marker)
    out = fs.create(p, True)
    out.writeLong(rows)
    out.close()


def _marked_rows(spark: SparkSession, marker: str) -> int:
    fs, p = _fs_path(spark, marker)
    stored = fs.open(p)
    rows = stored.readLong()
    stored.close()
    return rows


def _open_run(spark: SparkSession, root: str) -> str:
    """The marker folder of the first run under ``root`` that has not finished."""
    runs = (os.path.join(root, f"run={number}") for number in count())
    return next(run for run in runs if not _done(spark, os.path.join(run, FINISHED)))


def run_refresh(spark: SparkSession, data_dir: str, out_root: str, run_date: str) -> DataFrame:
    """Run (or resume) the refresh for ``run_date``; returns the log, one row per step.

    ``rows`` is what the step's output holds. ``resumed`` tells that an earlier run of
    the date had written it before that run stopped, so it was kept. The log is also
    stored under ``out_root/log``, one folder per run date.
    """
    require_valid_inputs(spark, data_dir)
    t = Tables(spark, data_dir)
    snap = os.path.join(out_root, "snapshots")
    tables = os.path.join(out_root, "tables", f"run_date={run_date}")
    published = os.path.join(out_root, "published")
    markers = _open_run(spark, os.path.join(out_root, "completed", f"run_date={run_date}"))
    log: list[tuple[str, dt.date, int, bool]] = []
    day = dt.date.fromisoformat(run_date)

    def step(name: str, build, write) -> None:
        marker = os.path.join(markers, name)
        if _done(spark, marker):
            log.append((name, day, _marked_rows(spark, marker), True))
            return
        seen = Observation(f"{name}_{uuid.uuid4().hex}")
        write(build().observe(seen, F.count(F.lit(1)).alias("rows")))
        rows = int(seen.get["rows"])
        _mark(spark, marker, rows)
        log.append((name, day, rows, False))

    def snapshot(name: str, build) -> DataFrame:
        step(name, build, lambda df: write_snapshot(df, snap, name, run_date))
        return read_snapshot(spark, snap, name, run_date).drop("run_date")

    def table(name: str, build, and_publish: bool = False) -> DataFrame:
        path = os.path.join(tables, name)

        def write(df: DataFrame) -> None:
            df.write.mode("overwrite").parquet(path)
            if and_publish:
                publish(spark.read.parquet(path), published, name, run_date)

        step(name, build, write)
        return spark.read.parquet(path)

    def export(name: str, build) -> None:
        step(name, build, lambda df: publish(df, published, name, run_date))

    datums = snapshot("station_datum_extract", lambda: t.station_datums)
    snapshot("chemistry_extract", lambda: extract_chemistry(t.wq_results, t.analyte_groups))
    hab_raw = snapshot("habitat_extract", lambda: extract_habitat(t.phab_scores))
    tox_raw = snapshot("toxicity_extract", lambda: graded_toxicity(t.tox_replicates, datums))
    tis_raw = snapshot("tissue_extract", lambda: extract_tissue(t.tissue_results))
    chem = table("chemistry_quality_grade", lambda: assess_quality(t.wq_results, datums))
    hab = table("habitat_quality_grade", lambda: assess_quality(hab_raw, datums))
    tis = table("tissue_quality_grade", lambda: assess_quality(harmonize_tissue_columns(tis_raw), datums))
    catalog = table("station_catalog", lambda: build_station_catalog(
        chem, hab, tox_raw, t.region_bounds, t.region_fixes, t.reference_sites), and_publish=True)
    export("chemistry_export", lambda: build_chemistry(chem, t.analyte_groups, catalog,
                                                       t.reference_sites).select(*CHEM_COLUMNS))
    export("habitat_export", lambda: build_habitat(hab, t.analyte_groups, catalog, t.reference_sites))
    export("toxicity_export", lambda: build_toxicity(tox_raw, t.analyte_groups, catalog,
                                                     t.reference_sites))
    screened = screen_tissue(tis)
    export("tissue_summary", lambda: build_tissue_summary(screened, catalog, t.reference_sites)
           .select(*SUMMARY_COLUMNS))
    table("tissue_model_diagnostics", lambda: choose_estimator(individual_group_stats(
        individuals_of(screened))))
    done = spark.createDataFrame(log, LOG_SCHEMA)
    done.coalesce(1).write.mode("overwrite").parquet(os.path.join(out_root, "log", f"run_date={run_date}"))
    _mark(spark, os.path.join(markers, FINISHED))
    return done


def default_run_date() -> str:
    return dt.datetime.now(dt.timezone.utc).date().isoformat()


def monitoring_refresh(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Run the refresh into the shared checkpoint folder; the log of its steps."""
    return run_refresh(spark, data_dir, job_folder(spark, data_dir, "refresh"), run_date or default_run_date())


def refresh_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run today's refresh, or the rest of one that stopped, and read the log that it kept."""
    run_date = default_run_date()
    monitoring_refresh(spark, data_dir, run_date)
    kept = os.path.join(job_folder(spark, data_dir, "refresh"), "log", f"run_date={run_date}")
    return spark.read.schema(LOG_SCHEMA).parquet(kept)


#: The exports that can be read back, each with the function that builds it.
EXPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "chemistry_export": chemistry_export,
    "habitat_export": habitat_export,
    "toxicity_export": toxicity_export,
    "tissue_summary": tissue_summary,
    "station_catalog": station_catalog,
}


def publish_export(spark: SparkSession, data_dir: str, dataset: str, run_date: str) -> None:
    """Build one export and publish it for ``run_date``, replacing what that date had."""
    publish(EXPORTS[dataset](spark, data_dir), _published_root(spark, data_dir), dataset, run_date)


def job_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """Where a job over ``data_dir`` keeps its output, below the shared checkpoint folder."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/sluice/{job}/{tag}"


def _published_root(spark: SparkSession, data_dir: str) -> str:
    return job_folder(spark, data_dir, "published")


def snapshot_read(spark: SparkSession, data_dir: str, dataset: str = "chemistry_export",
                  run_date: str | None = None) -> DataFrame:
    """The rows that ``dataset`` published for ``run_date``, read back from its dated copy.

    A date that was never published raises an error. Without a date the export
    is published for today first.
    """
    if run_date is None:
        run_date = default_run_date()
        publish_export(spark, data_dir, dataset, run_date)
    return read_published(spark, _published_root(spark, data_dir), dataset, run_date,
                          EXPORTS[dataset](spark, data_dir).schema)


def read_published(spark: SparkSession, root: str, dataset: str, run_date: str,
                   schema: T.StructType) -> DataFrame:
    """One run date's dated copy of a published export; an absent date raises an error."""
    full = T.StructType(schema.fields + [T.StructField("run_date", T.StringType())])
    return read_snapshot(spark, os.path.join(root, "dated"), dataset, run_date, fmt="csv",
                         schema=full).drop("run_date")
