"""Merging revisions, de-duplication, snapshots and publication, the input check, streaming."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sluice import schemas
from sluice.operators.dedupe import dedupe_ignoring, latest_version
from sluice.plans import chemistry, reports
from sluice.sources.current_table import read_current
from sluice.sources.snapshots import publish, read_snapshot, write_snapshot
from sluice.streaming import chemistry as stream

from .frames import assert_same_rows


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("compact_every", [16, 2])
def test_revision_merge_is_order_and_batch_independent(spark, sf001, compact_every):
    raw = spark.read.parquet(f"{sf001}/wq_results.parquet")
    whole = chemistry.chemistry_revision_merge(spark, sf001)
    root = tempfile.mkdtemp(prefix="merge-")
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=3)
    for part in reversed(parts):
        chemistry.merge_revisions(spark, root, part, compact_every)
    # Replaying a batch changes nothing.
    chemistry.merge_revisions(spark, root, parts[0], compact_every)
    merged = read_current(spark, root, chemistry.latest_result_rows).select(*whole.columns)
    assert_same_rows(merged.toPandas(), whole.toPandas())
    bases = [n for n in os.listdir(root) if n.startswith("base=")]
    assert len(bases) == (2 if compact_every == 2 else 0)


def test_dedupe_keeps_lowest_id_and_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(3, "A", None, 1.0), (1, "A", None, 2.0), (2, "B", "x", 3.0)],
                               "id int, k string, n string, r double")
    got = _rows(dedupe_ignoring(df, ["r"], "id"))
    assert got == [(1, "A", None, 2.0), (2, "B", "x", 3.0)]
    assert _rows(dedupe_ignoring(dedupe_ignoring(df, ["r"], "id"), ["r"], "id")) == got


def test_latest_version_prefers_dates_then_results(spark):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    df = spark.createDataFrame([(1, t1, 5.0), (1, t2, None), (1, t2, 2.0), (2, None, 1.0),
                                (2, t1, 0.5)], "id int, ts timestamp_ntz, r double")
    got = {r.id: (r.ts, r.r) for r in latest_version(df, "id", "ts", ["r"]).collect()}
    assert got == {1: (t2, 2.0), 2: (t1, 0.5)}


def test_snapshots_replace_same_day_and_fail_for_absent_dates(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([(2, "y"), (3, "z")], "id int, v string")
    write_snapshot(a, root, "t", "2026-01-01")
    write_snapshot(a, root, "t", "2026-01-02")
    write_snapshot(b, root, "t", "2026-01-02")
    assert _rows(read_snapshot(spark, root, "t", "2026-01-01").drop("run_date")) == [(1, "x")]
    assert _rows(read_snapshot(spark, root, "t", "2026-01-02").drop("run_date")) == [(2, "y"), (3, "z")]
    with pytest.raises(AnalysisException):
        read_snapshot(spark, root, "t", "2025-12-31").collect()


def test_publish_round_trip(spark, sf0001):
    root = tempfile.mkdtemp(prefix="pub-")
    export = chemistry.chemistry_export(spark, sf0001)
    publish(export, root, "chemistry", "2026-07-01")
    from sluice.plans.refresh import read_published
    back = read_published(spark, root, "chemistry", "2026-07-01", export.schema)
    assert_same_rows(back.toPandas(), export.toPandas())
    current = spark.read.option("header", True).csv(os.path.join(root, "current", "chemistry"))
    assert current.count() == export.count()


def test_input_check_reports_missing_and_retyped_columns(spark, sf0001):
    assert reports.input_schema_check(spark, sf0001).count() == 0
    actual = {n: schemas.TABLES[n] for n in schemas.TABLES}
    actual["wq_results"] = schemas.T.StructType(
        [f if f.name != "Result" else schemas.T.StructField("Result", schemas.T.StringType())
         for f in schemas.WQ_RESULTS.fields if f.name != "QACode"])
    got = {(r.table_name, r.column_name, r.problem)
           for r in schemas.schema_problems_df(spark, actual).collect()}
    assert got == {("wq_results", "QACode", "missing"), ("wq_results", "Result", "type")}


def test_stream_grade_equals_batch_merge_and_restarts_cleanly(spark, sf0001):
    first = stream.chemistry_stream_grade(spark, sf0001)
    again = stream.chemistry_stream_grade(spark, sf0001)
    assert_same_rows(first.toPandas(), again.toPandas())
    graded = chemistry.graded_chemistry(chemistry.Tables(spark, sf0001))
    expected = stream.latest_graded(graded).select(*first.columns)
    assert_same_rows(first.toPandas(), expected.toPandas())


def test_stream_station_counts_match_distinct_counts(spark, sf0001):
    got = stream.chemistry_stream_station_counts(spark, sf0001)
    raw = spark.read.parquet(f"{sf0001}/wq_results.parquet")
    expected = (raw.groupBy("StationCode", F.year("SampleDate").alias("year"))
                .agg(F.count_distinct("ResultRowID").alias("n_results"),
                     F.max("LastUpdateDate").alias("last_update")))
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_snapshot_without_rows_replaces_the_same_day(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    rows = spark.createDataFrame([(1, "x")], "id int, v string")
    write_snapshot(rows, root, "t", "2026-01-01")
    write_snapshot(rows.where("id > 1"), root, "t", "2026-01-01")
    assert read_snapshot(spark, root, "t", "2026-01-01").count() == 0


def test_stored_tables_may_be_folders_and_uris(spark, sf0001):
    root = tempfile.mkdtemp(prefix="parts-")
    for name in schemas.TABLES:
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.repartition(3).write.parquet(f"{root}/{name}.parquet")
    assert reports.input_schema_check(spark, f"file://{root}").count() == 0
    parts, whole = (stream.chemistry_stream_station_counts(spark, d) for d in (f"file://{root}", sf0001))
    assert_same_rows(parts.toPandas(), whole.toPandas())


def test_published_rows_of_one_task_can_be_read_by_many(spark, monkeypatch):
    from sluice.sources import snapshots
    monkeypatch.setattr(snapshots, "ROWS_PER_FILE", 10)
    root = tempfile.mkdtemp(prefix="sluice-publish-")
    rows = spark.range(95).coalesce(1).select("id", F.concat(F.lit("line\n"), "id").alias("text"))
    current = publish(rows, root, "numbers", "2026-07-01")
    dated = read_snapshot(spark, os.path.join(root, "dated"), "numbers", "2026-07-01", fmt="csv", schema=rows.schema)
    assert sorted(dated.drop("run_date").collect()) == sorted(rows.collect())
    assert len(dated.inputFiles()) == 10
    assert len(spark.read.text(current).inputFiles()) >= 10
