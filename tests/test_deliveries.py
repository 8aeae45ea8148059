"""Delivered CSV files, and records kept in quarantine instead of being published."""

from __future__ import annotations

import csv
import io
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sluice.plans import quarantine
from sluice.plans.common import Tables
from sluice.schemas import WQ_RESULTS
from sluice.sources.tables import scan_csv

# Made-up field contents that CSV readers easily damage.
TEXTS = ['a "quoted" word', '"', '""', "back\\slash", "ends in \\", '\\"', "comma, inside", "two\nlines", "two\r\nlines", "a\rb",
         "  outer blanks\t", "pipe|", "é漢字🐟", "'", "None", "n/a", "#not a comment", "1e5", "x" * 5000]


def _write(path: Path, header: list[str], rows: list[list[str]]) -> None:
    with path.open("w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator="\n").writerows([header, *rows])


def test_a_large_file_is_read_by_many_tasks(spark):
    folder = Path(tempfile.mkdtemp(prefix="csv-"))
    text = "two, or\nthree lines" + "x" * 18000
    _write(folder / "a.csv", ["a", "b"], [[str(i), text] for i in range(4000)])  # 72 MB
    frame = scan_csv(spark, str(folder))
    assert frame.rdd.getNumPartitions() > 2
    assert frame.where(F.col("b") == text).select("a").distinct().count() == frame.count() == 4000


def test_files_with_other_headers_are_refused(spark):
    folder = Path(tempfile.mkdtemp(prefix="csv-"))
    _write(folder / "a.csv", ["a", "b"], [["1", "2"]])
    _write(folder / "b.csv", ["b", "a"], [["2", "1"]])
    with pytest.raises(Exception, match="header does not conform"):
        scan_csv(spark, str(folder)).collect()


def test_quarantined_rows_are_whole(spark, sf0001):
    t = Tables(spark, sf0001)
    rows = quarantine.charged_chemistry(t)
    assert rows.columns == [*t.wq_results.columns, "rule"]
    assert rows.drop("rule").exceptAll(t.wq_results).count() == 0


def test_the_first_rule_in_order_is_charged(spark, sf0001):
    t = Tables(spark, sf0001)
    base = t.tox_replicates.where("Program = 'Statewide Ambient Monitoring Program' and Mean > 0 and LabReplicate = 1 "
                                  "and CollectionReplicate = 1 and TargetLatitude is not null and SampleDate is not null "
                                  "and MatrixName = 'samplewater' and SampleTypeCode <> 'FieldBLDup'").limit(1)
    changes = [("kept", {}), ("repeated_test", {}), ("missing_date", {"TargetLatitude": F.lit(float("nan"))}),
               ("blank_matrix", {"MatrixName": F.lit("blankwater"), "SampleDate": F.lit(None).cast("timestamp_ntz")}),
               ("sentinel_result", {"Mean": F.lit(-88.0), "MatrixName": F.lit("blankwater")}),
               ("field_duplicate", {"SampleTypeCode": F.lit("FieldBLDup"), "Mean": F.lit(-88.0)}),
               ("qa_station", {"StationCode": F.lit("FIELDQA_AMBIENT"), "SampleTypeCode": F.lit("FieldBLDup")})]
    made = None
    for number, (_, change) in enumerate(changes):
        row = base.withColumns({"ToxID": F.lit(number).cast("long"), **change})
        made = row if made is None else made.union(row)

    class Made(Tables):
        @property
        def tox_replicates(self):
            return made

    got = {r.ToxID: r.rule for r in quarantine.charged_toxicity(Made(spark, sf0001)).collect()}
    assert got == {number: rule for number, (rule, _) in enumerate(changes)}
