"""A persistent table that keeps one current row per key, upserted batch by batch.

The merge rule (``reduce``) is associative, commutative and idempotent (see
:func:`sluice.operators.dedupe.latest_version`), so the current table is the
reduction of everything ever merged, in any order and any grouping. A merge
therefore writes only its own reduced batch as a new numbered folder
(``v=00000007``), and readers reduce the latest base plus the batches after
it. Every ``compact_every`` batches a new base (``base=00000007``, covering
batches up to 7) is written, so a read never combines more than that many
batches. A merge costs its batch, not the table; the table is rewritten only
at compaction.

A folder counts only once Spark has written its ``_SUCCESS`` marker, so a
merge stopped half-way is invisible and is simply redone; replaying a batch
after a restart changes nothing. Older folders are never removed here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

BATCH_PREFIX = "v="
BASE_PREFIX = "base="


def _committed(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers of the folders under ``root`` named ``prefix``N whose write completed."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def _path(root: str, prefix: str, number: int) -> str:
    return f"{root.rstrip('/')}/{prefix}{number:08d}"


def _live_paths(spark: SparkSession, root: str) -> tuple[list[str], int, int]:
    """Folders that make up the table now, the last batch number and the batches after the base."""
    bases = _committed(spark, root, BASE_PREFIX)
    batches = _committed(spark, root, BATCH_PREFIX)
    base = bases[-1] if bases else 0
    after = [b for b in batches if b > base]
    paths = ([_path(root, BASE_PREFIX, base)] if bases else []) + [
        _path(root, BATCH_PREFIX, b) for b in after]
    last = max([base] + batches)
    return paths, last, len(after)


def read_current(spark: SparkSession, root: str, reduce: Callable[[DataFrame], DataFrame],
                 schema=None) -> DataFrame | None:
    """The current table (one row per key), or None when nothing was merged yet."""
    paths, _, _ = _live_paths(spark, root)
    if not paths:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    rows = reader.parquet(*paths)
    return rows if len(paths) == 1 else reduce(rows)


def merge_into(spark: SparkSession, root: str, batch: DataFrame,
               reduce: Callable[[DataFrame], DataFrame], compact_every: int = 16) -> int:
    """Upsert ``batch`` into the table at ``root``; returns the batch number written.

    ``reduce`` turns any rows of the table into one row per key.
    """
    _, last, pending = _live_paths(spark, root)
    number = last + 1
    reduce(batch).write.mode("overwrite").parquet(_path(root, BATCH_PREFIX, number))
    if pending + 1 >= compact_every:
        current = read_current(spark, root, reduce, batch.schema)
        current.write.mode("overwrite").parquet(_path(root, BASE_PREFIX, number))
    return number
