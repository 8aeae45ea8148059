"""De-duplication: re-entered tests, revised result rows and repeated extract rows.

All of these are aggregations with a struct-valued min/max, so Spark combines
partial results map-side before the shuffle: a key holding a large share of
the rows never has to be gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def dedupe_ignoring(df: DataFrame, ignore: list[str], order_by: str) -> DataFrame:
    """Rows equal on all columns but ``ignore`` (NULLs equal) collapse to the lowest ``order_by``.

    The kept row is whole: its ignored columns come from the row with the lowest
    ``order_by``. Names in ``ignore`` that the table lacks are tolerated.
    """
    ignored = [order_by] + [c for c in ignore if c in df.columns and c != order_by]
    rest = [c for c in df.columns if c not in ignored]
    best = F.min(F.struct(*[_q(c) for c in ignored])).alias("__best")
    out = df.groupBy(*[_q(c) for c in rest]).agg(best)
    return out.select(*[_q(c) if c in rest else F.col(f"__best.`{c}`").alias(c)
                        for c in df.columns])


def version_order(df: DataFrame, key: str, version: str, prefer: list[str] | None = None) -> Column:
    """A row without its ``key`` as a struct that is greater the later its version is."""
    order = [version] + [c for c in prefer or [] if c != version]
    return F.struct(*[_q(c) for c in order + [c for c in df.columns if c not in order and c != key]])


def latest_version(df: DataFrame, key: str, version: str, prefer: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the greatest ``version`` (NULL loses), then the greatest ``prefer`` values.

    Remaining ties go to the greatest whole row, which makes the result
    independent of input order, batching and repetition (merging is
    associative, commutative and idempotent).
    """
    best = F.max(version_order(df, key, version, prefer)).alias("__best")
    out = df.groupBy(_q(key)).agg(best)
    return out.select(*[_q(c) if c == key else F.col(f"__best.`{c}`").alias(c) for c in df.columns])


def duplicate_ids(df: DataFrame, id_col: str) -> DataFrame:
    """(row_id, copies, distinct_versions) for ids that occur more than once.

    Counting distinct whole rows with NULLs equal: hash each row to a struct
    and count distinct structs, which compares NULL fields as equal.
    """
    row = F.struct(*[_q(c) for c in df.columns])
    per_version = df.groupBy(_q(id_col), row.alias("__row")).agg(F.count(F.lit(1)).alias("__n"))
    return (per_version.groupBy(_q(id_col))
            .agg(F.sum("__n").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
            .filter(F.col("copies") > 1))
