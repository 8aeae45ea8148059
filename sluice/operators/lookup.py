"""Joins of fact rows to lookup tables, broadcasting a lookup only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lookup with at most this many rows is shipped whole to every task; a larger
# one is joined by shuffling both sides on the key (with AQE's skew handling).
MAX_BROADCAST_ROWS = 1_000_000


_BOUNDED: dict[tuple[int, int], bool] = {}


def is_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1 of them.

    The answer is remembered per plan for the life of the process, so a
    lookup that several joins use is counted once.
    """
    key = (df.semanticHash(), max_rows)
    if key not in _BOUNDED:
        _BOUNDED[key] = df.limit(max_rows + 1).count() <= max_rows
    return _BOUNDED[key]


def maybe_broadcast(df: DataFrame, max_rows: int | None = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its size is proven small, else ``df`` unchanged.

    With ``max_rows=None`` nothing is counted: Spark decides at run time from
    the side's measured size (adaptive execution turns the shuffle join into
    a broadcast join only when that size is under its threshold).
    """
    if max_rows is None:
        return df
    return F.broadcast(df) if is_bounded(df, max_rows) else df


def lookup_join(left: DataFrame, right: DataFrame, left_on: str | Column, right_on: str,
                how: str = "left", keep: list[str] | None = None,
                max_broadcast_rows: int | None = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``right``'s ``keep`` columns to ``left`` on ``left_on == right_on``.

    Left columns keep their order and come first. NULL keys never match, and a
    key listed k times in ``right`` yields k rows (as a SQL join does). Pass
    ``max_broadcast_rows=None`` for a lookup derived from the facts (such as
    the station catalog), whose size only the run itself can tell.
    """
    keep = [c for c in right.columns if c != right_on] if keep is None else keep
    key = "__lookup_key"
    r = right.select(F.col(f"`{right_on}`").alias(key), *[F.col(f"`{c}`") for c in keep])
    r = maybe_broadcast(r, max_broadcast_rows)
    lkey = F.col(f"`{left_on}`") if isinstance(left_on, str) else left_on
    lk = "__left_key"
    joined = left.withColumn(lk, lkey).join(r, F.col(lk) == F.col(key), how)
    return joined.drop(lk, key)


def null_safe_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Left join on ``on`` with NULL keys matching NULL keys; right key columns dropped."""
    r = right.select(*[F.col(c).alias(f"__r{i}") if c in on else F.col(c)
                       for i, c in enumerate(right.columns)])
    names = {c: f"__r{i}" for i, c in enumerate(right.columns) if c in on}
    cond = [left[c].eqNullSafe(r[names[c]]) for c in on]
    return left.join(r, cond, "left").drop(*names.values())
