"""A small test for keys of a large table, so that most other rows are left out before a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places that each key marks.
_MARKS = 2

_MapBatches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _places(key: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(mark)), F.lit(bits)) for mark in range(_MARKS)]


def may_hold(keys: DataFrame, bits: int = 1 << 26) -> Callable[[Column], Column]:
    """A condition that is true for every key of ``keys`` (one column), and for few others.

    The marks of all keys are combined in tasks into ``bits`` bits, which is all that
    is sent around, however many keys there are. With far more keys than that more
    rows pass, and none is lost: a join must still tell which of them are meant. A
    null key is none.
    """
    found = _marked_places(keys, bits)

    @F.pandas_udf("boolean")
    def marked(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(found(first.to_numpy(np.int64), second.to_numpy(np.int64)))

    return lambda key: key.isNotNull() & marked(*_places(key, bits))


def map_held_rows(rows: DataFrame, keys: DataFrame, function: _MapBatches, schema: str,
                  bits: int = 1 << 26) -> DataFrame:
    """``rows.mapInArrow(function, schema)`` over the rows that pass ``may_hold(keys)``.

    The column of ``rows`` with the name of that of ``keys`` is tested, in the Python
    worker that runs ``function``. For a condition before it, each task would need a
    second worker, and the memory for it.
    """
    (name,) = keys.columns
    found = _marked_places(keys, bits)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, first, second = batch.columns
            kept = found(first.to_numpy(), second.to_numpy())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-2]).filter(pa.array(kept))

    places = [place.alias(f"__place{i}") for i, place in enumerate(_places(F.col(name), bits))]
    return (rows.where(F.col(name).isNotNull()).select("*", *places)
            .mapInArrow(lambda batches: function(chosen(batches)), schema))


def _marked_places(keys: DataFrame, bits: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Tells in tasks for which pairs of places both are marked by a key."""
    (name,) = keys.columns
    marks = keys.where(F.col(name).isNotNull()).select(F.explode(F.array(*_places(F.col(name), bits))).alias("at"))
    bit = F.expr("shiftleft(1L, int(at & 63))")
    words = marks.groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(bit).alias("marks")).toPandas()
    table = np.zeros(-(-bits // 64), dtype=np.int64)
    table[words["word"].to_numpy(np.int64)] = words["marks"].to_numpy(np.int64)
    shared = keys.sparkSession.sparkContext.broadcast(table)

    def found(*places: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce([(shared.value[at >> 6] >> (at & 63)) & 1 == 1 for at in places])

    return found
