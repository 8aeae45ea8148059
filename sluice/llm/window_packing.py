"""Training windows filled best fit, longest piece first, over all documents at once.

Where a piece goes depends on piece lengths alone, and there are no more lengths
than tokens in a window. So the plan is made from the number of pieces of each
length: it says how many windows of equal room take how many pieces of a length.
The pieces then find their places by their rank among those of their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import stored
from .token_ids import word_tokenizer

_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, nth long, "
           "ids array<int>")

#: Texts handed to the tokenizer at once.
_TEXTS_AT_ONCE = 1000


class Placement(NamedTuple):
    """Pieces of one length, from rank ``first_rank`` on, in windows of equal room.

    Each window takes ``each`` of them, from ``offset`` on; the first goes to ``first_window``.
    """

    length: int
    first_rank: int
    each: int
    first_window: int
    offset: int


class OpenWindows:
    """Ranges of windows with equal room, in a segment tree over the room.

    A node counts the ranges below it, so the least room that is enough for a
    piece is found on one way up and one way down the tree.
    """

    def __init__(self, limit: int):
        self._leaves = 1 << limit.bit_length()
        self._below = [0] * (2 * self._leaves)
        self._ranges: list[list[tuple[int, int]]] = [[] for _ in range(limit + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self._leaves + room
        while node:
            self._below[node] += change
            node //= 2

    def put(self, room: int, first: int, count: int) -> None:
        """Add windows ``first`` to ``first + count - 1``; full ones are never asked for."""
        if room and count:
            self._ranges[room].append((first, count))
            self._count(room, 1)

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open window has."""
        node = self._leaves + length
        while not self._below[node]:  # go on with the larger rooms next to it
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._below[2 * node] else 2 * node + 1
        return node - self._leaves

    def take(self, room: int) -> tuple[int, int]:
        self._count(room, -1)
        return self._ranges[room].pop()


def best_fit_decreasing(pieces: dict[int, int], limit: int) -> list[Placement]:
    """Place ``pieces`` (length: how many), the longest first, each in the tightest window it fits.

    A piece that fits no open window opens a new one. After a piece is placed,
    its window is the tightest for another one of its length, if that still
    fits; so a window takes as many as it can before the next one does.
    """
    windows, opened, placed = OpenWindows(limit), 0, []
    for length in sorted(pieces, reverse=True):
        rank, left = 0, pieces[length]
        while left:
            room = windows.tightest(length)
            if room is None:
                room, first, count = limit, opened, -(-left // (limit // length))
                opened += count
            else:
                first, count = windows.take(room)
            each = room // length
            filled = min(count, left // each)
            if filled:
                placed.append(Placement(length, rank, each, first, limit - room))
                windows.put(room - each * length, first, filled)
                rank, left = rank + filled * each, left - filled * each
            if filled < count and left:  # fewer are left than this window could take
                placed.append(Placement(length, rank, each, first + filled, limit - room))
                windows.put(room - left * length, first + filled, 1)
                filled, left = filled + 1, 0
            windows.put(room, first + filled, count - filled)
    return placed


def _encoded_pieces(docs: DataFrame, tokenizer: str, limit: int, end_id: int, keep_ids: bool) -> DataFrame:
    """The pieces of all documents, each with its task and its rank there among those of its length."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, end, seen = word_tokenizer(tokenizer), end_id.to_bytes(4, "little"), Counter()
        part = TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                texts, rows = batch.slice(at, _TEXTS_AT_ONCE), []
                for doc, ids in zip(texts.column(0).to_pylist(), encoder.encode(texts.column(1).to_pylist()),
                                    strict=True):
                    ids += end
                    for start in range(0, len(ids), 4 * limit):
                        piece = ids[start:start + 4 * limit]
                        length = len(piece) // 4
                        rows.append((doc, start // 4, length, zlib.crc32(piece), len(ids) // 4, part, seen[length],
                                     np.frombuffer(piece, "<i4") if keep_ids else None))
                        seen[length] += 1
                kinds = [pa.int64()] * 5 + [pa.int32(), pa.int64(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "nth", "ids"])

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, _PIECES)
    return stored(pieces if keep_ids else pieces.drop("ids"), "pieces")


def fill_windows(docs: DataFrame, tokenizer: str, limit: int = 2048, end_id: int = 1,
                 keep_ids: bool = False) -> DataFrame:
    """Fill windows of at most ``limit`` tokens with all documents of ``docs`` (doc_id, text).

    ``tokenizer`` is the path of a ``tokenizers`` file. A document is the ids of
    its whole text and ``end_id``; a null or empty text is ``end_id`` alone. A
    document longer than ``limit`` is first cut into full windows and a rest; no
    other one is cut. Returns per piece ``doc_id, start, length, ids_crc32,
    doc_tokens`` (of its whole document), ``sequence_id, offset``, and with
    ``keep_ids`` the array ``ids``. Pieces fill a window from 0 without gaps.
    Repeated rows and rows without doc_id are placed like others, and other
    columns are ignored. An empty table gives no rows.
    """
    pieces = _encoded_pieces(docs, tokenizer, limit, end_id, keep_ids)
    counts = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("own")), "piece-lengths")
    totals = counts.groupBy("length").agg(F.sum("own").alias("n")).collect()  # at most ``limit`` rows
    plan = best_fit_decreasing({row.length: row.n for row in totals}, limit)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"))
    return _placed(pieces.join(before, ["part", "length"]).withColumn("rank", F.col("before") + F.col("nth")),
                   plan, keep_ids)


def _placed(pieces: DataFrame, plan: list[Placement], keep_ids: bool) -> DataFrame:
    """Each piece with the window and offset that the plan has for its length and rank."""
    by_length: dict[int, np.ndarray] = {}
    for placement in plan:
        by_length.setdefault(placement.length, []).append(placement)
    by_length = {length: np.array(own, dtype=np.int64) for length, own in by_length.items()}
    shared = pieces.sparkSession.sparkContext.broadcast(by_length)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if keep_ids else [])]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(name).to_numpy() for name in ("length", "rank"))
            window, offset = np.empty_like(ranks), np.empty_like(ranks)
            order = np.argsort(lengths, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
                if len(own):
                    plan = shared.value[lengths[own[0]]]
                    _, first_rank, each, first_window, start = plan[
                        np.searchsorted(plan[:, 1], ranks[own], side="right") - 1].T
                    nth = ranks[own] - first_rank
                    window[own], offset[own] = first_window + nth // each, start + nth % each * lengths[own]
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in names], pa.array(window),
                                              pa.array(offset)], [*names, "sequence_id", "offset"])

    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
              + ("ids array<int>, " if keep_ids else "") + "sequence_id long, offset long")
    return pieces.select(*names, "rank").mapInArrow(place, schema)
