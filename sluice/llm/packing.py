"""Token sequences of a fixed length packed from whole documents, with little padding.

Documents are encoded where they are read and packed there in lots of a bounded
number of tokens: best fit first, then a local search that moves and exchanges
pieces between underfull sequences so that the fuller ones gain, until some are
empty. Sequences that stay underfull are opened again and packed together with
those of other lots, which leaves one partly filled sequence for all of them
where every lot had one.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stored
from .token_ids import word_tokenizer

_PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids_crc32", pa.int64())])
_PLACED = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
           "sequence_id long, offset long, filled long")

#: Texts handed to the tokenizer at once.
_TEXTS_AT_ONCE = 1000


def best_fit(lengths: list[int], limit: int) -> list[list[int]]:
    """Put each piece, the longest first, where it leaves the least room."""
    bins: list[list[int]] = []
    room: list[list[int]] = [[] for _ in range(limit + 1)]  # bins by the room they have
    open_rooms: list[int] = []
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        at = bisect_left(open_rooms, lengths[piece])
        if at < len(open_rooms):
            free = open_rooms[at]
            own = room[free].pop()
            if not room[free]:
                del open_rooms[at]
        else:
            free, own = limit, len(bins)
            bins.append([])
        bins[own].append(piece)
        free -= lengths[piece]
        if free:
            if not room[free]:
                insort(open_rooms, free)
            room[free].append(own)
    return bins


def _exchange(giver: list[int], taker: list[int], room: int, lengths: list[int]) -> int:
    """Make the best exchange that fills ``taker`` more; returns the tokens it gained.

    Tried are one piece for none, one for one, and two for one.
    """
    out = [(0, None), *((lengths[p], p) for p in taker)]
    single = [(lengths[p], (p,)) for p in giver]
    pairs = [(lengths[p] + lengths[q], (p, q)) for i, p in enumerate(giver) for q in giver[:i]]
    offers = sorted(single + pairs)
    sizes = [size for size, _ in offers]
    best, chosen = 0, None
    for size, piece in out:
        at = bisect_left(sizes, size + room + 1) - 1
        if at >= 0 and sizes[at] - size > best:
            best, chosen = sizes[at] - size, (offers[at][1], piece)
            if best == room:
                break
    if chosen:
        given, taken = chosen
        giver[:] = [p for p in giver if p not in given] + ([taken] if taken is not None else [])
        taker[:] = [p for p in taker if p != taken] + list(given)
    return best


def local_search(bins: list[list[int]], lengths: list[int], limit: int, most_pieces: int = 16,
                 patience: int = 16) -> list[list[int]]:
    """Empty underfull bins into others while the sum of squared fills rises.

    The emptiest bins give first. No bin can be saved once the free room of all
    is less than one bin, and the search ends there, or when ``patience`` bins in
    a row could not be emptied. Exchanges look at bins of up to ``most_pieces``
    pieces: best fit leaves no room among smaller pieces.
    """
    filled = [sum(lengths[p] for p in own) for own in bins]
    room = sum(limit - f for f in filled)
    order = sorted((i for i, f in enumerate(filled) if f < limit and len(bins[i]) <= most_pieces),
                   key=filled.__getitem__)
    failed = 0
    for giver in order:
        if room < limit or failed == patience:
            break
        failed += 1
        for taker in reversed(order):
            while giver != taker and filled[giver] <= filled[taker] < limit and bins[giver]:
                gained = _exchange(bins[giver], bins[taker], limit - filled[taker], lengths)
                if not gained:
                    break
                filled[taker] += gained
                filled[giver] -= gained
            if not bins[giver]:
                room, failed = room - limit, 0
                break
    return [own for own in bins if own]


def pack(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its bin, its offset there and how full that bin is."""
    sizes = lengths.tolist()
    which, offset, filled = (np.zeros(len(sizes), dtype=np.int64) for _ in range(3))
    for number, own in enumerate(local_search(best_fit(sizes, limit), sizes, limit)):
        ends = np.cumsum(lengths[own])
        which[own], offset[own], filled[own] = number, ends - lengths[own], ends[-1]
    return which, offset, filled


def _placed(pieces: pa.Table, limit: int, first: int) -> pa.Table:
    """The pieces with their sequences, which are numbered from ``first``."""
    which, offset, filled = pack(pieces["length"].to_numpy(), limit)
    return (pieces.append_column("sequence_id", pa.array(which + first))
            .append_column("offset", pa.array(offset)).append_column("filled", pa.array(filled)))


def _first_number(round_number: int = 0) -> int:
    """The running task's first sequence number; each task of a round has 2**34."""
    from pyspark import TaskContext

    return (round_number << 57) + (TaskContext.get().partitionId() << 34)


def pack_documents(docs: DataFrame, tokenizer: str, limit: int = 4096, end_id: int = 1,
                   lot_tokens: int = 1 << 24) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of at most ``limit`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file. A document is the ids of
    its whole text and ``end_id``; a null or empty text is ``end_id`` alone.
    Only documents longer than ``limit`` are cut, into pieces of ``limit`` tokens
    and a shorter last one. Returns per piece ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``. Pieces fill a sequence from 0 without
    gaps. Repeated rows are packed as often as they come, and other columns are
    ignored. One task holds the lengths of ``lot_tokens`` tokens at a time.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_tokenizer(tokenizer), end_id.to_bytes(4, "little")
        sequence, held, tokens = _first_number(), [], 0
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()),
                                    strict=True):
                    ids += end
                    for start in range(0, len(ids), 4 * limit):
                        piece = ids[start:start + 4 * limit]
                        held.append((doc, start // (4 * limit), start // 4, len(piece) // 4, zlib.crc32(piece)))
                        tokens += len(piece) // 4
                        if tokens >= lot_tokens:
                            yield from _placed(_table(held), limit, sequence).to_batches()
                            sequence, held, tokens = sequence + len(held), [], 0
        if held:
            yield from _placed(_table(held), limit, sequence).to_batches()

    placed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, _PLACED)
    return repack(stored(placed, "packed"), limit, lot_tokens)


def _table(rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), _PIECE, strict=True)],
                    schema=_PIECE)


def repack(placed: DataFrame, limit: int, lot_tokens: int) -> DataFrame:
    """Open the underfull sequences of all lots and pack their pieces together.

    Each round deals whole sequences into fewer lots than there were, and ends
    when one lot holds them all or no sequence was saved.
    """
    settled = placed.where(F.col("filled") >= limit)
    loose = placed.where(F.col("filled") < limit)
    for round_number in count(1):
        sequences, tokens = loose.agg(F.count_distinct("sequence_id"), F.sum("length")).first()
        if not sequences or sequences <= -(-tokens // limit):
            break
        lots = max(1, -(-tokens // lot_tokens))
        packed = stored(_packed_lots(loose, lots, limit, round_number), "packed")
        saved = sequences - packed.agg(F.count_distinct("sequence_id")).first()[0]
        if saved > 0:
            settled = settled.union(packed.where(F.col("filled") >= limit))
            loose = packed.where(F.col("filled") < limit)
        if lots == 1 or saved <= 0:
            break
    return settled.union(loose).drop("filled")


def _packed_lots(pieces: DataFrame, lots: int, limit: int, round_number: int) -> DataFrame:
    def pack_lot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            yield from _placed(pa.Table.from_batches(held).cast(_PIECE), limit,
                               _first_number(round_number)).to_batches()

    whole = pieces.repartition(lots, "sequence_id")
    return whole.select(*_PIECE.names).mapInArrow(pack_lot, _PLACED)


def assemble(pieces: DataFrame, ids_column: str = "ids") -> DataFrame:
    """``sequence_id, ids``: the packed sequences of pieces that carry an array of their ids."""
    return (pieces.groupBy("sequence_id")
            .agg(F.sort_array(F.collect_list(F.struct("offset", ids_column))).alias("parts"))
            .select("sequence_id", F.flatten(F.col(f"parts.{ids_column}")).alias("ids")))
