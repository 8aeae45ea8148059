"""64-bit hashes of words and word shingles, computed by numpy on whole text columns.

A word's hash is a polynomial over its bytes modulo 2**64, read off prefix sums
of a block of text, then mixed. Words of a column are therefore hashed without
creating a Python string for any of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that end a word: the space and the control characters tab to carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True

#: All ASCII bytes that are neither letters nor digits.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


class _Powers:
    """Powers of the odd base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def grow(cls, size: int) -> None:
        if len(cls.up) < size:
            size = max(size, BLOCK_BYTES)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _hash_block(data: np.ndarray, cuts: np.ndarray, ends_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of a block's words; ``cuts`` are offsets no word crosses."""
    size = len(data)
    solid = np.empty(size + 2, dtype=bool)
    solid[0] = solid[-1] = False
    np.logical_not(ends_word[data], out=solid[1:-1])
    first, last = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    inner = cuts[(cuts > 0) & (cuts < size)]
    first[inner] = solid[inner + 1]
    last[inner - 1] = solid[inner]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    _Powers.grow(size)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * _Powers.up[:size], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * _Powers.down[starts]), starts


def _hash_long(data: np.ndarray, ends_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``_hash_block`` for one long text, in pieces cut where a word ends."""
    hashes, starts, at = [], [], 0
    while at < len(data):
        stop = min(at + BLOCK_BYTES, len(data))
        while stop < len(data):
            ends = np.flatnonzero(ends_word[data[at:stop]])
            if len(ends):
                stop = at + int(ends[-1]) + 1
                break
            stop = min(stop + BLOCK_BYTES, len(data))
        h, s = _hash_block(data[at:stop], np.empty(0, dtype=np.int64), ends_word)
        hashes.append(h)
        starts.append(s + at)
        at = stop
    return np.concatenate(hashes), np.concatenate(starts)


def text_words(texts: pa.Array, ends_word: np.ndarray = WHITE_SPACE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text of an Arrow string column, its words' hashes and byte offsets.

    A null text has no words. Case of A-Z does not matter.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        block = data[offsets[row]:offsets[stop]]
        if stop == row + 1 and len(block) > BLOCK_BYTES:
            yield _hash_long(block, ends_word)
        else:
            cuts = offsets[row:stop + 1] - offsets[row]
            hashes, starts = _hash_block(block, cuts, ends_word)
            at = np.searchsorted(starts, cuts)
            for i in range(stop - row):
                own = slice(at[i], at[i + 1])
                yield hashes[own], starts[own] - cuts[i]
        row = stop


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return np.empty(0, dtype=np.uint64)
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        runs = runs * np.uint64(_BASE) + words[i:len(words) - size + 1 + i]
    return np.unique(mix(runs))
