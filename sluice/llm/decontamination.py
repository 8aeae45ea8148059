"""Benchmark passages in documents, found by their edit distance in words.

An item is compared with the windows of its own length at every word of a
document. A window goes through three steps:

1. An item within ``k`` edits keeps all but ``2 k`` of its word pairs. Windows
   with fewer pairs that occur in items of their length cannot match and go no
   further.
2. The random walk of Chakraborty, Goldenberg and Koucky reads a word sequence
   and repeats or advances at each step by a hash of step and word. Sequences a
   few edits apart fall into step again after each edit, so their walks agree in
   most places. Words at sampled places form a key; several walks with several
   samples each find a window that shares any key with an item.
3. The item's edit distance to the closest passage that begins and ends anywhere
   in the window or up to ``k`` words beside it is computed exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .word_hashes import NOT_ALPHANUMERIC, mix, text_words

#: Longer items are searched for in parts of at most so many words.
PART_WORDS = 64
WALKS, SAMPLES, PLACES = 12, 8, 3

_MOST_PAIR_BITS = 22
_WINDOWS_AT_ONCE = 2048
_WORDS_AT_ONCE = 1 << 18
_MATCH = "doc_id long, item_id long, edits int, n_words int, at_word int"


def walk(words: np.ndarray, salt: int) -> np.ndarray:
    """Where the random walk over each row of ``words`` is at each of its steps, as places in the flat array.

    The last word of each row must be zero; a walk stays there.
    """
    rows, length = words.shape
    bits = mix(words + np.uint64(salt * 0x9E3779B97F4A7C15 % (1 << 64)))
    bits[:, -1] = 0
    at = np.arange(rows, dtype=np.int64) * length
    out = np.empty((2 * (length - 1), rows), dtype=np.int64)
    for step in range(len(out)):
        if step and step % 64 == 0:
            bits = mix(bits)
        out[step] = at
        move = bits.ravel().take(at)
        move >>= np.uint64(step % 64)
        move &= np.uint64(1)
        at += move.view(np.int64)
    return out


def sample_keys(words: np.ndarray) -> np.ndarray:
    """For each row of ``words`` a key of each sample of each walk."""
    length = words.shape[1]
    places = np.random.default_rng(length).integers(0, 2 * length, (WALKS, SAMPLES, PLACES))
    padded = np.concatenate([words, np.zeros((len(words), 1), dtype=np.uint64)], axis=1)
    keys = np.empty((len(words), WALKS, SAMPLES), dtype=np.uint64)
    for number in range(WALKS):
        embedded = padded.ravel().take(walk(padded, number + 1)[places[number]])
        key = np.arange(number * SAMPLES, (number + 1) * SAMPLES, dtype=np.uint64)[:, None]
        for place in range(PLACES):
            key = mix(key + embedded[:, place])
        keys[:, number] = key.T
    return keys.reshape(len(words), -1)


def passage_distances(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Levenshtein distance of each row of ``items`` to the closest run of words in the same row of ``texts``."""
    ramp = np.arange(texts.shape[1] + 1, dtype=np.int16)
    row = np.zeros((len(items), len(ramp)), dtype=np.int16)
    for i in range(items.shape[1]):
        new = np.empty_like(row)
        new[:, 0] = i + 1
        new[:, 1:] = np.minimum(row[:, 1:] + 1, row[:, :-1] + (items[:, i, None] != texts))
        row = np.minimum.accumulate(new - ramp, axis=1) + ramp
    return row.min(axis=1)


@dataclass(frozen=True)
class PassageIndex:
    """Items' parts by length, with their keys, and in which lengths a word pair occurs."""

    parts: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    pairs: np.ndarray
    percent: int

    def edits(self, length: int) -> int:
        """The most edits at which a window of this length matches."""
        return length * (100 - self.percent) // 100

    def margin(self) -> int:
        """Empty places on either side of each text, so that no passage reaches into the next one."""
        return max(map(self.edits, self.parts), default=0)


def _pair_places(words: np.ndarray, size: int) -> np.ndarray:
    """Where each word pair is in a table of ``size`` places, a power of two."""
    return mix(words[:-1] * np.uint64(3) + words[1:]) >> np.uint64(65 - size.bit_length())


def build_index(items: list[tuple[int, str | None]], percent: int, least_words: int) -> PassageIndex:
    """Index the parts of all items (item_id, text) that have at least ``least_words`` words.

    The table of word pairs has some sixteen places for each, since every Python worker holds it.
    """
    by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
    texts = pa.array([text for _, text in items], pa.string())
    for (item_id, _), (words, _) in zip(items, text_words(texts, NOT_ALPHANUMERIC), strict=True):
        if len(words) >= least_words:
            for part in np.array_split(words, -(-len(words) // PART_WORDS)):
                by_length.setdefault(len(part), []).append((item_id, part))
    n_pairs = sum(length * len(own) for length, own in by_length.items())
    pairs = np.zeros(1 << min(_MOST_PAIR_BITS, (16 * n_pairs + 1).bit_length()), dtype=np.uint64)
    parts = {}
    for length, own in by_length.items():
        words = np.array([part for _, part in own])
        for part in words:
            pairs[_pair_places(part, len(pairs))] |= np.uint64(1 << (length - 1))
        keys = sample_keys(words)
        order = np.argsort(keys, axis=None, kind="stable")
        parts[length] = (np.array([item_id for item_id, _ in own]), words, keys.ravel()[order],
                         order // keys.shape[1])
    return PassageIndex(parts, pairs, percent)


def _candidates(index: PassageIndex, length: int, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (window row, part row) that share a key."""
    _, _, keys, owner = index.parts[length]
    own = sample_keys(windows)
    first, last = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
    window, sample = np.nonzero(last > first)
    found = set()
    for w, a, b in zip(window.tolist(), first[window, sample].tolist(), last[window, sample].tolist(), strict=True):
        found.update((w, p) for p in owner[a:b].tolist())
    pairs = np.array(sorted(found), dtype=np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _window_starts(places: np.ndarray, length: int, least: int, words: int) -> np.ndarray:
    """Starts of windows that hold at least ``least`` of the word pairs at ``places``."""
    if least <= 0:
        return np.arange(max(0, words - length + 1))
    first, last = places[:max(0, len(places) - least + 1)], places[least - 1:]
    near = last - first <= length - 2
    begin = np.maximum(last[near] - (length - 2), 0)
    sizes = np.minimum(first[near], words - length) + 1 - begin
    begin, sizes = begin[sizes > 0], sizes[sizes > 0]
    skipped = np.cumsum(sizes) - sizes
    return np.unique(np.repeat(begin - skipped, sizes) + np.arange(sizes.sum()))


def find_passages(index: PassageIndex, words: np.ndarray, row: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """``row, item_id, edits, length, start`` of matching windows; ``row`` numbers each word's text.

    Each text has as many zeros on either side as the index's margin.
    """
    if len(words) < 2:
        return
    lengths = index.pairs[_pair_places(words, len(index.pairs))]
    known = np.flatnonzero(lengths)
    lengths = lengths[known]
    for length, (item_ids, parts, _, _) in index.parts.items():
        most = index.edits(length)
        places = known[(lengths >> np.uint64(length - 1)) & np.uint64(1) == 1]
        starts = _window_starts(places, length, length - 1 - 2 * most, len(words))
        starts = starts[row[starts] == row[starts + length - 1]]
        for at in range(0, len(starts), _WINDOWS_AT_ONCE):
            some = starts[at:at + _WINDOWS_AT_ONCE]
            windows = words[some[:, None] + np.arange(length)]
            window, part = _candidates(index, length, windows)
            near = some[window, None] + np.arange(-most, length + most)
            inside = (near >= 0) & (near < len(words))
            edits = passage_distances(parts[part], np.where(inside, words[near * inside], np.uint64(0)))
            for w, p, e in zip(window[edits <= most], part[edits <= most], edits[edits <= most], strict=True):
                yield int(row[some[w]]), int(item_ids[p]), int(e), length, int(some[w])


def _matches(index: PassageIndex, texts: pa.Array) -> dict[tuple[int, int], tuple[int, int, int]]:
    """By row of ``texts`` and item: edits, length and first word of the closest match."""
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    held, size, first = [], 0, 0
    margin = np.zeros(index.margin(), dtype=np.uint64)
    for number, (words, _) in enumerate(text_words(texts, NOT_ALPHANUMERIC), 1):
        held.append(np.concatenate([margin, words, margin]))
        size += len(held[-1])
        if size >= _WORDS_AT_ONCE or number == len(texts):
            sizes = [len(words) for words in held]
            begins = np.cumsum([0, *sizes])
            for row, item, edits, length, at in find_passages(index, np.concatenate(held),
                                                              np.repeat(np.arange(len(held)), sizes)):
                found = (edits, length, max(0, at - int(begins[row]) - len(margin)))
                best[first + row, item] = min(best.get((first + row, item), found), found)
            held, size, first = [], 0, number
    return best


def _search(docs: DataFrame, index: PassageIndex) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            rows = [(ids[row], item, *found) for (row, item), found in _matches(shared.value, batch.column(1)).items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                    [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()])],
                ["doc_id", "item_id", "edits", "n_words", "at_word"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, _MATCH)


def _indexes(items: DataFrame, percent: int, least_words: int, block_chars: int) -> Iterator[PassageIndex]:
    """Indexes of all items, each of about ``block_chars`` characters at most."""
    texts = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    blocks = -(-(texts.agg(F.sum(F.length("text"))).first()[0] or 1) // block_chars)
    for block in range(blocks):
        own = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield build_index([tuple(row) for row in own.distinct().collect()], percent, least_words)


def benchmark_passages(docs: DataFrame, items: DataFrame, percent: int = 80, least_words: int = 8,
                       block_chars: int = 1 << 24) -> DataFrame:
    """Documents (doc_id, text) that hold an item (item_id, text) of a benchmark.

    Words are runs of letters, digits and non-ASCII characters in any case. An item
    matches where its edit distance to some words of the document is at most
    ``100 - percent`` percent of its own number of words; for items over 64 words each part of up to
    64 words counts on its own. Items under ``least_words`` words, null and empty
    ones are not searched for, since ordinary text holds them too. Returns per
    document and item the match with the fewest edits: ``doc_id, item_id, edits,
    n_words, at_word``, where ``at_word`` is up to that many edits off. Repeated rows are reported as often as they come.

    Every executor holds the index of at most about ``block_chars`` characters of
    items; for more items the documents are read once for each such block.
    """
    return reduce(DataFrame.union, [_search(docs, index) for index in
                                    _indexes(items, percent, least_words, block_chars)])


def _is_clean(shared: Broadcast) -> Callable[..., Column]:
    @F.arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        clean = np.ones(len(texts), dtype=bool)
        clean[[row for row, _ in _matches(shared.value, texts)]] = False
        return pa.array(clean)

    return is_clean


def without_benchmark(docs: DataFrame, items: DataFrame, percent: int = 80, least_words: int = 8,
                      block_chars: int = 1 << 24) -> DataFrame:
    """The rows of ``docs`` in which ``benchmark_passages`` finds no item, with all columns."""
    for index in _indexes(items, percent, least_words, block_chars):
        docs = docs.where(_is_clean(docs.sparkSession.sparkContext.broadcast(index))("text"))
    return docs
