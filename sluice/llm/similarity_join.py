"""Documents linked by the Jaccard similarity of their word n-gram sets.

The n-grams' hash order is one global order over all documents. It is cut into
fragments, and each document's set falls into one segment per fragment:

1. Two sets that reach the threshold differ in at most ``d`` n-grams, so with
   more than ``d`` fragments at least one of their segments is equal. Hashes of
   segments are therefore complete candidate keys, and a passage that many
   documents share does not make them candidates, because its n-grams are
   scattered over the fragments among those of the rest of each text.
2. Candidates are counted exactly: overlaps are counted per fragment and summed
   per pair.

Equal sets count as one throughout. Inside a group of near copies only as many
pairs are compared as connectivity needs: first each set with the most typical
one it shares a segment with, then the sets that are still apart.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .key_filter import map_held_rows
from .staging import stored
from .word_hashes import mix, shingle_set, text_words

#: A longer set is stored in several fragments of about this many n-grams.
STORED_FRAGMENT = 4096

#: Keys that a set carries along to tell whether a pair was met before.
FIRST_KEYS = 32

#: Sets that a task remembers, to give the keys of equal ones once.
REMEMBERED_SETS = 1 << 20

#: Texts of which a task has the n-grams in memory together.
TEXTS_AT_ONCE = 500

_SUMMARY = "doc_id long, set_key long, n_shingles long, least_shared int"
_SIGNATURES = "set_key long, signatures array<long>"
_SEGMENTS = "doc_id long, set_key long, n_shingles long, depth int, part int, shingles array<long>"


def _size_classes() -> list[int]:
    """Lower bounds of the size classes; sets of one class get the same fragments."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 3 // 2))
    return bounds


_CLASSES = _size_classes()


def fragment_count(largest: int, percent: int) -> tuple[int, int]:
    """Fragments for sets of up to ``largest`` n-grams, and how many of them are spare.

    Without the spare ones there is one more than two linked sets can differ in,
    so more segments of linked sets are equal than there are spare fragments.
    """
    needed = (100 - percent) * 2 * largest // (100 + percent) + 1
    return needed + needed // 4, needed // 4


def segment_signatures(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Keys of a set's segments, and how many of them any set that it is linked with has too.

    An empty segment is no useful key. Empty ones are left out unless a set has more
    of them than there are spare fragments: if only they were equal in two linked
    sets, both sets would have that many. A linked set with fewer leaves its own out.
    """
    sums = np.zeros(len(shingles) + 1, dtype=np.uint64)
    np.cumsum(mix(shingles + np.uint64(1)), out=sums[1:])
    keys, least = [], len(shingles) + 1
    own = bisect_right(_CLASSES, len(shingles)) - 1
    for size_class in range(own, bisect_right(_CLASSES, len(shingles) * 100 // percent)):
        count, spare = fragment_count(_CLASSES[size_class + 1] - 1, percent)
        part = ((shingles >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        held = np.bincount(part.astype(np.int64), minlength=count)
        ends = np.cumsum(held)
        place = mix(np.arange(count, dtype=np.uint64) + np.uint64(size_class << 40))
        key = mix((sums[ends] - sums[ends - held]) ^ place)
        empty = np.count_nonzero(held == 0)
        keys.append(key[held > 0] if empty <= spare else key)
        least = min(least, spare + 1 - min(empty, spare))
    return np.concatenate(keys), least


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit name of a set; equal sets have equal names."""
    total = np.array([mix(shingles + np.uint64(1)).sum(dtype=np.uint64)])
    return int(mix(total).view(np.int64)[0])


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose n-grams take little memory."""
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _long_lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    flat = np.concatenate(arrays) if arrays else np.empty(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def summarise_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document its set's key and size, and how many segment keys any linked set has too."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            keys, sizes, least = [], [], []
            for hashes, _ in text_words(batch.column(1)):
                shingles = shingle_set(hashes, words)
                sizes.append(len(shingles))
                keys.append(set_key(shingles) if len(shingles) else None)
                least.append(segment_signatures(shingles, percent)[1] if len(shingles) else 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(least, pa.int32())],
                ["doc_id", "set_key", "n_shingles", "least_shared"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(summarise, _SUMMARY)


def set_signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The keys of each set's segments; a task gives those of equal sets once.

    They take more room than the texts, so they are computed where they are shuffled and not stored.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in _small(batches):
            keys, signatures = [], []
            for hashes, _ in text_words(batch.column(0)):
                shingles = shingle_set(hashes, words)
                key = set_key(shingles) if len(shingles) else None
                if key is None or key in met:
                    continue
                if len(met) >= REMEMBERED_SETS:
                    met.clear()
                met.add(key)
                keys.append(key)
                signatures.append(segment_signatures(shingles, percent)[0])
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), _long_lists(signatures)],
                                             ["set_key", "signatures"])

    return docs.select("text").mapInArrow(sign, _SIGNATURES)


def set_segments(docs: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """The n-grams of each document (doc_id, text), cut into 2**depth fragments.

    Most documents whose doc_id is not in ``chosen`` are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            ids, keys, sizes, depths, parts, rows = [], [], [], [], [], []
            for doc, (hashes, _) in zip(batch.column(0).to_pylist(), text_words(batch.column(1)), strict=True):
                shingles = shingle_set(hashes, words)
                if not len(shingles):
                    continue
                key = set_key(shingles)
                depth = max(0, (len(shingles) - 1).bit_length() - STORED_FRAGMENT.bit_length() + 1)
                edges = np.searchsorted(shingles >> np.uint64(1), np.arange(1, 1 << depth, dtype=np.uint64)
                                        << np.uint64(63 - depth))
                for part, segment in enumerate(np.split(shingles, edges)):
                    ids.append(doc)
                    keys.append(key)
                    sizes.append(len(shingles))
                    depths.append(depth)
                    parts.append(part)
                    rows.append(segment)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(depths, pa.int32()), pa.array(parts, pa.int32()), _long_lists(rows)],
                ["doc_id", "set_key", "n_shingles", "depth", "part", "shingles"])

    return map_held_rows(docs.select("doc_id", "text"), chosen.select("doc_id"), cut, _SEGMENTS)


def _can_link(percent: int) -> Column:
    """Whether sets a and b may reach the threshold, from what they have in common with one centre.

    No n-gram of ``own`` is in any other set, and one set has at least as many more
    n-grams of the centre as the difference of their overlaps with it.
    """
    nearer = F.col("a.with_centre") - F.col("b.with_centre")
    common = F.least(F.col("a.n") - F.col("a.own") - F.greatest(nearer, F.lit(0)),
                     F.col("b.n") - F.col("b.own") - F.greatest(-nearer, F.lit(0)))
    return _is_similar(F.col("a.n"), F.col("b.n"), common, percent)


def _is_similar(size: Column, other: Column, common: Column, percent: int) -> Column:
    return 100 * common >= percent * (size + other - common)


def _overlaps(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """The pairs (a, b with sizes and depths) with the number of n-grams they have in common."""
    parts = (pairs.withColumn("finer", F.greatest("a_depth", "b_depth"))
             .withColumn("part", F.explode(F.expr("sequence(0, shiftleft(1, finer) - 1)")))
             .withColumn("a_part", F.expr("shiftright(part, finer - a_depth)"))
             .withColumn("b_part", F.expr("shiftright(part, finer - b_depth)")))
    for side in "ab":
        own = segments.select(F.col("set_key").alias(side), F.col("part").alias(f"{side}_part"),
                              F.col("shingles").alias(f"{side}_shingles"))
        parts = parts.join(own, [side, f"{side}_part"])
    return (parts.select("a", "b", "a_n", "b_n", "part",
                         F.size(F.array_intersect("a_shingles", "b_shingles")).alias("common"))
            .groupBy("a", "b", "a_n", "b_n", "part").agg(F.max("common").alias("common"))
            .groupBy("a", "b", "a_n", "b_n").agg(F.sum("common").alias("common")))


def _links(overlaps: DataFrame, percent: int) -> DataFrame:
    return overlaps.where(_is_similar(F.col("a_n"), F.col("b_n"), F.col("common"), percent)).select("a", "b")


def _pair_columns() -> list[Column]:
    return [F.col(f"{side}.{name}").alias(alias) for side in "ab"
            for name, alias in (("set_key", side), ("n", f"{side}_n"), ("depth", f"{side}_depth"))]


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose n-gram sets reach a Jaccard similarity of ``percent``.

    ``docs`` has doc_id and text; other columns are ignored. Words are runs of
    characters other than ASCII white space, with A-Z in lower case; a text of
    fewer than ``words`` words is one n-gram. Returns one row per input row:
    ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``, the
    smallest doc_id reachable over links, its own included. A null, empty or
    blank text has an empty set and no links. Repeated rows are returned as
    often as they come. A row without doc_id has no component of its own.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summary = stored(summarise_sets(texts, words, percent), "sets")

    # Segments that at least two different sets have, and sets with enough of them to be linked.
    by_key = Window.partitionBy("signature")
    shared = stored(
        set_signatures(texts, words, percent).select("set_key", F.explode("signatures").alias("signature"))
        .withColumns({"first": F.min("set_key").over(by_key), "last": F.max("set_key").over(by_key)})
        .where("first < last").select("signature", "set_key").distinct(), "segments")
    counts = shared.groupBy("set_key").agg(F.count("*").alias("shared"))
    sizes = summary.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.min("least_shared").alias("least"))
    candidates = stored(sizes.join(counts, "set_key").where("shared >= least").select(
        "set_key", "doc_id", (F.col("shared") - F.col("least") + 1).alias("first_keys")), "candidates")
    # Few documents are candidates; the texts of others stay where they are.
    chosen = candidates.select("doc_id", "set_key")
    segments = stored(set_segments(texts, chosen, words).join(chosen, ["doc_id", "set_key"], "left_semi")
                      .drop("doc_id"), "shingles")

    # N-grams that no other candidate has lower the best similarity a set can reach.
    own = (segments.select("set_key", F.explode("shingles").alias("shingle"))
           .groupBy("shingle").agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("last"))
           .where("set_key = last").groupBy("set_key").agg(F.count("*").alias("own")))
    sets = (segments.where("part = 0").groupBy("set_key")
            .agg(F.max("n_shingles").alias("n"), F.max("depth").alias("depth"))
            .join(own, "set_key", "left").fillna(0, "own")
            .where(100 * (F.col("n") - F.col("own")) >= percent * F.col("n")))
    centre = F.min(F.struct("own", "set_key", "n", "depth")).over(by_key)
    # Linked sets have at least ``least`` keys in common, so the first of those is early in both.
    place = F.row_number().over(Window.partitionBy("set_key").orderBy("signature"))
    early = (shared.withColumn("place", place).join(candidates.select("set_key", "first_keys"), "set_key")
             .where("place <= first_keys").select("signature", "set_key"))
    members = stored(early.join(sets, "set_key").withColumn("centre", centre), "members")

    # Each set against the set with the fewest n-grams of its own among those it shares a segment with.
    stars = (members.select(F.struct("set_key", "n", "depth").alias("a"), F.col("centre").alias("b"))
             .where("a.set_key != b.set_key").select(*_pair_columns()).distinct())
    overlaps = stored(_overlaps(stars, segments), "overlaps")
    groups = stored(connected_components(_links(overlaps, percent)), "groups")

    # Sets that share a segment and are still in different groups.
    apart = (members.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
             .withColumn("component", F.coalesce("component", "set_key"))
             .withColumns({"first": F.min("component").over(by_key), "last": F.max("component").over(by_key)})
             .where("first < last and set_key != centre.set_key")
             .withColumn("b", F.col("centre.set_key")))
    apart = stored(apart.join(overlaps.select(F.col("a").alias("set_key"), "b", F.col("common").alias("with_centre")),
                              ["set_key", "b"]).drop("b", "centre", "first", "last"), "apart")
    # A pair is taken at its first common key, as far as the first keys of both tell.
    heads = apart.groupBy("set_key").agg(F.slice(F.sort_array(F.collect_list("signature")), 1, FIRST_KEYS).alias("heads"))
    apart = apart.join(heads, "set_key")
    earlier = F.array_min(F.array_intersect("a.heads", "b.heads")) < F.col("a.signature")
    rest = (apart.alias("a").join(apart.alias("b"), (F.col("a.signature") == F.col("b.signature"))
                                  & (F.col("a.set_key") < F.col("b.set_key"))
                                  & (F.col("a.component") != F.col("b.component")) & _can_link(percent)
                                  & ~F.coalesce(earlier, F.lit(False)))
            .select(*_pair_columns()).distinct())
    links = _links(overlaps, percent).union(_links(_overlaps(rest, segments), percent))
    groups = connected_components(links)

    classes = (summary.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
               .join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
               .withColumn("component", F.coalesce("component", "set_key")))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(smallest, "component").select("set_key", "component_id")
    return (summary.select("doc_id", "set_key", "n_shingles").join(classes, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
