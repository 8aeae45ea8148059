"""Whitening, window packing and clustering against plain computations over small made-up rows."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from sluice.llm.centroid_clusters import cluster_vectors
from sluice.llm.packing import assemble
from sluice.llm.token_ids import tokenizer_file
from sluice.llm.whitening import leading_eigenvectors, whiten
from sluice.llm.window_packing import best_fit_decreasing, fill_windows

VECTORS = "vec_id long, embedding array<float>, component int, cluster string"  # the last two clash


def _vectors(spark, width: int, count: int = 300, seed: int = 3):
    """Vectors with copies, equal ids, a null id and ones that can't be used."""
    rng = np.random.default_rng(seed)
    good = (rng.normal(size=(count, width)) * np.linspace(0.2, 1.5, width)).astype(np.float32).tolist()
    rows = [(i, v) for i, v in enumerate(good)]
    rows += [(count + i, good[0]) for i in range(40)] + [(5, good[5]), (None, good[7])]
    odd = [(900, None), (901, [float("nan")] * width), (902, [1.0] * (width - 1) + [float("inf")]),
           (903, [None] + [1.0] * (width - 1)), (904, [])]
    frame = spark.createDataFrame([(*row, 7, "x") for row in rows + odd], VECTORS)
    return frame, rows


@pytest.mark.parametrize("kind", ["random", "diagonal", "equal values", "rank one", "zero"])
@pytest.mark.parametrize("size", [1, 2, 3, 30])
def test_eigenvectors_of_any_symmetric_matrix(kind, size):
    rng = np.random.default_rng(size)
    a = rng.normal(size=(size, size))
    matrix = {"random": a @ a.T, "diagonal": np.diag(rng.integers(0, 3, size)).astype(float),
              "equal values": np.eye(size) * 2.5, "rank one": np.outer(a[0], a[0]), "zero": a * 0}[kind]
    count = min(4, size)
    values, vectors = leading_eigenvectors(matrix, count)
    scale = max(1.0, abs(matrix).max())
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:count], abs=1e-12 * scale)
    assert abs(matrix @ vectors - vectors * values).max() < 1e-12 * scale
    assert vectors.T @ vectors == pytest.approx(np.eye(count), abs=1e-12)


def test_whitened_vectors_equal_a_direct_decomposition(spark):
    frame, rows = _vectors(spark, width=6)
    got = whiten(frame).toPandas()
    x = np.floor(256 * np.array([v for _, v in rows], dtype=np.float64)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    centred = distinct - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    expected = ((x - total / n) @ axes) / np.sqrt(values)
    assert len(got) == 4 * len(rows) and (got["n"] == n).all()
    for component in range(4):
        own = got[got["component"] == component + 1]
        by_id = dict(zip(own["vec_id"], own["whitened"], strict=True))
        direct = {i: e for (i, _), e in zip(rows, expected[:, component], strict=True) if i is not None}
        sign = np.sign(by_id[0] * direct[0])
        assert all(by_id[i] * sign == pytest.approx(e, abs=1e-9) for i, e in direct.items())
        assert own["explained"].iloc[0] == pytest.approx(values[component] / np.trace(centred.T @ centred / n))
    deviations = Counter(((n * x - total) ** 2).sum(axis=1).tolist())
    assert Counter(got[got["component"] == 1]["deviation"].tolist()) == deviations
    assert got["identity_error"].max() < 1e-9


def test_whitening_without_variance_or_rows(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0])], "vec_id long, embedding array<double>")
    assert whiten(one).count() == 0
    assert whiten(one.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(4)], "vec_id long, embedding array<double>")
    assert {r.component for r in whiten(line).collect()} == {1}  # the second one has no variance


def test_deviations_beyond_64_bits_are_null(spark):
    huge = spark.createDataFrame([(1, [1e8, 0.0]), (2, [-1e8, 3.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert {r.deviation for r in whiten(huge).where("vec_id < 3").collect()} == {None}


def _rooms_one_by_one(pieces: dict[int, int], limit: int) -> list[int]:
    rooms: list[int] = []
    for length in sorted((p for p, n in pieces.items() for _ in range(n)), reverse=True):
        fits = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits)[1]] -= length
        else:
            rooms.append(limit - length)
    return sorted(rooms)


def test_the_plan_equals_best_fit_piece_by_piece():
    rng = random.Random(5)
    for _ in range(200):
        limit = rng.choice([1, 2, 7, 16, 50])
        pieces = {rng.randint(1, limit): rng.randint(1, 25) for _ in range(rng.randint(1, 10))}
        filled: dict[int, int] = {}
        places = []
        plan = best_fit_decreasing(pieces, limit)
        for length, count in pieces.items():
            own = [p for p in plan if p.length == length]
            for place, following in zip(own, own[1:] + [None], strict=True):
                until = following.first_rank if following else count
                for nth in range(until - place.first_rank):
                    places.append((place.first_window + nth // place.each, place.offset + nth % place.each * length, length))
        for window, offset, length in sorted(places):
            assert filled.get(window, 0) == offset
            filled[window] = offset + length
        assert len(places) == sum(pieces.values())
        assert sorted(limit - f for f in filled.values()) == _rooms_one_by_one(pieces, limit)


TEXTS = [None, "", "A river runs.", "A river runs.", "water " * 700, "x" * 5000, "deux  espaces \n et   plus", "é漢字🐟 " * 90]


def test_windows_hold_every_id_once(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    rows = [(i, text, 1) for i, text in enumerate(TEXTS)] + [(2, TEXTS[2], 1), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    placed = fill_windows(docs, path, limit=256, keep_ids=True).cache()
    pieces = placed.toPandas()
    library = Tokenizer.from_file(path)
    ids = [library.encode(text or "", add_special_tokens=False).ids + [1] for _, text, _ in rows]
    assert pieces["length"].sum() == sum(map(len, ids))
    for (doc, _, _), own in zip(rows, ids, strict=True):
        found = pieces[pieces["doc_id"].isna() if doc is None else pieces["doc_id"] == doc].sort_values("start")
        if doc != 2:  # two equal rows have this id
            assert [i for part in found["ids"] for i in part] == own
        assert set(found["doc_tokens"]) == {len(own)}
        assert list(found["length"])[:-1] == [256] * (len(own) // 256 if len(own) % 256 else len(own) // 256 - 1) or doc == 2
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(np.array(piece.ids, "<u4").tobytes())
    windows = {r.sequence_id: r.ids for r in assemble(placed).collect()}
    for piece in pieces.itertuples():
        assert windows[piece.sequence_id][piece.offset:piece.offset + piece.length] == list(piece.ids)
    assert max(map(len, windows.values())) <= 256
    assert fill_windows(docs.limit(0), path).count() == 0


def _plain_clusters(rows, clusters: int, rounds: int):
    x = np.floor(64 * np.array([v for _, v in rows], dtype=np.float64)).astype(np.int64)
    seeds = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v.tolist()) for (i, _), v in zip(rows, x, strict=True)
                   if i is not None)
    centroids = np.array([v for _, v in seeds[:clusters]])
    for step in range(rounds + 1):
        squared = ((x[:, None] - centroids) ** 2).sum(axis=2)
        nearest = squared.argmin(axis=1)
        for c in range(len(centroids) if step < rounds else 0):
            if (nearest == c).any():
                centroids[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    return nearest, squared.min(axis=1), centroids


@pytest.mark.parametrize("clusters,rounds", [(16, 3), (5, 6), (1, 1), (4, 0)])
def test_clusters_equal_full_rescans(spark, clusters, rounds):
    frame, rows = _vectors(spark, width=4, seed=clusters)
    nearest, distance, centroids = _plain_clusters(rows, clusters, rounds)
    got = cluster_vectors(frame, clusters, rounds, width=4).toPandas()
    key = [-1 if i is None else i for i, _ in rows]
    assert Counter(zip(got["vec_id"].fillna(-1).astype(int), got["cluster"], got["distance"], strict=True)) == \
        Counter(zip(key, nearest.tolist(), distance.tolist(), strict=True))
    assert set(got["inertia"]) == {distance.sum()}
    for row in got.drop_duplicates("cluster").itertuples():
        assert row.cluster_inertia == distance[nearest == row.cluster].sum()
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[row.cluster])).encode()).hexdigest()


def test_clusters_of_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.0, 1.0]), (2, [5.0, 5.0])], "vec_id long, embedding array<double>")
    assert {r.distance for r in cluster_vectors(frame, width=2).collect()} == {0}
    assert cluster_vectors(frame, width=3).count() == 0
