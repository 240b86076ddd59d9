"""Clustering and near-duplicate vectors against direct computations on small made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from qualitas.llm import centroid_clusters, embedding_duplicates
from qualitas.llm.vector_search import whole_numbers

VECTORS = "vec_id long, embedding array<double>, label int, _row string, size long"


def _lloyd(vectors: dict[int, list[int]], clusters: int, rounds: int):
    order = sorted(vectors, key=lambda v: hashlib.sha256(f"3:{v}".encode()).hexdigest())
    centres = [list(vectors[v]) for v in order[:clusters]]

    def nearest():
        return {v: min((sum((a - b) ** 2 for a, b in zip(x, c, strict=True)), i) for i, c in enumerate(centres)) for v, x in vectors.items()}

    for _ in range(rounds):
        groups: dict[int, list] = {}
        for v, (_, c) in nearest().items():
            groups.setdefault(c, []).append(vectors[v])
        for c, members in groups.items():
            centres[c] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    found = nearest()
    sums = {c: sum(d for d, own in found.values() if own == c) for _, c in found.values()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {v: (c, d, sums[c], sum(sums.values()), digest[c]) for v, (d, c) in found.items()}


@pytest.mark.parametrize("size", [1, 1e-3, 1e5, 1e12])
def test_clusters_equal_plain_rounds(spark, size):
    rng = np.random.default_rng(3)
    points = np.round(rng.normal(size=(400, 5)) + rng.integers(0, 4, (400, 1)), 1) * size
    points[7] = points[8] = points[9]
    rows = [(i * 3, p) for i, p in enumerate(points.tolist())]
    whole = {i: [int(np.floor(1024 * x)) for x in p] for i, p in rows}
    table = spark.createDataFrame([*rows, (5000, None), (5001, [1.0, None, 2.0, 3.0, 4.0]), (5002, [float("nan")] * 5)], "vec_id long, e array<double>")
    vectors = table.select("vec_id", whole_numbers(table["e"], scale=1024).alias("vector"))
    found = {r[0]: tuple(r[1:]) for r in centroid_clusters.cluster_vectors(spark, vectors, clusters=8, rounds=10).collect()}
    want = _lloyd(whole, 8, 10)
    short = {v: tuple(None if isinstance(f, int) and f >= 1 << 63 else f for f in facts) for v, facts in want.items()}
    if size < 1e12:
        assert found == short
    else:  # distances beyond 64 bits have no value, and neither have their sums
        assert {v: (f[0], f[4]) for v, f in found.items()} == {v: (f[0], f[4]) for v, f in want.items()}


def test_a_far_vector_does_not_blur_the_others(spark):
    points = [[float(i % 7), float(i % 5)] for i in range(60)] + [[3.0e38, -3.0e38]]
    table = spark.createDataFrame(list(enumerate(points)), "vec_id long, vector array<double>")
    found = {r[0]: (r[1], r[5]) for r in centroid_clusters.cluster_vectors(spark, table, clusters=4, rounds=5).collect()}
    want = _lloyd({i: [int(x) for x in p] for i, p in enumerate(points)}, 4, 5)
    assert found == {v: (f[0], f[4]) for v, f in want.items()}


def test_clusters_of_few_or_no_vectors(spark):
    one = spark.createDataFrame([(1, [2.0, 3.0]), (2, None)], "vec_id long, vector array<double>")
    assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in centroid_clusters.cluster_vectors(spark, one).collect()] == [(1, 0, 0, 0)]
    assert centroid_clusters.cluster_vectors(spark, one.filter("vec_id = 2")).count() == 0


def _all_pairs(rows, threshold):
    """Links and smallest reachable identifier, comparing every pair."""
    usable = [(v, np.array(x), label) for v, x, label in rows if x is not None and label is not None and any(x) and np.isfinite(x).all()]
    links, name = {v: 0 for v, *_ in rows}, {v: v for v, *_ in rows}
    for i, (a, x, label) in enumerate(usable):
        for b, y, other in usable[:i]:
            if label == other and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold:
                links[a], links[b] = links[a] + 1, links[b] + 1
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = {v: new if n == old else n for v, n in name.items()}
    return {v: (links[v], name[v], name[v] == v) for v in links}


def _made_up_vectors():
    """Noise, copies that are scaled, a chain, and groups of close copies of two sizes."""
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(150, 16))
    groups = [centre + 0.02 * rng.normal(size=(count, 16)) for centre, count in zip(rng.normal(size=(4, 16)), (90, 40, 3, 2), strict=True)]
    wide = rng.normal(size=16) + 0.25 * rng.normal(size=(60, 16))
    angles = np.arange(20) * 0.3
    chain = np.stack([np.cos(angles), np.sin(angles)] + [np.zeros(20)] * 14, axis=1)
    points = np.concatenate([rows, 3 * rows[:5], *groups, wide, chain])
    labels = np.where(np.arange(len(points)) % 11 == 0, 2, 1)
    order = rng.permutation(len(points))
    return [(int(n), p.tolist(), int(label)) for n, p, label in zip(order, points, labels, strict=True)]


def test_linked_vectors_match_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "LIST_ROWS", 40)
    monkeypatch.setattr(embedding_duplicates, "TILE", 30)
    rows = _made_up_vectors()
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("inf")] * 16, 1), (903, rows[0][1], None), (904, rows[0][1][:3], 1), (905, [], 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], VECTORS)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_duplicates.link_vectors(spark, table, reach=1.0).collect()}
    want = _all_pairs(rows, 0.93)
    assert found == want
    assert max(n for n, *_ in want.values()) > 80

    usual = {r.vec_id: r.n_links for r in embedding_duplicates.link_vectors(spark, table).collect()}
    assert sum(usual.values()) > 0.99 * sum(n for n, *_ in want.values())


def test_repeated_rows_and_tables_without_vectors(spark):
    twice = spark.createDataFrame([(4, [1.0, 2.0], 1, "x", 1)] * 2 + [(None, [1.0, 2.0], 1, "x", 1), (3, [2.0, 4.0], 1, "x", 1)], VECTORS)
    rows = sorted(map(tuple, embedding_duplicates.link_vectors(spark, twice).collect()), key=str)
    assert rows == [(3, 2, 3, True), (4, 2, 3, False), (4, 2, 3, False), (None, 0, None, True)]
    nothing = spark.createDataFrame([(4, None, 1, "x", 1)], VECTORS)
    assert list(map(tuple, embedding_duplicates.link_vectors(spark, nothing).collect())) == [(4, 0, 4, True)]
    assert embedding_duplicates.link_vectors(spark, nothing.limit(0)).count() == 0
