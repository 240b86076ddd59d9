"""Mixed sources against targets computed directly. All texts are made up."""

from __future__ import annotations

import numpy as np

from qualitas.llm.mixing import mix_documents, sample_copies


def _targets(sizes: dict, cycle=(5, 2, 1), most=3):
    """Share all words by weight; whoever is above the limit gets it, and the rest is shared again."""
    weight = {s: cycle[i % len(cycle)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, total, found = dict(weight), float(sum(sizes.values())), {}
    while left:
        share = {s: total * w / sum(left.values()) for s, w in left.items()}
        full = [s for s in left if share[s] > most * sizes[s]]
        if not full:
            return found | share
        for s in full:
            found[s] = most * sizes[s]
            total -= found[s]
            del left[s]
    return found


def test_random_sources_come_near_their_targets(spark):
    rng = np.random.default_rng(9)
    rows, sizes = [], {}
    for source, count, mean in [("a", 400, 20), ("b", 30, 200), ("é", 5, 10), (None, 300, 5), ("c", 1, 100), ("d", 3, 900), ("e", 200, 30)]:
        for size in rng.geometric(1 / mean, count).tolist():
            rows.append((len(rows), "w " * size, source, "x", 1))
            sizes[source] = sizes.get(source, 0) + size
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, _id string, copies int")
    found = sample_copies(spark, table).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(rows)))
    want = _targets(sizes)
    for source, target in want.items():
        mine = [r for r in found if r.source == source]
        assert all(abs(r.target - target) < 1e-6 * target and r.source_size == sizes[source] and 0 <= r.copies <= 3 for r in mine)
        taken, longest = sum(r.size * r.copies for r in mine), max(r.size for r in mine)
        assert abs(taken - target) <= max(0.02 * target, longest / 2 + 1), (source, taken, target)
    mixed = mix_documents(spark, table)
    assert mixed.columns == table.columns and mixed.count() == sum(r.copies for r in found)


def test_a_single_document_is_taken_as_often_as_comes_nearest(spark):
    for others, copies in ((65, 1), (3, 1), (400, 3)):
        rows = [(1, "w " * others, "a"), (2, "w " * 100, "b")]
        found = {r.doc_id: r for r in sample_copies(spark, spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
        assert abs(found[2].copies * 100 - found[2].target) <= 50 and found[2].copies <= copies
