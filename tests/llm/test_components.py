"""Connected components of made-up graphs."""

from __future__ import annotations

import random

from qualitas.llm.components import components
from qualitas.llm.staging import Staging


def _smallest_reachable(edges):
    name = {x: x for edge in edges for x in edge if edge[0] != edge[1]}
    for _ in name:
        for a, b in edges:
            if a != b:
                name[a] = name[b] = min(name[a], name[b])
    return name


def test_every_node_has_the_smallest_it_reaches(spark):
    pick = random.Random(5)
    chain = list(range(100, 140))
    pick.shuffle(chain)
    edges = [*zip(chain, chain[1:], strict=False), *((200, 201 + i) for i in range(30)), *((300 + i, 340) for i in range(30)), (400, 400)]
    edges += [(pick.randrange(500, 560), pick.randrange(500, 560)) for _ in range(45)]
    rows = components(Staging(spark, "test"), spark.createDataFrame(edges, "a long, b long"), "graph").collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == _smallest_reachable(edges)


def test_nodes_linked_to_their_smallest_need_no_round(spark):
    """Each round shuffles all edges several times, and the driver keeps a record of every task."""
    stage = Staging(spark, "test")
    edges = spark.createDataFrame([(2, 1), (1, 3), (9, 5)], "a long, b long")
    rows = components(stage, edges, "graph").collect()
    assert sorted(map(tuple, rows)) == [(1, 1), (2, 1), (3, 1), (5, 5), (9, 5)]
    assert stage._made == {"graph0"}


def test_graph_without_edges(spark):
    assert components(Staging(spark, "test"), spark.createDataFrame([], "a long, b long"), "graph").collect() == []
