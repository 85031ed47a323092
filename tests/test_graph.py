"""Connected components against a union-find over small made-up graphs."""

from __future__ import annotations

import random

from encore.operators import graph
from encore.operators.graph import connected_components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randint(1, 400), rng.randint(1, 400)) for _ in range(300)]
    # A long chain, a star around one hub, repeated edges and a self loop.
    edges += [(1000 + i, 1001 + i) for i in range(60)]
    edges += [(2000, 2001 + i) for i in range(50)]
    edges += [(5, 6), (6, 5), (5, 6), (7, 7)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component_id"] for r in connected_components(df).collect()}
    want = _union_find([(a, b) for a, b in edges if a != b])
    assert got == want


def test_edges_are_dealt_out_by_their_number_and_a_hub_is_not_sorted(spark, monkeypatch):
    monkeypatch.setattr(graph, "TASK_EDGES", 100)
    plans, write = [], graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df: (plans.append(df._jdf.queryExecution().executedPlan().toString()), write(df))[1])
    hub = spark.range(1, 1000).selectExpr("1000 as src", "id as dst")
    assert {tuple(r) for r in connected_components(hub).collect()} == {(n, 1) for n in range(1, 1001)}
    rounds = plans[1:]
    assert all("hashpartitioning(src" in plan and ", 10), REPARTITION_BY_NUM" in plan for plan in rounds)
    assert not any("SortMergeJoin" in plan for plan in rounds)
