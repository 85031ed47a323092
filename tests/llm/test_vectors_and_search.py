"""Neighbours, clusters and ranked search against plain Python on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm.centroids import cluster_vectors, nearest_centroid
from encore.llm.neighbour_graph import build_graph, nearest_neighbours
from encore.llm.ranked_search import best_documents

VECTORS = "vec_id long, embedding array<float>, id string, node int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], VECTORS)


def random_vectors(n: int, dims: int, seed: int = 1) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(n, dims)).astype(np.float32)


@pytest.fixture(scope="module")
def odd_vectors() -> list[tuple]:
    """300 invented vectors of different lengths and norms, a third of them copies, and rows that take no part."""
    x = random_vectors(200, 6) * np.linspace(0.5, 3, 200, dtype=np.float32)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200 + i, x[7].tolist()) for i in range(100)]
    nan, inf = float("nan"), float("inf")
    return [*rows, (400, None), (420, [0.0] * 6), (440, [1.0, None] * 3), (460, [nan] * 6), (480, [inf] * 6), (500, [])]


def neighbours_by_hand(rows, k):
    whole = {i: v for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = []
    for q in (i for i in whole if i % 20 == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scored[:k])]
    return sorted(out)


def test_neighbours_with_copies_and_odd_rows(spark, odd_vectors):
    found = sorted(map(tuple, nearest_neighbours(table(spark, odd_vectors), F.col("id") % 20 == 0).collect()))
    want = neighbours_by_hand(odd_vectors, 20)
    assert [r[:2] for r in found] == [r[:2] for r in want]
    same = sum(a[2] == b[2] and math.isclose(a[3], b[3], rel_tol=1e-12) for a, b in zip(found, want))
    assert same >= 0.99 * len(want)


def test_neighbours_in_tiny_tables(spark, odd_vectors):
    assert nearest_neighbours(table(spark, []), F.col("id") % 20 == 0).count() == 0
    few = odd_vectors[:5]
    found = sorted(map(tuple, nearest_neighbours(table(spark, few), F.col("id") % 20 == 0).collect()))
    assert [r[:3] for r in found] == [r[:3] for r in neighbours_by_hand(few, 20)]


def test_recall_on_vectors_without_structure(spark):
    x = random_vectors(3000, 32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = nearest_neighbours(table(spark, [(i, v.tolist()) for i, v in enumerate(x)]), F.col("id") % 20 == 0).collect()
    score = x[::20] @ x.T
    score[np.arange(150), np.arange(0, 3000, 20)] = -9
    exact = {(q * 20, int(i)) for q, row in enumerate(np.argsort(-score, axis=1)[:, :20]) for i in row}
    assert len(exact & {(r.query_id, r.id) for r in found}) >= 0.95 * len(exact)


def test_search_for_centroids_finds_the_nearest():
    points = np.random.default_rng(2).integers(-9, 9, (2000, 3))
    centroids = np.concatenate([points[:9], points[:2], [[99, 99, 99]]])  # with repeated and far ones
    number, distance = nearest_centroid(points, centroids)
    every = np.square(points[:, None] - centroids[None]).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_clusters_match_exact_kmeans(spark, odd_vectors):
    rows = [(i, [math.floor(1024 * x) for x in v]) for i, v in odd_vectors if i < 300 or i == 420]
    centroids = [v for _, v in sorted(rows, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:8]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(10):
        own = [nearest(v)[1] for _, v in rows]
        for j in set(own):
            members = [v for (_, v), o in zip(rows, own) if o == j]
            centroids[j] = [sum(part) // len(members) for part in zip(*members)]
    last = [nearest(v) for _, v in rows]
    inertia = Counter()
    for distance, j in last:
        inertia[j] += distance
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    want = [(i, j, d, inertia[j], inertia.total(), names[j]) for (i, _), (d, j) in zip(rows, last)]
    assert sorted(map(tuple, cluster_vectors(table(spark, odd_vectors), dims=6).collect())) == want


def test_clusters_without_vectors(spark):
    assert cluster_vectors(table(spark, [(1, None), (2, [1.0])])).count() == 0


def ranks_by_hand(docs, queries, k):
    lower = {c: c + 32 for c in range(65, 91)}

    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower)))

    held = [(i, terms(t)) for i, t in docs if terms(t)]
    count, length = len(held), sum(t.total() for _, t in held)
    out = []
    for query, text in queries:
        scored = []
        for i, own in held:
            m = 25 + (75 * own.total() * count) // length
            score = 0
            for term, times in terms(text).items():
                df = sum(term in t for _, t in held)
                if own[term]:
                    weight = math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1)))
                    score += times * weight * (10**9 * own[term] // (1000 * own[term] + 8 * m))
            if score:
                scored.append((-score, i))
        out += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(out)


def test_ranked_search_matches_full_scoring(spark):
    rng = random.Random(5)
    vocabulary = ["Öl", "ÖL", "The", "the", "a1", "x", "café", *(f"w{i}" for i in range(60))]

    def text(n: int) -> str:
        return rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, [9, 3, 9, 9, *[1] * 63], k=n))

    docs = [(i, text(rng.randint(1, 60))) for i in range(700)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "?!"), (2003, text(20_000))]
    queries = [(i, text(rng.randint(1, 12))) for i in range(25)] + [(30, None), (31, "missing"), (32, docs[3][1])]
    asked = spark.createDataFrame([(i, t, "z") for i, t in [*queries, queries[0]]], "item_id long, text string, doc_id string")
    found = best_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), asked)
    assert sorted(map(tuple, found.collect())) == ranks_by_hand(docs, queries, 10)


def test_ranked_search_without_documents(spark, no_documents):
    asked = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert best_documents(no_documents, asked).count() == 0
    assert best_documents(asked.withColumnRenamed("item_id", "doc_id"), asked.limit(0)).count() == 0


def test_estimated_sizes_do_not_grow_from_round_to_round(spark):
    nodes = spark.createDataFrame(list(enumerate(random_vectors(600, 8).tolist())), "node long, vector array<float>")
    plan = build_graph(nodes, 8)._jdf.queryExecution().optimizedPlan()
    assert int(plan.stats().sizeInBytes()) < 2**63
