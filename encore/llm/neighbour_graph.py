"""Approximate nearest neighbours by inner product, over a graph built with NN-descent.

Every distinct vector is a node. Nodes start with the best neighbours of two small
random groups. Round by round, a node's neighbours, and the nodes that have it as a
neighbour, are introduced to each other and keep whoever is nearer than those they
know, until few lists change. A query then walks the graph: it looks at the
neighbours of the nearest nodes it has found, again and again, until hardly any of
them leads nearer.

Nodes are dealt over blocks by hash. A block gets each vector it needs once, however
many of its lists hold it, and works on whole matrices.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.steps import finished
from encore.operators.ranking import top_per_group
from encore.sources.storage import forget_estimate

#: Neighbours that each node keeps.
NEIGHBOURS = 32
#: Nodes of a random group. Each node starts in two of them, so that links lead from group to group.
GROUP_NODES = 256
#: Lists that one block works on. With few to a block, nearly every list brings vectors of its own,
#: so what a vector costs to send is the same in small and large tables.
BLOCK_LISTS = 256
#: The graph, or a search, is done once a smaller share of its links is new, or after so many rounds.
FEW_NEW, MOST_ROUNDS = 0.03, 15
#: Nearest nodes that a query keeps while it walks, and queries that one block serves.
KEPT, BLOCK_QUERIES = 128, 16

_LINK = "node long, neighbour long, score float"


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    size = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(size), size.max(initial=0)), np.float32)
    out[np.arange(out.shape[1]) < size[:, None]] = vectors.flatten().to_numpy()
    return out


def _nearest(node: np.ndarray, neighbour: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each node's k best links, each neighbour once."""
    order = np.lexsort((neighbour, -score, node))
    node, neighbour = node[order], neighbour[order]
    pairs = np.lexsort((neighbour, node))
    again = (np.diff(node[pairs]) == 0) & (np.diff(neighbour[pairs]) == 0)
    keep = np.ones(len(order), bool)
    keep[pairs[1:][again]] = False
    order, node = order[keep], node[keep]
    first = np.searchsorted(node, node)
    return order[np.arange(len(order)) - first < k]


def _links(ids: np.ndarray, node: np.ndarray, neighbour: np.ndarray, score: np.ndarray) -> pa.Table:
    columns = [pa.array(ids[node]), pa.array(ids[neighbour]), pa.array(score, pa.float32())]
    return pa.Table.from_arrays(columns, ["node", "neighbour", "score"])


def _best_links(links: DataFrame, k: int) -> DataFrame:
    """Each node's k best links, each neighbour once; a link that was known before isn't new."""
    once = links.groupBy("node", "neighbour").agg(F.max("score").alias("score"), F.min("new").alias("new"))
    nearest = [F.desc("score"), F.asc("neighbour")]
    return top_per_group(once, ["node"], nearest, k, name="place", method="row_number").drop("place")


def _first_links(nodes: DataFrame, groups: int, k: int) -> DataFrame:
    """The best neighbours of each node within its random groups."""

    def compare(group: pa.Table) -> pa.Table:
        x, ids = _matrix(group["vector"]), group["node"].to_numpy()
        node, neighbour = np.nonzero(~np.eye(len(x), dtype=bool))
        score = (x @ x.T)[node, neighbour]
        best = _nearest(node, neighbour, score, k)
        return _links(ids, node[best], neighbour[best], score[best])

    def grouped(seed: int) -> DataFrame:
        group = F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(groups))
        return nodes.select("node", "vector", group.alias("group")).groupBy("group").applyInArrow(compare, _LINK)

    return _best_links(grouped(2).unionByName(grouped(3)).withColumn("new", F.lit(True)), k)


def _both_ways(links: DataFrame, k: int) -> DataFrame:
    """Each node's links, and up to k of those that lead to it, new ones first and otherwise at random."""
    back = links.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour"), "new")
    order = [F.desc("new"), F.xxhash64("node", "neighbour")]
    back = top_per_group(back, ["node"], order, k, name="place", method="row_number").drop("place")
    return links.select("node", "neighbour", "new").unionByName(back).groupBy("node", "neighbour").agg(F.max("new").alias("new"))


def _with_vectors(
    lists: DataFrame, nodes: DataFrame, blocks: int, work: Callable[[pa.Table, pa.Table], pa.Table]
) -> DataFrame:
    """``work`` on every block of lists and the nodes that its lists hold."""
    lists = lists.withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), F.lit(blocks)))
    held = lists.select(F.col("block").alias("to"), F.explode("members.neighbour").alias("node")).distinct().join(nodes, "node")
    return lists.groupBy("block").cogroup(held.groupBy("to")).applyInArrow(work, _LINK)


def _introduced(k: int):
    """Links between the members of each list, if nearer than the farthest that the member has."""

    def introduce(lists: pa.Table, held: pa.Table) -> pa.Table:
        order = np.argsort(held["node"].to_numpy())
        ids, x = held["node"].to_numpy()[order], _matrix(held["vector"])[order]
        farthest = held["farthest"].to_numpy()[order]
        members = lists["members"].combine_chunks()
        size = np.diff(members.offsets.to_numpy())
        inside = np.arange(size.max(initial=0)) < size[:, None]
        place, new = np.zeros(inside.shape, np.int64), np.zeros(inside.shape, bool)
        flat = members.flatten()
        place[inside] = np.searchsorted(ids, flat.field("neighbour").to_numpy())
        new[inside] = flat.field("new").to_numpy(zero_copy_only=False)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
        step = max(1, (4 << 20) // max(inside.shape[1], 1) ** 2)
        for at in range(0, len(size), step):
            own, fresh = place[at : at + step], new[at : at + step]
            score = x[own] @ x[own].transpose(0, 2, 1)
            worth = score > farthest[own][:, :, None]
            worth &= fresh[:, :, None] | fresh[:, None, :]
            worth &= inside[at : at + step, :, None] & inside[at : at + step, None, :]
            worth &= own[:, :, None] != own[:, None, :]
            row, a, b = np.nonzero(worth)
            links = own[row, a], own[row, b], score[row, a, b]
            best = _nearest(*links, k)
            found.append(tuple(part[best] for part in links))
        links = tuple(np.concatenate(part) for part in zip(*found, strict=True))
        best = _nearest(*links, k)
        return _links(ids, *(part[best] for part in links))

    return introduce


def build_graph(nodes: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(node, neighbour, score, new): for each node of (node, vector) about its k nearest others."""
    count = nodes.count()
    links = finished(_first_links(nodes, -(-count // GROUP_NODES) or 1, k))
    for _ in range(MOST_ROUNDS):
        lists = _both_ways(links, k).groupBy("node").agg(F.collect_list(F.struct("neighbour", "new")).alias("members"))
        farthest = F.when(F.count(F.lit(1)) < k, float("-inf")).otherwise(F.min("score")).cast("float")
        known = nodes.join(links.groupBy("node").agg(farthest.alias("farthest")), "node")
        proposed = _with_vectors(lists, known, -(-count // BLOCK_LISTS) or 1, _introduced(k))
        links = links.withColumn("new", F.lit(False)).unionByName(proposed.withColumn("new", F.lit(True)))
        links = forget_estimate(finished(_best_links(links, k)))
        if links.where("new").count() <= FEW_NEW * k * count:
            break
    return links


def _scored(kept: int):
    """The best links from each list's owner to its members."""

    def score(lists: pa.Table, held: pa.Table) -> pa.Table:
        order = np.argsort(held["node"].to_numpy())
        ids, x = held["node"].to_numpy()[order], _matrix(held["vector"])[order]
        members = lists["members"].combine_chunks()
        cut = members.offsets.to_numpy() - members.offsets[0].as_py()
        place = np.searchsorted(ids, members.flatten().field("neighbour").to_numpy())
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
        for own, a, b in zip(np.searchsorted(ids, lists["node"].to_numpy()), cut[:-1], cut[1:], strict=True):
            member = np.unique(place[a:b])
            scores = x[member] @ x[own]
            best = np.argsort(-scores, kind="stable")[:kept]
            found.append((np.full(len(best), own), member[best], scores[best]))
        return _links(ids, *(np.concatenate(part) for part in zip(*found, strict=True)))

    return score


def search_graph(nodes: DataFrame, links: DataFrame, queries: DataFrame, kept: int = KEPT) -> DataFrame:
    """(node, neighbour, score): about the ``kept`` nearest nodes of each node in ``queries``, itself included."""
    count = queries.count()
    ways = _both_ways(links, NEIGHBOURS).groupBy(F.col("node").alias("via"))
    ways = finished(ways.agg(F.collect_list(F.struct("neighbour")).alias("members")))
    near = finished(links.join(queries, "node", "left_semi").select("node", "neighbour", "score", F.lit(True).alias("new")))
    for _ in range(MOST_ROUNDS):
        ahead = near.where("new").select("node", F.col("neighbour").alias("via")).join(ways, "via").groupBy("node")
        own = F.array(F.struct(F.col("node").alias("neighbour")))
        lists = ahead.agg(F.flatten(F.collect_list("members")).alias("members")).select("node", F.concat("members", own).alias("members"))
        scored = _with_vectors(lists, nodes, -(-count // BLOCK_QUERIES) or 1, _scored(kept))
        scored = scored.withColumn("new", F.col("node") != F.col("neighbour"))
        near = forget_estimate(finished(_best_links(near.withColumn("new", F.lit(False)).unionByName(scored), kept)))
        if near.where("new").count() <= FEW_NEW * kept * count:
            break
    return near.select("node", "neighbour", "score")


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest other vectors found for each row where ``is_query`` holds, by largest inner product.

    ``is_query`` is an expression of ``id``. Columns: ``query_id``, ``rank``, ``id``
    and ``score``, the exact inner product in double precision. Equal scores go by
    ascending id. With fewer than ``k`` other vectors, all are listed.

    Vectors that are null, all zeros or hold a null or non-finite component take no
    part, nor do rows without an id. Equal vectors share one node and are all found.
    Of rows with one id, the smallest vector counts. Shorter vectors count as if they
    ended in zeros. Other columns don't matter.
    """
    vector = F.col(vector_col)
    if vectors.select(vector).schema[0].dataType.simpleString() != "array<float>":
        vector = vector.cast("array<double>")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    given = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    given = given.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    rows = finished(given.groupBy("id").agg(F.min("vector").alias("vector")))
    nodes = finished(rows.groupBy("vector").agg(F.min("id").alias("node")))
    members = finished(rows.join(nodes, "vector").select("node", "id"))
    asked = members.where(is_query).withColumnRenamed("id", "query_id")
    queries = finished(asked.select("node").distinct())
    near = search_graph(nodes, build_graph(nodes), queries)

    # A node's first k + 1 members are enough, since its members tie and a query is one of them at most.
    listed = top_per_group(members, ["node"], [F.asc("id")], k + 1, name="place", method="row_number")
    product = F.aggregate(
        F.zip_with("a", "b", lambda x, y: F.coalesce(x.cast("double") * y.cast("double"), F.lit(0.0))),
        F.lit(0.0), lambda total, x: total + x,
    )
    exact = (
        near.join(nodes.select("node", F.col("vector").alias("a")), "node")
        .join(nodes.select(F.col("node").alias("neighbour"), F.col("vector").alias("b")), "neighbour")
        .select("node", "neighbour", product.alias("score"))
    )
    found = (
        asked.join(exact, "node")
        .join(listed.select(F.col("node").alias("neighbour"), "id"), "neighbour")
        .where(F.col("id") != F.col("query_id"))
    )
    best = top_per_group(found, ["query_id"], [F.desc("score"), F.asc("id")], k, name="rank", method="row_number")
    return best.select("query_id", "rank", "id", "score")
