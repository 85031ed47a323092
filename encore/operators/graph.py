"""Communities of tracks linked by repeated co-purchases.

Connected components are found with the alternating large-star and
small-star rounds of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014). Each round is one aggregation and one join over the
edge list, every node ends up pointing at the smallest node of its
component, and the number of rounds grows with the logarithm of the graph
size rather than its diameter. A round never pairs up a node's neighbours,
so a node with very many links costs one edge per link. Its edges stream past
a hash table with one row per node; no task sorts or keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.affinity import track_pair_counts
from encore.sources.storage import forget_estimate, materialize
from encore.sources.store import StoreTables

# Upper bound on rounds; the algorithm converges in far fewer on real graphs.
MAX_ROUNDS = 100
# Edges that one task works on. Edges take so few bytes that tasks of a given size in bytes would hold very many.
TASK_EDGES = 250_000


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = _undirected(edges).repartition(tasks, "src")
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
    return (
        both.join(smallest.hint("shuffle_hash"), "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    )


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; each link once."""
    down = edges.repartition(tasks, "src")
    smallest = down.groupBy("src").agg(F.min("dst").alias("low"))
    moved = down.join(smallest.hint("shuffle_hash"), "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    own = smallest.select("src", F.col("low").alias("dst"))
    return moved.unionByName(own).where(F.col("src") != F.col("dst")).repartition(tasks, "src", "dst").distinct()


def _differ(a: DataFrame, b: DataFrame, tasks: int) -> bool:
    """True when two edge lists differ: one full outer join, stopped at the first difference."""
    left = a.select("src", "dst", F.lit(True).alias("_a")).repartition(tasks, "src", "dst")
    right = b.select("src", "dst", F.lit(True).alias("_b")).repartition(tasks, "src", "dst")
    joined = left.join(right, ["src", "dst"], "full_outer")
    return joined.where(F.col("_a").isNull() | F.col("_b").isNull()).limit(1).count() > 0


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, component_id) for every node of an undirected edge list (columns src, dst).

    ``component_id`` is the smallest node of the component. Each round is
    checkpointed so lineage stays short and retries restart from the last round.
    """
    current = materialize(
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .where(F.col("src") != F.col("dst"))
    )
    tasks = 1 + current.count() // TASK_EDGES
    for _ in range(max_rounds):
        nxt = forget_estimate(materialize(_small_star(_large_star(current, tasks), tasks)))
        changed = _differ(current, nxt, tasks)
        current = nxt
        if not changed:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    pointers = current.repartition(tasks, "src").groupBy("src").agg(F.min("dst").alias("component_id"))
    centres = current.select(F.col("dst").alias("src")).distinct().join(pointers, "src", "left_anti")
    return pointers.unionByName(centres.select("src", F.col("src").alias("component_id"))).withColumnRenamed(
        "src", "node"
    )


def track_copurchase_communities(t: StoreTables, min_shared: int = 3) -> DataFrame:
    """Tracks grouped into communities linked by pairs bought together by ``min_shared`` customers.

    A link needs at least ``min_shared`` distinct customers who bought both
    tracks on one invoice. Only linked tracks appear.
    """
    links = track_pair_counts(t).where(F.col("shared_customers") >= min_shared).select(
        F.col("track_1").alias("src"), F.col("track_2").alias("dst")
    )
    comps = connected_components(links)
    sizes = comps.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes.hint("shuffle_hash"), "component_id").select(
        F.col("node").alias("track_id"), "component_id", "component_size"
    )
