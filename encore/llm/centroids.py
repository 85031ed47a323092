"""K-means over integer vectors, each assigned to its nearest centroid by Orchard's search.

Every centroid keeps a list of the others, nearest first. A vector walks the list
of the nearest centroid it knows and changes to another's list as soon as that one
is nearer. Once the list is beyond twice the vector's own distance, the triangle
inequality rules out the rest. Components are integers, so sums, means and
distances are exact and any number of tasks gives the same clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components are kept as floor(SCALE * x).
SCALE = 1024
#: Largest component, so that four times a squared distance of 64 components fits 64 bits.
MOST = 1 << 26


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centroid; the smaller number wins ties."""
    n, k = len(points), len(centroids)
    between = np.stack([_squared(centroids, c) for c in centroids])
    nearest_first = np.argsort(between, axis=1, kind="stable")
    best, distance = np.zeros(n, np.int64), _squared(points, centroids[0])
    visited = np.zeros((n, k), bool)
    visited[:, 0] = True
    place = np.zeros(n, np.int64)  # where each point is in the list of its nearest centroid so far
    walking = np.arange(n)
    while len(walking):
        centre = best[walking]
        other = nearest_first[centre, place[walking]]
        within = between[centre, other] <= 4 * distance[walking]
        walking, other = walking[within], other[within]
        place[walking] += 1
        new = ~visited[walking, other]
        point, other = walking[new], other[new]
        visited[point, other] = True
        found = _squared(points[point], centroids[other])
        nearer = (found < distance[point]) | ((found == distance[point]) & (other < best[point]))
        point = point[nearer]
        best[point], distance[point], place[point] = other[nearer], found[nearer], 0
        walking = walking[place[walking] < k]
    return best, distance


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b).sum(axis=-1)


def _integers(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    """The batch's vectors as rows of floor(SCALE * x)."""
    values = np.floor(SCALE * batch.column("vector").flatten().to_numpy().astype(np.float64))
    if np.abs(values).max(initial=0) > MOST:
        raise ValueError(f"a vector has a component beyond {MOST // SCALE}, so its distances would not fit 64 bits")
    return values.astype(np.int64).reshape(-1, dims)


def _whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dims: int) -> DataFrame:
    """(id, vector) of the rows whose vector has ``dims`` finite components."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return given.where((F.size("vector") == dims) & finite)


def _first_centroids(whole: DataFrame, k: int, seed: int) -> np.ndarray:
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = whole.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    return np.array([np.floor(SCALE * np.array(row.vector)) for row in rows]).astype(np.int64)


def _moved(whole: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the means of their vectors, rounded down."""
    k, dims = centroids.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, total = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for batch in batches:
            points = _integers(batch, dims)
            cluster, _ = nearest_centroid(points, centroids)
            for c in range(k):
                own = points[cluster == c]
                size[c] += len(own)
                total[c] += own.sum(axis=0)
        cluster, part = np.indices((k, dims)).reshape(2, -1)
        columns = {"cluster": cluster, "part": part, "total": total.ravel(), "size": np.repeat(size, dims)}
        yield pa.RecordBatch.from_pydict(columns)

    sums = whole.select("vector").mapInArrow(totals, "cluster long, part long, total long, size long")
    moved = centroids.copy()
    # One row per centroid and component, however many vectors there are.
    for row in sums.groupBy("cluster", "part").agg(F.sum("total").alias("total"), F.sum("size").alias("size")).collect():
        if row["size"]:
            moved[row.cluster, row.part] = row.total // row["size"]
    return moved


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, seed: int = 3,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Each vector's cluster after ``rounds`` rounds of k-means.

    The first centroids are the ``k`` vectors whose ids hash lowest (SHA-256 with
    ``seed``). An empty cluster keeps its centroid. Columns: ``id``, ``cluster``,
    ``distance`` (squared, to its centroid), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all vectors) and
    ``centroid_sha256`` (of the centroid's components, joined by commas).

    Vectors that are null, of another length or hold a null or non-finite component
    are left out; without any vector the result is empty. Repeated rows and ids
    count as often as they occur. Other columns don't matter.
    """
    whole = _whole_vectors(vectors, id_col, vector_col, dims)
    centroids = _first_centroids(whole, k, seed)
    id_type = whole.schema["id"].dataType.simpleString()
    named = "cluster_inertia long, inertia long, centroid_sha256 string"
    spark = vectors.sparkSession
    if not len(centroids):
        return spark.createDataFrame([], f"id {id_type}, cluster int, distance long, {named}")
    for _ in range(rounds):
        centroids = _moved(whole, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroid(_integers(batch, dims), centroids)
            columns = [batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    assigned = whole.mapInArrow(assign, f"id {id_type}, cluster int, distance long")
    inertia = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = spark.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), name) for c, name in enumerate(names)], f"cluster int, {named}"
    )
    return assigned.join(F.broadcast(summary), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
