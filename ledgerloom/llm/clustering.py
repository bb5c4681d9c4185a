"""Cluster vectors around centroids, exactly and in integers.

In each round every vector goes to its nearest centroid (squared Euclidean distance, ties to the smaller
number), then every centroid with vectors becomes the floor of their mean. The centroids are held in a
vantage-point tree, built anew in each round and sent to the tasks: a node splits its centroids by their
distance from one of them. Each vector goes through the tree best-first: it opens the node with the least
lower bound next and stops when that bound exceeds its nearest distance so far. A bound equal to it is
still opened, as a centroid just as near may have a smaller number. Bounds are floating-point with a margin
for rounding; distances that decide are exact integers.

Only k sums per task leave the tasks in a round, and only k centroids the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize, run_folder

#: Centroids that a leaf of the tree holds at most.
LEAF = 4
#: Vectors that go through the tree together: 4 MB of 64 components.
TOGETHER = 8192
#: Integer components may be this large, so that squared distances of up to 2^10 components fit 64 bits.
MAX_COMPONENT = 2**25


@dataclass
class Node:
    """A leaf holds ``members`` (numbers of centroids). An inner node holds a vantage point and two
    children, each with the least and greatest distance of its centroids from that point."""

    members: np.ndarray | None = None
    vantage: np.ndarray | None = None
    children: tuple[tuple[int, float, float], ...] = ()


def build_tree(centroids: np.ndarray) -> list[Node]:
    """The nodes of a vantage-point tree; the root comes first."""
    nodes: list[Node] = []

    def add(members: np.ndarray) -> int:
        number = len(nodes)
        nodes.append(Node())
        if len(members) > LEAF:
            # the member farthest from the first one sees the others at the most varied distances
            vantage = centroids[members[np.argmax(squared_distances(centroids[members], centroids[members[:1]])[:, 0])]]
            away = np.sqrt(squared_distances(centroids[members], vantage[None])[:, 0].astype(float))
            order = np.argsort(away, kind="stable")
            halves = (order[:len(order) // 2], order[len(order) // 2:])
            nodes[number] = Node(None, vantage, tuple((add(members[h]), away[h].min(), away[h].max()) for h in halves))
        else:
            nodes[number] = Node(np.sort(members))
        return number

    add(np.arange(len(centroids)))
    return nodes


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact 64-bit integers, one row per vector and one column per point."""
    return (vectors * vectors).sum(1)[:, None] - 2 * (vectors @ points.T) + (points * points).sum(1)


def nearest(vectors: np.ndarray, centroids: np.ndarray, tree: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid."""
    count = len(vectors)
    best, least = np.full(count, len(centroids)), np.full(count, np.iinfo(np.int64).max)
    bounds = np.full((count, len(tree)), np.inf)  # of the nodes that a vector may open next
    bounds[:, 0] = 0
    searching = np.arange(count)
    while len(searching):
        node = bounds[searching, :].argmin(1)
        bound = bounds[searching, node]
        going = bound <= np.sqrt(least[searching].astype(float))
        searching, node = searching[going & (bound < np.inf)], node[going & (bound < np.inf)]
        for number in np.unique(node):
            rows = searching[node == number]
            own, opened = bounds[rows, number], tree[number]
            bounds[rows, number] = np.inf
            if opened.members is not None:
                distances = squared_distances(vectors[rows], centroids[opened.members])
                at = distances.argmin(1)  # the first, so the smallest number, among equals
                found, distance = opened.members[at], distances[np.arange(len(rows)), at]
                nearer = (distance < least[rows]) | ((distance == least[rows]) & (found < best[rows]))
                best[rows[nearer]], least[rows[nearer]] = found[nearer], distance[nearer]
                continue
            away = np.sqrt(squared_distances(vectors[rows], opened.vantage[None])[:, 0].astype(float))
            for child, low, high in opened.children:
                margin = 1e-9 * (away + high) + 1e-6
                bounds[rows, child] = np.maximum(own, np.maximum(low - away, away - high) - margin)
    return best, least


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, tree: list[Node]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for start in range(0, len(batch), TOGETHER):
        rows = batch.slice(start, TOGETHER)
        vectors = _matrix(rows.column(1), centroids.shape[1])
        yield rows, vectors, *nearest(vectors, centroids, tree)


def integer_vectors(vectors: DataFrame, column: str, width: int, scale: int) -> DataFrame:
    """``vec_id, v``: the vectors with exactly ``width`` components, none null or non-finite, each
    component x as floor(scale * x)."""
    x = F.col(column).cast("array<double>")
    whole = F.size(x) == width
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN counts as the greatest number
    scaled = F.transform(x, lambda c: F.floor(c * F.lit(float(scale))))
    fits = F.forall(x, lambda c: F.abs(c * F.lit(float(scale))) <= MAX_COMPONENT)
    checked = F.when(fits, scaled).otherwise(F.raise_error(F.lit(f"a component times {scale} is beyond {MAX_COMPONENT}")))
    return vectors.where(whole & finite).select(F.col("vec_id").cast("bigint").alias("vec_id"), checked.cast("array<bigint>").alias("v"))


def cluster(vectors: DataFrame, k: int, rounds: int, column: str = "embedding", width: int = 64, scale: int = 256, seed: str = "2") -> DataFrame:
    """The cluster of each vector after ``rounds`` rounds: ``vec_id, cluster, distance, cluster_inertia,
    inertia, centroid`` (distances squared; inertia is their sum over the cluster and over all).

    Vectors that :func:`integer_vectors` refuses are left out. The first centroids are the k vectors
    whose ``seed:vec_id`` has the smallest SHA-256; fewer vectors make fewer clusters, none make an empty
    result. Repeated rows count each on their own. A centroid without vectors stays as it is. Components
    beyond 2^25 after scaling stop the job, as their distances wouldn't fit 64 bits.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "clusters")
    table = materialize(integer_vectors(vectors, column, width, scale), folder, "vectors")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("null"))), 256)
    first = table.select(name.alias("name"), "vec_id", "v").orderBy("name", "v").limit(k).collect()
    result = "vec_id bigint, cluster int, distance bigint"
    if not first:
        return spark.createDataFrame([], f"{result}, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    centroids = np.array([row["v"] for row in first], np.int64)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = build_tree(centroids)
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, held, number, _ in _assigned(batch, centroids, tree):
                order = np.argsort(number, kind="stable")
                filled, start = np.unique(number[order], return_index=True)
                total[filled] += np.add.reduceat(held[order], start, axis=0)
                count += np.bincount(number, minlength=len(count))
        filled = np.flatnonzero(count)
        if len(filled):
            ends = np.arange(len(filled) + 1, dtype=np.int32) * width
            yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(count[filled]), pa.ListArray.from_arrays(ends, pa.array(total[filled].ravel()))],
                                             ["cluster", "count", "total"])

    for _ in range(rounds):
        parts = table.mapInArrow(sums, "cluster bigint, count bigint, total array<bigint>")
        merged = parts.groupBy("cluster").agg(F.sum("count").alias("count"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total"))
        moved = centroids.copy()
        for row in merged.collect():
            moved[row["cluster"]] = np.array(row["total"], np.int64) // row["count"]
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = build_tree(centroids)
        for batch in batches:
            for rows, _, number, distance in _assigned(batch, centroids, tree):
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(number.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = materialize(table.mapInArrow(assign, result), folder, "assigned")
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame(
        [(number, value, sum(inertia.values()), centroids[number].tolist()) for number, value in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
