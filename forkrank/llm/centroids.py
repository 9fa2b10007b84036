"""Centroid clustering of integer vectors, with N-simplex bounds.

The distances of a vector to a few pivots fix its place over the simplex that
the pivots span: coordinates in the simplex's own space, and the height above
it.  Two such apexes bound the true distance from both sides.  Distances to
the pivots are computed once and kept as apexes; in every round they rule out
most centroids, and only the remaining ones are compared exactly, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkrank.config import ensure_checkpoint_dir
from forkrank.llm.arrow import small_batches

MAX_PIVOTS = 16
LIMIT = 1 << 27  # components below this have squared distances that fit 64 bits, up to 64 of them
SLACK = 1e-4  # of the vectors' size: far above the rounding of apexes
_AWAY = np.iinfo(np.int64).max


def grid(vector: Column, dimensions: int = 64, steps: int = 256) -> Column:
    """``floor(steps * x)`` of each component as long; null for vectors of another
    length, with null or non-finite components, or with one beyond ``LIMIT``."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < (LIMIT - 1) / steps, F.lit(False)))  # NaN is above all
    return F.when((F.size(vector) == dimensions) & fits, F.transform(vector, lambda x: F.floor(steps * x.cast("double")).cast("long")))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of ``a`` to those of ``b``."""
    return np.stack([((a - row) ** 2).sum(1) for row in b], 1) if len(b) else np.zeros((len(a), 0), np.int64)


class Simplex:
    """Pivots that span a simplex, and the apexes of other vectors over it."""

    def __init__(self, candidates: np.ndarray, max_pivots: int = MAX_PIVOTS):
        """Takes from ``candidates`` the first, then always the one that is
        highest over the simplex so far."""
        chosen = [0]
        between = _squares(candidates, candidates).astype(float)
        while True:
            self.pivots, base = candidates[chosen], between[np.ix_(chosen, chosen)]
            gram = (base[0, 1:, None] + base[0, None, 1:] - base[1:, 1:]) / 2
            self.first, self.inverse = base[0, 1:], np.linalg.inv(np.linalg.cholesky(gram))
            heights = self.apexes(between[:, chosen])[:, -1]
            if len(chosen) == max_pivots or heights.max() <= 0.01 * np.sqrt(between[0].max()):
                return
            chosen.append(int(heights.argmax()))

    def apexes(self, squares: np.ndarray) -> np.ndarray:
        """Coordinates, the height last, from squared distances to the pivots."""
        inner = (squares[:, :1] + self.first - squares[:, 1:]) / 2 @ self.inverse.T
        height = np.sqrt(np.maximum(0, squares[:, 0] - (inner ** 2).sum(1)))
        return np.column_stack([inner, height])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (of equally near ones the first) and exact
    squared distance, and how many pairs were compared exactly."""
    tips = simplex.apexes(_squares(centroids, simplex.pivots).astype(float))
    sizes = (apexes ** 2).sum(1)[:, None] + (tips ** 2).sum(1)
    flat = sizes - 2 * apexes[:, :-1] @ tips[:, :-1].T
    heights = 2 * apexes[:, -1:] * tips[:, -1]
    least, most = flat - heights, flat + heights  # on the same side of the simplex, and on opposite sides
    possible = least <= most.min(1, keepdims=True) + SLACK * sizes + 1
    row, centroid = np.nonzero(possible)
    exact = np.full(possible.shape, _AWAY)
    for at in range(0, len(row), 1 << 16):
        r, c = row[at:at + (1 << 16)], centroid[at:at + (1 << 16)]
        exact[r, c] = ((vectors[r] - centroids[c]) ** 2).sum(1)
    best = exact.argmin(1)
    return best, exact[np.arange(len(best)), best], len(row)


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _with_apexes(simplex: Simplex):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                squares = _squares(_matrix(batch["vector"], np.int64), simplex.pivots)
                yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], _lists(simplex.apexes(squares.astype(float)))],
                                                 ["id", "vector", "apex"])
    return add


def _sums(centroids: np.ndarray, simplex: Simplex):
    """Members and component sums of each cluster, added up over a whole partition."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch["vector"], np.int64)
                best, _, _ = nearest(vectors, _matrix(batch["apex"], float), centroids, simplex)
                count += np.bincount(best, minlength=len(count))
                np.add.at(total, best, vectors)
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(some), _lists(np.column_stack([count, total])[some])], ["cluster", "sums"])
    return add


def _assign(centroids: np.ndarray, simplex: Simplex):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                best, distance, _ = nearest(_matrix(batch["vector"], np.int64), _matrix(batch["apex"], float), centroids, simplex)
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(best.astype(np.int32)), pa.array(distance)],
                                                 ["id", "cluster", "distance"])
    return assign


def cluster_vectors(vectors: DataFrame, vector: Column, vector_id: str, order: Column, clusters: int = 40,
                    rounds: int = 5) -> tuple[DataFrame, np.ndarray]:
    """``vector_id``, ``cluster`` and ``distance`` (squared) of every vector, and the final centroids.

    ``vector`` is an array of longs below ``LIMIT``, all of one length; rows where it
    is null take no part.  The first vectors by ``order`` (nulls last, ties by the
    vector) are the centroids 0, 1, ...; in each round every centroid with members
    becomes their mean, rounded down; equally near vectors go to the smaller number.
    Repeated rows count as often as they stand there; an empty table has no
    clusters.  The driver gets the first centroids, and a sum for each component of each cluster.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    small_batches()
    id_type = dict(vectors.dtypes)[vector_id]
    kept = vectors.select(F.col(vector_id).alias("id"), vector.alias("vector"), order.alias("place")).where("vector is not null")
    first = kept.orderBy(F.col("place").asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], f"`{vector_id}` {id_type}, cluster int, distance long"), np.zeros((0, 0), np.int64)
    centroids = np.array([r.vector for r in first], np.int64)
    simplex = Simplex(centroids)
    placed = kept.select("id", "vector").mapInArrow(_with_apexes(simplex), f"id {id_type}, vector array<long>, apex array<double>").checkpoint()
    for _ in range(rounds):
        parts = placed.mapInArrow(_sums(centroids, simplex), "cluster long, sums array<long>")
        sums = (parts.select("cluster", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at").agg(F.sum("part").alias("total")))
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for row in sums.collect():
            totals[row.cluster, row["at"]] = row.total
        some = totals[:, 0] > 0
        centroids = centroids.copy()
        centroids[some] = totals[some, 1:] // totals[some, :1]
    found = placed.mapInArrow(_assign(centroids, simplex), f"id {id_type}, cluster int, distance long")
    return found.withColumnRenamed("id", vector_id), centroids


def with_inertia(found: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``found`` with its cluster's and the whole inertia (null beyond 64 bits), and the digest of its centroid."""
    found = found.checkpoint()
    sums = {r.cluster: int(r.inertia) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("inertia")).collect()}
    fits = lambda n: n if n <= _AWAY else None
    rows = [(c, fits(n), fits(sum(sums.values())), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
            for c, n in sums.items()]
    known = found.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(known), "cluster")  # one row for each cluster
