"""Approximate nearest neighbours with a pruned graph for each shard of the vectors.

A shard's graph gives every vector a few directed edges.  Vectors are inserted
in batches: a greedy search over the graph so far proposes neighbours, and the
robust pruning rule keeps one only if no neighbour kept before is much closer
to it, which leaves short and long edges in all directions.  Queries walk each
shard's graph with a beam and the shards' best results are merged.

Largest inner products are nearest Euclidean neighbours once each stored vector
gets one more component that brings all to the same length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkrank.config import ensure_checkpoint_dir

SHARD_ROWS = 8192
QUERY_ROWS = 8192  # queries that one task takes through one shard
DEGREE, BEAM, RELAXED = 48, 64, 1.1
QUERY_BEAM = 128
_BATCH = 512


def _distances(points: np.ndarray, norms: np.ndarray, ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Squared distances, less the target's own norm, of ``points[ids]`` to each row's target; -1 is infinitely far."""
    found = norms[ids] - 2 * np.einsum("brd,bd->br", points[ids], targets)
    return np.where(ids < 0, np.inf, found)


def beam_search(points: np.ndarray, norms: np.ndarray, graph: np.ndarray, start: int, targets: np.ndarray, beam: int) -> np.ndarray:
    """Ids of the ``beam`` nearest vectors found for each target, nearest first, -1 where there are fewer."""
    count = len(targets)
    ids = np.full((count, beam), -1)
    ids[:, 0] = start
    near = _distances(points, norms, ids, targets).astype(np.float32)
    spent = np.zeros((count, beam), bool)
    walking = np.arange(count)
    while len(walking):
        step = np.argmin(np.where(spent[walking], np.inf, near[walking]), axis=1)
        going = ~spent[walking, step] & np.isfinite(near[walking, step])
        walking, step = walking[going], step[going]
        if not len(walking):
            break
        spent[walking, step] = True
        fresh = graph[ids[walking, step]]
        known = (fresh[:, :, None] == ids[walking][:, None, :]).any(2)
        fresh = np.where(known, -1, fresh)
        all_ids = np.concatenate([ids[walking], fresh], 1)
        all_near = np.concatenate([near[walking], _distances(points, norms, fresh, targets[walking])], 1)
        all_spent = np.concatenate([spent[walking], np.zeros(fresh.shape, bool)], 1)
        best = np.argsort(all_near, axis=1, kind="stable")[:, :beam]
        ids[walking], near[walking], spent[walking] = (np.take_along_axis(x, best, 1) for x in (all_ids, all_near, all_spent))
    return np.where(np.isfinite(near), ids, -1)


def robust_prune(points: np.ndarray, owners: np.ndarray, candidates: np.ndarray, degree: int, relaxed: float) -> np.ndarray:
    """At most ``degree`` diverse neighbours for each owner out of its row of candidates."""
    candidates = np.where(candidates == owners[:, None], -1, candidates)
    found = points[candidates]
    to_owner = np.where(candidates < 0, np.inf, ((found - points[owners][:, None]) ** 2).sum(2))
    order = np.argsort(to_owner, axis=1, kind="stable")
    candidates, to_owner = np.take_along_axis(candidates, order, 1), np.take_along_axis(to_owner, order, 1)
    found = np.take_along_axis(found, order[:, :, None], 1)
    squares = (found ** 2).sum(2)
    between = squares[:, :, None] + squares[:, None] - 2 * found @ found.transpose(0, 2, 1)
    open_ids, rows = np.isfinite(to_owner), np.arange(len(owners))
    kept = np.full((len(owners), degree), -1)
    for place in range(degree):
        pick = np.argmax(open_ids, axis=1)
        some = open_ids[rows, pick]
        if not some.any():
            break
        kept[some, place] = candidates[some, pick[some]]
        open_ids &= relaxed ** 2 * between[rows, pick] > to_owner
        open_ids[rows, pick] = False
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relaxed: float = RELAXED) -> tuple[np.ndarray, int]:
    """Each vector's neighbours (-1: none) and the vector where searches start."""
    norms = (points ** 2).sum(1)
    start = int(np.argmin(norms - 2 * points @ points.mean(0)))
    graph = np.full((len(points), degree), -1)
    order = np.random.default_rng(7).permutation(len(points))
    order = np.r_[start, order[order != start]]
    at = 1
    while at < len(order):
        batch = order[at:at + min(_BATCH, at)]  # no batch is larger than the graph it is added to
        at += len(batch)
        graph[batch] = robust_prune(points, batch, beam_search(points, norms, graph, start, points[batch], beam), degree, relaxed)
        source, place = np.nonzero(graph[batch] >= 0)
        target, source = graph[batch][source, place], batch[source]
        by_target = np.argsort(target, kind="stable")
        target, source = target[by_target], source[by_target]
        hit, first, times = np.unique(target, return_index=True, return_counts=True)
        incoming = np.full((len(hit), min(int(times.max()), 2 * degree)), -1)
        place = np.arange(len(target)) - np.repeat(first, times)
        fits = place < incoming.shape[1]
        incoming[np.repeat(np.arange(len(hit)), times)[fits], place[fits]] = source[fits]
        graph[hit] = robust_prune(points, hit, np.concatenate([graph[hit], incoming], 1), degree, relaxed)
    return graph, start


def _same_length(vectors: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(1)
    return np.c_[vectors, np.sqrt(np.maximum(0, squares.max() - squares))].astype(np.float32)


def _build_shard(shard: pa.Table) -> pa.Table:
    vectors = np.stack(shard["vector"].to_numpy())
    graph, start = build_graph(_same_length(vectors))
    return pa.table({"dims": shard["dims"][:1], "shard": shard["shard"][:1], "start": pa.array([start], pa.int64()),
                     "vectors": pa.array([vectors.astype("<f8").tobytes()], pa.binary()),
                     "graph": pa.array([graph.astype("<i4").tobytes()], pa.binary()),
                     "ids": pa.array([shard["ids"].to_pylist()], pa.list_(pa.list_(pa.int64())))})


def _search_shard(neighbours: int, beam: int):
    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(shard):
            targets, dims = np.stack(queries["vector"].to_numpy()), shard["dims"][0].as_py()
            vectors = np.frombuffer(shard["vectors"][0].as_py(), "<f8").reshape(-1, dims)
            graph = np.frombuffer(shard["graph"][0].as_py(), "<i4").reshape(len(vectors), -1)
            points, ids = _same_length(vectors), shard["ids"][0].as_py()
            walked = np.c_[targets, np.zeros(len(targets))].astype(np.float32)
            nearest = beam_search(points, (points ** 2).sum(1), graph, shard["start"][0].as_py(), walked, beam)
            scores = np.einsum("brd,bd->br", vectors[nearest], targets)
            for query, row, row_scores in zip(queries["query_id"].to_pylist(), nearest.tolist(), scores.tolist()):
                best = sorted((-s, i) for s, at in zip(row_scores, row) if at >= 0 for i in ids[at] if i != query)[:neighbours]
                found["query_id"] += [query] * len(best)
                found["vec_id"] += [i for _, i in best]
                found["score"] += [-s for s, _ in best]
        return pa.table({"query_id": pa.array(found["query_id"], pa.int64()), "vec_id": pa.array(found["vec_id"], pa.int64()),
                         "score": pa.array(found["score"], pa.float64())})

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding", neighbours: int = 20,
                    beam: int = QUERY_BEAM) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``neighbours``
    vectors with the largest inner product found for each query.

    Queries are the rows for which ``is_query`` holds; a query's own id is no
    candidate.  Equal scores go to the smaller id.  Rows without an id and
    vectors that are null, zero or hold null or non-finite components take no
    part; vectors are compared with those of equal length.  Equal rows count
    once; of different vectors under one id, the smallest is taken.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    values = F.col(vector).cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = (vectors.where(F.col(vec_id).isNotNull() & sound)
            .select(F.col(vec_id).cast("long").alias("vec_id"), values.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asked"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked")))

    # Equal vectors are one node with its smallest ids: a result never needs more.
    order = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = (rows.select("vec_id", "vector", order.alias("order")).where(F.col("order") <= neighbours + 1)
             .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
             .withColumn("dims", F.size("vector")))
    shards = max(1, round(vectors.count() / SHARD_ROWS))
    # A stated number of partitions keeps small but costly shards in tasks of their own.
    index = (nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards))).repartition(2 * shards, "dims", "shard")
             .groupBy("dims", "shard")
             .applyInArrow(_build_shard, "dims int, shard long, start long, vectors binary, graph binary, ids array<array<long>>")
             .checkpoint())

    queries = rows.where("asked").select(F.col("vec_id").alias("query_id"), "vector", F.size("vector").alias("dims"))
    blocks = max(1, round(queries.count() / QUERY_ROWS))
    sent = (queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
            .join(index.select("dims", F.col("shard").alias("to")), "dims")  # the stated queries go to every shard, in blocks
            .select("query_id", "vector", F.col("dims").alias("dims"), F.col("to").alias("shard"), "block"))
    copies = index.select(*[F.col(c).alias(c) for c in index.columns]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    keys, tasks = ["dims", "shard", "block"], 2 * shards * blocks
    found = (sent.repartition(tasks, *keys).groupBy(*keys).cogroup(copies.repartition(tasks, *keys).groupBy(*keys))
             .applyInArrow(_search_shard(neighbours, beam), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
