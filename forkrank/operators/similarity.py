"""Exact nearest items by the cosine of their factor vectors.

The vectors are cut into blocks and every block is compared with every other
one as a matrix product in a task of its own.  Only the best few of each item
leave a task, so the similarities of all pairs are never stored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 50_000
ROWS_AT_ONCE = 128


def _best_of_block(k: int):
    def best(items: pa.Table, others: pa.Table) -> pa.Table:
        ids, other_ids = items["item"].to_numpy(), others["item"].to_numpy()
        found: list[tuple] = [(ids[:0], other_ids[:0], np.zeros(0))]
        if len(ids) and len(other_ids):
            vectors, candidates = (np.stack(t["vector"].to_numpy()) for t in (items, others))
            for at in range(0, len(ids), ROWS_AT_ONCE):
                own = ids[at:at + ROWS_AT_ONCE]
                cosine = np.clip(vectors[at:at + ROWS_AT_ONCE] @ candidates.T, -1.0, 1.0)
                cosine[own[:, None] == other_ids] = -np.inf
                last = np.partition(cosine, -min(k, len(other_ids)), axis=1)[:, -min(k, len(other_ids))]
                # All that tie for the last place, then the smaller ids of them.
                row, column = np.nonzero((cosine >= last[:, None]) & np.isfinite(cosine))
                order = np.lexsort((other_ids[column], -cosine[row, column], row))
                order = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
                row, column = row[order], column[order]
                found.append((own[row], other_ids[column], cosine[row, column]))
        item, similar, score = (np.concatenate(column) for column in zip(*found))
        return pa.table({"item": item, "similar": similar, "similarity": score})

    return best


def nearest_items(factors: DataFrame, item: str = "biz_ix", features: str = "features", k: int = 10,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``item, rank, similar, similarity``: the ``k`` other items with the highest cosine.

    Equal similarities are ranked by the smaller id.  Items whose vector is
    null or all zeros take no part.
    """
    values = F.col(features).cast("array<double>")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = (factors.select(F.col(item).cast("long").alias("item"), values.alias("vector"))
            .withColumn("length", length).where(F.col("length") > 0)
            .select("item", F.transform("vector", lambda x: x / F.col("length")).alias("vector")))
    blocks = max(1, -(-rows.count() // block_rows))
    own, every = F.pmod(F.xxhash64("item"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = rows.select("item", "vector", own.cast("int").alias("block"), every.alias("other"))
    candidates = rows.select("item", "vector", every.alias("block"), own.cast("int").alias("other"))
    found = (asked.groupBy("block", "other").cogroup(candidates.groupBy("block", "other"))
             .applyInArrow(_best_of_block(k), "item long, similar long, similarity double"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("similarity"), "similar"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item", "rank", "similar", "similarity")
