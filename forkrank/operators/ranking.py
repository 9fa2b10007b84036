"""How well ranked recommendations match what users turned out to like."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ranking_report(recommended: DataFrame, relevant: DataFrame, k: int = 10, user: str = "user_ix", item: str = "biz_ix") -> DataFrame:
    """``users, precision, recall, ndcg`` over the users of ``relevant``, one row.

    ``recommended`` holds each user's items with their ``rank`` from 1 to ``k``, or,
    without a column ``user``, one list for everyone.  A hit is a recommended item that
    is relevant to the user.  Precision is hits by ``k``, recall hits by relevant items;
    ndcg weighs a hit by ``1 / log2(rank + 1)`` against the best order there could be.
    All three are means over users, null without any.
    """
    relevant = relevant.select(user, item).distinct()
    keys = [user, item] if user in recommended.columns else [item]
    hits = (relevant.join(recommended.select(*keys, "rank"), keys).groupBy(user)
            .agg(F.count("*").alias("hits"), F.sum(1 / F.log2(F.col("rank") + 1)).alias("gain")))
    best = F.array(*[F.lit(gain) for gain in accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1))])
    users = relevant.groupBy(user).agg(F.count("*").cast("int").alias("relevant")).join(hits, user, "left")
    return users.agg(F.count("*").alias("users"), F.avg(F.coalesce("hits", F.lit(0)) / F.lit(k)).alias("precision"),
                     F.avg(F.coalesce("hits", F.lit(0)) / F.col("relevant")).alias("recall"),
                     F.avg(F.coalesce("gain", F.lit(0.0)) / F.element_at(best, F.least("relevant", F.lit(k)))).alias("ndcg"))


def most_rated(ratings: DataFrame, k: int = 10, item: str = "biz_ix") -> DataFrame:
    """``item, rank``: the ``k`` items with the most ratings, ties to the smaller item."""
    top = ratings.groupBy(item).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.asc(item)).limit(k)
    listed = top.agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), F.col(item)))).alias("top"))  # k rows
    return listed.select(F.posexplode("top").alias("pos", "top")).select(F.col(f"top.{item}"), (F.col("pos") + 1).alias("rank"))
