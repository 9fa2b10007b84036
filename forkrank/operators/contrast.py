"""Words that set one side of a group's texts apart from the other side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def contrasting_terms(texts: DataFrame, group: str, terms: str, first: Column, names: tuple[str, str], k: int = 10) -> DataFrame:
    """``group, side, rank, term, texts, score``: the ``k`` most telling terms of each side.

    ``terms`` holds a text's distinct terms; texts belong to side ``names[0]`` where
    ``first`` is true, else to ``names[1]``.  A term in ``n`` of a side's ``N`` texts and in
    ``m`` of all ``M`` scores ``n * ln(n * M / (m * N))``, to six decimals.  Only scores above
    0 are listed, ties by term; a group with texts on one side only has none.
    """
    sided = texts.select(group, F.col(terms).alias("__terms"), F.when(first, 1).otherwise(0).alias("__first"))
    sizes = (sided.groupBy(group).agg(F.sum("__first").alias("__n1"), F.count("*").alias("__all"))
             .where((F.col("__n1") > 0) & (F.col("__n1") < F.col("__all"))))
    counts = (sided.select(group, "__first", F.explode("__terms").alias("term"))
              .groupBy(group, "term").agg(F.sum("__first").alias("__t1"), F.count("*").alias("__with")))
    sides = F.array(F.struct(F.lit(names[0]).alias("side"), F.col("__t1").alias("texts"), F.col("__n1").alias("size")),
                    F.struct(F.lit(names[1]).alias("side"), (F.col("__with") - F.col("__t1")).alias("texts"), (F.col("__all") - F.col("__n1")).alias("size")))
    share = F.col("texts") * F.col("__all") / (F.col("__with") * F.col("size"))
    scored = (counts.join(sizes, group).select(group, "term", "__with", "__all", F.inline(sides)).where("texts > 0")
              .withColumn("score", F.round(F.col("texts") * F.log(share), 6)).where("score > 0"))
    rank = F.row_number().over(Window.partitionBy(group, "side").orderBy(F.desc("score"), "term"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select(group, "side", "rank", "term", "texts", "score")
