"""Dense 0-based integer indices over distinct keys, computed distributed.

A global ``row_number()`` without ``partitionBy`` runs in one task and
``StringIndexer`` holds every label on the driver; neither survives a
billion ids.  Instead the distinct keys are range-partitioned on the sort
order and checkpointed, so partition boundaries stay fixed even if a task
is retried.  Each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, row
position in the lower 33), partition sizes are counted (one row per
partition) and their running sum is broadcast back as offsets.  The whole
job is two narrow passes over the keys plus one range shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkrank.config import ensure_checkpoint_dir

_POSITION_BITS = 33


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordered_index(df: DataFrame, order: Sequence[Column], out: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` 0..n-1 in ``order``; rows must be distinct
    under the order (ties get an arbitrary but fixed order)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = _num_partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    positioned = (ranged.withColumn("__oi_mid", mid)
                  .withColumn("__oi_pid", F.shiftright(F.col("__oi_mid"), _POSITION_BITS))
                  .withColumn("__oi_pos", F.col("__oi_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))
    sizes = positioned.groupBy("__oi_pid").agg(F.count("*").alias("__oi_size"))
    before = Window.orderBy("__oi_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__oi_pid", F.coalesce(F.sum("__oi_size").over(before), F.lit(0)).alias("__oi_offset"))
    return (positioned.join(F.broadcast(offsets), "__oi_pid")
            .withColumn(out, (F.col("__oi_offset") + F.col("__oi_pos")).cast("int"))
            .drop("__oi_mid", "__oi_pid", "__oi_pos", "__oi_offset"))


def dense_index(keys: DataFrame, key: str, out: str, num_partitions: int | None = None) -> DataFrame:
    """``key, out``: every distinct non-null key numbered in ascending binary order."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return ordered_index(distinct, [F.col(key).asc()], out, num_partitions)


def frequency_index(facts: DataFrame, key: str, out: str, count_col: str = "count",
                    num_partitions: int | None = None) -> DataFrame:
    """``key, count, out``: keys numbered by row count descending, ties by key
    ascending, so the most frequent key gets 0."""
    counts = (facts.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count("*").alias(count_col)))
    return ordered_index(counts, [F.col(count_col).desc(), F.col(key).asc()], out, num_partitions)


def id_universe(frames: Sequence[DataFrame], key: str) -> DataFrame:
    """Distinct non-null keys seen in any of the frames."""
    cols = [f.select(key) for f in frames]
    out = cols[0]
    for other in cols[1:]:
        out = out.unionByName(other)
    return out.where(F.col(key).isNotNull()).distinct()


def extend_index(existing: DataFrame, keys: DataFrame, key: str, out: str,
                 num_partitions: int | None = None) -> DataFrame:
    """Append keys missing from ``existing`` with numbers m, m+1, ... in
    ascending key order, m being the size of ``existing``; existing numbers
    never change.  Applying it again with no new keys changes nothing."""
    m = existing.count()
    fresh = (keys.select(key).where(F.col(key).isNotNull()).distinct()
             .join(existing.select(key), key, "left_anti"))
    numbered = ordered_index(fresh, [F.col(key).asc()], "_local", num_partitions)
    added = numbered.select(key, (F.lit(m) + F.col("_local")).cast("int").alias(out))
    return existing.select(key, out).unionByName(added)
