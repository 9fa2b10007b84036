"""Reproducible splits and subsamples keyed on a hash of each row's key.

``randomSplit`` depends on partitioning and cannot be reproduced on another
engine; a hash bucket of the key gives the same sets everywhere, needs no
shuffle and survives task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkrank.functions.hashing import BUCKETS, salted_bucket


def split_label(key: Column, seed: int = 42, train_share: float = 0.8,
                names: tuple[str, str] = ("train", "validation")) -> Column:
    """``names[0]`` when ``bucket(seed:key) < train_share * 10000``, else ``names[1]``."""
    cut = int(round(train_share * BUCKETS))
    return F.when(salted_bucket(f"{seed}:", key) < cut, names[0]).otherwise(names[1])


def subsample(df: DataFrame, key: Column, fraction: float, seed: int = 42) -> DataFrame:
    """Keep rows with ``bucket('sample:seed:' || key) < fraction * 10000``.

    The salt differs from the split's, so the kept set and the split are
    independent; the kept set grows with the fraction."""
    cut = int(round(fraction * BUCKETS))
    return df.where(salted_bucket(f"sample:{seed}:", key) < cut)


def fractions_holding(key: Column, fractions: Sequence[float], seed: int = 42) -> Column:
    """Array of those ``fractions`` whose ``subsample`` holds the key."""
    drawn = salted_bucket(f"sample:{seed}:", key)
    return F.array_compact(F.array(*[F.when(drawn < int(round(f * BUCKETS)), F.lit(float(f))) for f in fractions]))


def unseen_shares(ratings: DataFrame, key: Column, owners: dict[str, tuple[str, str]], seeds: Sequence[int]) -> DataFrame:
    """How many owners of validation ratings have no training rating, for each split seed.

    ``owners`` maps a column of ``ratings`` to the singular and plural of its
    owners: for ``{"user_id": ("user", "users")}`` the result has ``seed``, ``validation_users``,
    ``unseen_users`` and ``unseen_user_share`` (null without validation rows).
    Ratings are reduced to one row for each owner before the seeds are told apart.
    """
    result = None
    for column, (name, plural) in owners.items():
        splits = [split_label(key, seed) for seed in seeds]
        seen = (ratings.where(F.col(column).isNotNull()).groupBy(column)
                .agg(*[F.max(label == part).alias(f"{part}{seed}") for seed, label in zip(seeds, splits)
                       for part in ("train", "validation")]))
        totals = seen.agg(*[x for seed in seeds for x in (
            F.count_if(F.col(f"validation{seed}")).alias(f"all{seed}"),
            F.count_if(F.col(f"validation{seed}") & ~F.col(f"train{seed}")).alias(f"unseen{seed}"))])
        counts = (totals.select(F.inline(F.array(*[
            F.struct(F.lit(seed).alias("seed"), F.col(f"all{seed}").alias(f"validation_{plural}"),
                     F.col(f"unseen{seed}").alias(f"unseen_{plural}")) for seed in seeds])))
            .withColumn(f"unseen_{name}_share", F.try_divide(f"unseen_{plural}", f"validation_{plural}")))
        result = counts if result is None else result.join(counts, "seed")
    return result


def fold_of(key: Column, folds: int = 5, seed: int = 42) -> Column:
    """Cross-validation fold ``bucket('fold:seed:' || key) mod folds``."""
    return F.pmod(salted_bucket(f"fold:{seed}:", key), F.lit(folds)).cast("int")
