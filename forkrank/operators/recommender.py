"""Explicit-feedback matrix factorisation with ``pyspark.ml`` ALS.

ALS shuffles factor blocks between user and item partitions every
half-iteration; the block counts are exposed for large inputs.  Long fits
checkpoint every ``checkpoint_interval`` iterations into the session's
checkpoint folder so lineage stays short.  Inputs reused across several
fits are persisted by the caller and released afterwards.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkrank.config import ensure_checkpoint_dir
from forkrank.operators.metrics import rmse_expr


def fit_recommender(ratings: DataFrame, rank: int = 10, reg: float = 1.0, max_iter: int = 10,
                    nonnegative: bool = True, user_col: str = "user_ix", item_col: str = "biz_ix",
                    rating_col: str = "stars", seed: int = 42, blocks: int | None = None,
                    checkpoint_interval: int = 10) -> ALSModel:
    """Fit ALS on ``(user, item, rating)`` rows; predictions for unseen ids are NaN.

    ``blocks`` (user and item partitions of the factor matrices) defaults to
    the cluster's parallelism, at least 10, so that the per-iteration factor
    shuffles spread over every core."""
    ensure_checkpoint_dir(ratings.sparkSession)
    if blocks is None:
        blocks = max(10, ratings.sparkSession.sparkContext.defaultParallelism)
    als = ALS(rank=rank, regParam=reg, maxIter=max_iter, nonnegative=nonnegative,
              userCol=user_col, itemCol=item_col, ratingCol=rating_col,
              coldStartStrategy="nan", seed=seed, numUserBlocks=blocks, numItemBlocks=blocks,
              checkpointInterval=checkpoint_interval)
    return als.fit(ratings.select(user_col, item_col, F.col(rating_col).cast("float").alias(rating_col)))


def predict_ratings(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Adds ``prediction``: dot product of the factors, NaN for unseen ids."""
    return model.transform(pairs)


def holdout_error(model: ALSModel, rows: DataFrame, label: str) -> float | None:
    """RMSE over rows the model can score."""
    got = model.transform(rows).agg(rmse_expr(F.col(label), F.col("prediction")).alias("rmse")).first()
    return None if got["rmse"] is None else float(got["rmse"])


def _exploded_top(recs: DataFrame, owner: str, other: str, owner_out: str, other_out: str) -> DataFrame:
    return (recs.select(F.col(owner).alias(owner_out),
                        F.posexplode("recommendations").alias("pos", "rec"))
            .select(owner_out, (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col(f"rec.{other}").cast("int").alias(other_out),
                    F.col("rec.rating").cast("float").alias("score")))


def top_items_per_user(model: ALSModel, k: int = 10, users: DataFrame | None = None) -> DataFrame:
    """``user_ix, rank, biz_ix, score``: the k best items per user, rated ones included,
    for every fitted user or for those in ``users``.

    MLlib scores users against items block by block and keeps a bounded
    top-k per user, so the users x items matrix is never materialised."""
    user_col, item_col = model.getUserCol(), model.getItemCol()
    found = model.recommendForAllUsers(k) if users is None else model.recommendForUserSubset(users, k)
    return _exploded_top(found, user_col, item_col, user_col, item_col)


def top_users_per_item(model: ALSModel, k: int = 10) -> DataFrame:
    """``biz_ix, rank, user_ix, score``: the k users with the highest scores per item."""
    user_col, item_col = model.getUserCol(), model.getItemCol()
    return _exploded_top(model.recommendForAllItems(k), item_col, user_col, item_col, user_col)


def item_embeddings(model: ALSModel, item_col: str = "biz_ix") -> DataFrame:
    """``item, features``: one factor vector per item."""
    return model.itemFactors.select(F.col("id").cast("int").alias(item_col),
                                    F.col("features").cast("array<float>").alias("features"))


def project_2d(factors: DataFrame, key: str = "biz_ix", features: str = "features") -> DataFrame:
    """``key, x, y``: projections of mean-centred vectors onto the two leading
    principal axes.  The covariance is one distributed aggregate; each row
    keeps its own id."""
    vec = factors.select(key, array_to_vector(F.col(features)).alias("_v"))
    centred = (StandardScaler(inputCol="_v", outputCol="_c", withMean=True, withStd=False)
               .fit(vec).transform(vec))
    pca = PCA(k=2, inputCol="_c", outputCol="_p").fit(centred)
    out = pca.transform(centred).select(key, vector_to_array("_p").alias("_xy"))
    return out.select(key, F.col("_xy")[0].alias("x"), F.col("_xy")[1].alias("y"))


def save_recommender(model: ALSModel, path: str) -> None:
    """Replace the saved model at ``path``."""
    model.write().overwrite().save(path)


def load_recommender(path: str) -> ALSModel:
    return ALSModel.load(path)


TUNING_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()), T.StructField("reg_param", T.DoubleType()),
    T.StructField("mean_rmse", T.DoubleType()), T.StructField("chosen", T.BooleanType()),
    T.StructField("holdout_rmse", T.DoubleType()),
])


def tune_recommender(train: DataFrame, validation: DataFrame, grid: Sequence[tuple[int, float]],
                     fold_col: str = "fold", folds: int = 5, max_iter: int = 10,
                     nonnegative: bool = True, label: str = "stars", parallelism: int = 4,
                     ) -> tuple[DataFrame, ALSModel, tuple[int, float]]:
    """Grid search by mean fold RMSE with fixed, hash-assigned folds.

    For each grid point and fold the model is fitted on the other folds and
    scored on fold rows whose user and item were fitted.  The winner (least
    mean error, ties to the smaller rank, then the smaller regularisation) is
    refitted on all of ``train`` and scored on ``validation``.  Fits run a
    few at a time from driver threads, like ``CrossValidator``'s
    ``parallelism``.
    """
    spark = train.sparkSession
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tasks = [(r, g, f) for (r, g) in grid for f in range(folds)]

        def run(task):
            r, g, f = task
            model = fit_recommender(train.where(F.col(fold_col) != f), rank=r, reg=g,
                                    max_iter=max_iter, nonnegative=nonnegative, rating_col=label)
            return task, holdout_error(model, train.where(F.col(fold_col) == f), label)

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = dict(pool.map(run, tasks))
        means = []
        for (r, g) in grid:
            errs = [results[(r, g, f)] for f in range(folds)]
            finite = [e for e in errs if e is not None]
            means.append(((r, g), sum(finite) / len(finite) if len(finite) == folds else None))
        ranked = sorted((m, r, g) for (r, g), m in means if m is not None)
        best = (ranked[0][1], ranked[0][2]) if ranked else tuple(grid[0])
        model = fit_recommender(train, rank=best[0], reg=best[1], max_iter=max_iter,
                                nonnegative=nonnegative, rating_col=label)
        holdout = holdout_error(model, validation, label)
    finally:
        train.unpersist()
    rows = [(int(r), float(g), m, (r, g) == best, holdout if (r, g) == best else None)
            for (r, g), m in means]
    return spark.createDataFrame(rows, TUNING_SCHEMA), model, best


def timed_fit(ratings: DataFrame, **kwargs) -> tuple[ALSModel, float]:
    """Fit and return the model with its wall-clock fit time in seconds."""
    start = time.perf_counter()
    model = fit_recommender(ratings, **kwargs)
    model.userFactors.count()
    return model, time.perf_counter() - start
