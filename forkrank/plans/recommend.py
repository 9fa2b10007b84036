"""Recommender jobs: fit, evaluate, tune, recommend, embed and map."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkrank.operators import business as B
from forkrank.operators import recommender as R
from forkrank.operators.metrics import error_report, is_scored, rmse_expr, prediction_coverage as coverage
from forkrank.operators.ranking import most_rated, ranking_report
from forkrank.operators.ratings import prepare_ratings
from forkrank.operators.sampling import fold_of, split_label, subsample
from forkrank.operators.similarity import nearest_items
from forkrank.plans.common import out, prepared, rating_split, tables, save_model, write_and_read
from forkrank.plans.ratings import LEARNING_CURVE_FRACTIONS
from forkrank.plans.text import tip_stars

# Settings of the recommender runs.
SCRIPT_SETTINGS = dict(rank=10, reg=1.0, max_iter=10, nonnegative=True)
NOTEBOOK_SETTINGS = dict(rank=10, reg=0.001, max_iter=10, nonnegative=True)
COMBINED_SETTINGS = dict(rank=10, reg=0.1, max_iter=10, nonnegative=True)
EMBEDDING_SETTINGS = dict(rank=8, reg=1.0, max_iter=50, nonnegative=True)
RANK_GRID = [(8, 1.0), (12, 1.0), (15, 1.0), (20, 1.0)]
RANK_REG_GRID = [(r, g) for r in (8, 10, 12) for g in (0.001, 0.01, 0.1)]
ITERATION_CURVE = (10, 20, 30, 40, 50)
LEAST_BLOCKS = 3  # of each fit that runs beside others


def recommend_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's ten best restaurants by id: restaurants selected from the
    business documents, ratings indexed and split, ALS fitted on train."""
    docs, reviews, tips = tables(spark, source_dir, "business_docs", "reviews", "tips")
    p = prepare_ratings(reviews, tips, B.select_restaurants(docs))
    ratings = p.ratings.withColumn("split", split_label(F.col("review_id")))
    model = R.fit_recommender(ratings.where(F.col("split") == "train"), **NOTEBOOK_SETTINGS)
    top = R.top_items_per_user(model, 10)
    user_map = write_and_read(p.user_map, out(spark, source_dir, "restaurant_user_map"))
    business_map = write_and_read(p.business_map, out(spark, source_dir, "restaurant_business_map"))
    named = (top.join(user_map, "user_ix").join(business_map, "biz_ix")
             .select("user_id", "rank", "business_id", "score"))
    return write_and_read(named, out(spark, source_dir, "restaurant_recommendations"))


def train_recommender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train/validation error of ALS fitted on the train split; saves the model."""
    s = rating_split(spark, source_dir)
    model = R.fit_recommender(s.train, **SCRIPT_SETTINGS)
    save_model(spark, source_dir, "recommender", lambda path: R.save_recommender(model, path))
    report = error_report(model.transform(s.ratings), "split")
    return write_and_read(report, out(spark, source_dir, "recommender_error"))


def predict_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation ratings with the fitted model's prediction (NaN when cold)."""
    s = rating_split(spark, source_dir)
    model = R.fit_recommender(s.train, **SCRIPT_SETTINGS)
    pred = R.predict_ratings(model, s.validation)
    return write_and_read(pred.select("review_id", "user_ix", "biz_ix", "stars",
                                      F.col("prediction").cast("float")),
                          out(spark, source_dir, "validation_predictions"))


def prediction_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation ratings submitted against those scorable from train ids."""
    s = rating_split(spark, source_dir)
    users = s.train.select("user_ix").distinct()
    items = s.train.select("biz_ix").distinct()
    marked = (s.validation.join(users.withColumn("_u", F.lit(1)), "user_ix", "left")
              .join(items.withColumn("_i", F.lit(1)), "biz_ix", "left")
              .withColumn("prediction", F.when(F.col("_u").isNotNull() & F.col("_i").isNotNull(),
                                               F.lit(0.0)).otherwise(F.lit(float("nan")))))
    return coverage(marked)


def item_mean_baseline_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of predicting each validation rating by its business's mean
    training stars; the bar a useful model must clear."""
    s = rating_split(spark, source_dir)
    means = s.train.groupBy("biz_ix").agg(F.avg("stars").alias("prediction"))
    pred = s.validation.join(means, "biz_ix", "left")
    return error_report(pred, None).select(F.col("ratings").alias("submitted"), "scored", "rmse")


def tune_recommender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank chosen by five-fold error on train; the refitted winner is saved
    and scored on validation."""
    s = rating_split(spark, source_dir)
    train = s.train.withColumn("fold", fold_of(F.col("review_id")))
    table, model, _ = R.tune_recommender(train, s.validation, RANK_GRID)
    save_model(spark, source_dir, "tuned_rank", lambda path: R.save_recommender(model, path))
    return table


def top_items_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten best businesses per user of the model fitted on train."""
    s = rating_split(spark, source_dir)
    model = R.fit_recommender(s.train, **NOTEBOOK_SETTINGS)
    return write_and_read(R.top_items_per_user(model, 10), out(spark, source_dir, "top_items_per_user"))


def evaluate_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision, recall and ndcg of each user's ten businesses against those they
    gave more than three stars in validation, beside the ten most reviewed for all."""
    s = rating_split(spark, source_dir)
    ratings = s.ratings.checkpoint()
    train, liked = ratings.where("split = 'train'"), ratings.where("split = 'validation' and stars > 3")
    liked = liked.join(train.select("user_ix").distinct(), "user_ix", "left_semi").select("user_ix", "biz_ix").distinct()
    model = R.fit_recommender(train, **NOTEBOOK_SETTINGS)
    lists = {"model": R.top_items_per_user(model, 10, liked), "most_reviewed": most_rated(train, 10)}
    reports = [ranking_report(found, liked, 10).select(F.lit(name).alias("method"), "*") for name, found in lists.items()]
    return write_and_read(reports[0].unionByName(reports[1]), out(spark, source_dir, "recommendation_quality"))


def review_and_tip_recommender(spark: SparkSession, source_dir: str) -> DataFrame:
    """What classifier-rated tips add to the review ratings: rows, users, coverage, and
    the error over those validation ratings that the reviews alone can predict."""
    s = rating_split(spark, source_dir)
    ratings = s.ratings.checkpoint()
    train, validation = ratings.where("split = 'train'"), ratings.where("split = 'validation'")
    (reviews,) = tables(spark, source_dir, "reviews")
    tips = tip_stars(spark, source_dir, reviews.where(split_label(F.col("review_id")) == "train"), "tip_classifier_of_train")
    columns = ["user_ix", "biz_ix", "stars"]
    both = train.select(columns).unionByName(write_and_read(tips.select(columns), out(spark, source_dir, "tip_ratings_of_train")))
    fitted_on = {"reviews": train.select(columns), "reviews_and_tips": both}
    predicted = validation.select(columns)
    for name, rows in fitted_on.items():
        model = R.fit_recommender(rows, **COMBINED_SETTINGS)
        predicted = R.predict_ratings(model, predicted).withColumnRenamed("prediction", name)
    comparable = F.when(is_scored(F.col("reviews")), F.col("stars"))
    errors = predicted.agg(*[x for name in fitted_on for x in (
        F.count_if(is_scored(F.col(name))).alias(f"scored_{name}"), rmse_expr(comparable, F.col(name)).alias(f"rmse_{name}"))],
        F.count("*").alias("submitted"))
    reports = [rows.agg(F.lit(name).alias("training"), F.count("*").alias("train_rows"), F.countDistinct("user_ix").alias("users"))
               .join(errors.select("submitted", F.col(f"scored_{name}").alias("scored"), F.col(f"rmse_{name}").alias("rmse")))  # one row each
               for name, rows in fitted_on.items()]
    return write_and_read(reports[0].unionByName(reports[1]), out(spark, source_dir, "review_and_tip_error"))


def top_users_per_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten best users per business of the model fitted on train."""
    s = rating_split(spark, source_dir)
    model = R.fit_recommender(s.train, **NOTEBOOK_SETTINGS)
    return write_and_read(R.top_users_per_item(model, 10), out(spark, source_dir, "top_users_per_item"))


def similar_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten restaurants most like each rated one, by the factors of a model fitted on all ratings."""
    p = prepared(spark, source_dir)
    model = R.fit_recommender(p.ratings, **NOTEBOOK_SETTINGS)
    names = p.business_map.select("business_id", F.col("biz_ix").cast("long").alias("item"))
    others = names.select(F.col("business_id").alias("similar_business_id"), F.col("item").alias("similar"))
    return (nearest_items(R.item_embeddings(model)).join(names, "item").join(others, "similar")
            .select("business_id", "rank", "similar_business_id", "similarity"))


def save_recommender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit, save (replacing), load again and predict validation ratings with
    both copies; ``same`` says whether the loaded model agrees."""
    s = rating_split(spark, source_dir)
    model = R.fit_recommender(s.train, **SCRIPT_SETTINGS)
    path = save_model(spark, source_dir, "recommender", lambda path: R.save_recommender(model, path))
    loaded = R.load_recommender(path)
    fitted = model.transform(s.validation).select("review_id", F.col("prediction").alias("fitted"))
    again = loaded.transform(s.validation).select("review_id", "user_ix", "biz_ix", "stars",
                                                  F.col("prediction").alias("loaded"))
    both = again.join(fitted, "review_id").select(
        "review_id", "user_ix", "biz_ix", "stars", "fitted", "loaded",
        ((F.col("fitted") == F.col("loaded")) | (F.isnan("fitted") & F.isnan("loaded"))).alias("same"))
    return write_and_read(both, out(spark, source_dir, "reloaded_predictions"))


def _embedding_model(spark: SparkSession, source_dir: str):
    ratings = prepared(spark, source_dir).ratings
    return R.fit_recommender(ratings, **EMBEDDING_SETTINGS)


def item_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One non-negative factor vector of length 8 per business, from all ratings."""
    model = _embedding_model(spark, source_dir)
    return write_and_read(R.item_embeddings(model), out(spark, source_dir, "item_embeddings"))


def item_map_2d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Businesses placed on the plane of the two leading principal axes of
    their factor vectors."""
    factors = item_embeddings(spark, source_dir)
    return write_and_read(R.project_2d(factors), out(spark, source_dir, "item_map_2d"))


def tuned_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole job: tune rank and regularisation, refit, evaluate, save, and
    recommend ten businesses per user and ten users per business."""
    s = rating_split(spark, source_dir)
    train = s.train.withColumn("fold", fold_of(F.col("review_id")))
    table, model, _ = R.tune_recommender(train, s.validation, RANK_REG_GRID)
    write_and_read(table, out(spark, source_dir, "tuning_table"))
    write_and_read(error_report(model.transform(s.ratings), "split"), out(spark, source_dir, "tuned_error"))
    save_model(spark, source_dir, "tuned", lambda path: R.save_recommender(model, path))
    write_and_read(R.top_users_per_item(model, 10), out(spark, source_dir, "tuned_top_users_per_item"))
    return write_and_read(R.top_items_per_user(model, 10), out(spark, source_dir, "tuned_top_items_per_user"))


CURVE_SCHEMA = T.StructType([T.StructField("max_iter", T.IntegerType()),
                             T.StructField("scored", T.LongType()),
                             T.StructField("rmse", T.DoubleType())])


def rmse_by_iterations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation error for 10..50 iterations on one split (sign-free factors)."""
    ratings = rating_split(spark, source_dir).ratings.select("user_ix", "biz_ix", "stars", "split").persist()
    train, validation = (ratings.where(F.col("split") == part) for part in ("train", "validation"))
    try:
        rows = []
        for it in ITERATION_CURVE:
            model = R.fit_recommender(train, rank=8, reg=1.0, max_iter=it, nonnegative=False)
            rep = error_report(model.transform(validation), None).first()
            rows.append((it, int(rep["scored"]), None if rep["rmse"] is None else float(rep["rmse"])))
    finally:
        ratings.unpersist()
    return spark.createDataFrame(rows, CURVE_SCHEMA)


FRACTION_SCHEMA = T.StructType([T.StructField("fraction", T.DoubleType()),
                                T.StructField("train_rows", T.LongType()),
                                T.StructField("scored", T.LongType()),
                                T.StructField("rmse", T.DoubleType())])
TIMING_SCHEMA = T.StructType([T.StructField("fraction", T.DoubleType()),
                              T.StructField("train_rows", T.LongType()),
                              T.StructField("seconds", T.DoubleType())])


def _fraction_runs(spark: SparkSession, source_dir: str):
    """Fits all fractions side by side, each in as many blocks as its share of the cores.

    A factor is sent to every block that needs it, so fewer blocks exchange less."""
    ratings = prepared(spark, source_dir).ratings.persist()
    split = split_label(F.col("review_id"), train_share=0.9, names=("train", "test"))
    blocks = max(LEAST_BLOCKS, spark.sparkContext.defaultParallelism // len(LEARNING_CURVE_FRACTIONS))

    def run(f: float):
        kept = subsample(ratings, F.col("review_id"), f).select("user_ix", "biz_ix", "stars", split.alias("split"))
        train = kept.where(F.col("split") == "train")
        n_train = train.count()
        model, seconds = R.timed_fit(train, rank=8, reg=1.0, max_iter=50, nonnegative=False, blocks=blocks)
        rep = error_report(model.transform(kept.where(F.col("split") == "test")), None).first()
        return f, n_train, rep, seconds

    try:
        ratings.count()  # prepared once, before all fits read them
        with ThreadPoolExecutor(len(LEARNING_CURVE_FRACTIONS)) as pool:
            return list(pool.map(run, LEARNING_CURVE_FRACTIONS))
    finally:
        ratings.unpersist()


def rmse_by_fraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test error per data fraction, each subsample split 90/10."""
    rows = [(float(f), n, int(rep["scored"]), None if rep["rmse"] is None else float(rep["rmse"]))
            for f, n, rep, _ in _fraction_runs(spark, source_dir)]
    return spark.createDataFrame(rows, FRACTION_SCHEMA)


def fit_time_by_fraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds each learning-curve fit takes, per data fraction."""
    rows = [(float(f), n, float(sec)) for f, n, _, sec in _fraction_runs(spark, source_dir)]
    return spark.createDataFrame(rows, TIMING_SCHEMA)
