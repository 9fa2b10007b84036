"""Jobs that turn reviews, tips and the allow-list into id maps and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkrank.operators.indexing import dense_index, extend_index, frequency_index, id_universe
from forkrank.operators.ratings import (attach_item_index, attach_user_index, build_business_map, build_user_map,
                                        distinct_reviews, restrict_to_ids)
from forkrank.operators.sampling import fractions_holding, split_label, unseen_shares
from forkrank.plans.common import allow_list, out, prepared, tables, write_and_read
from forkrank.sources import io
from forkrank.sources.tables import REVIEW_COLUMNS, TIP_COLUMNS


def extract_allow_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow-listed ids from the shell output, written one per line."""
    ids = allow_list(spark, source_dir)
    return io.read_id_list(spark, io.write_id_list(ids, out(spark, source_dir, "allow_list")))


def build_user_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense user index in ascending id order, written as the user map."""
    return write_and_read(build_user_map(*tables(spark, source_dir, "reviews", "tips")), out(spark, source_dir, "user_map"))


def build_business_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business index over reviews and tips, restricted to the allow-list."""
    business_map = build_business_map(*tables(spark, source_dir, "reviews", "tips"), allow_list(spark, source_dir))
    return write_and_read(business_map, out(spark, source_dir, "business_map"))


def prepare_rating_triples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating triples of allow-listed businesses; writes both maps, the
    triples, the indexed tips and all reviews with both indices."""
    p = prepared(spark, source_dir)
    user_map = write_and_read(p.user_map, out(spark, source_dir, "user_map"))
    business_map = write_and_read(p.business_map, out(spark, source_dir, "business_map"))
    reviews, tips = tables(spark, source_dir, "reviews", "tips")
    # The written maps are reused so that the indices are computed once.
    unique = distinct_reviews(reviews)
    triples = (attach_user_index(attach_item_index(unique.select("user_id", "business_id", "stars"),
                                                   business_map), user_map)
               .select("user_ix", "biz_ix", "stars"))
    write_and_read(attach_user_index(attach_item_index(tips, business_map), user_map)
                   .select(*TIP_COLUMNS, "user_ix", "biz_ix"), out(spark, source_dir, "indexed_tips"))
    write_and_read(unique.join(business_map, "business_id", "left").join(user_map, "user_id", "left")
                   .select(*REVIEW_COLUMNS, "user_ix", "biz_ix"), out(spark, source_dir, "indexed_reviews"))
    return write_and_read(triples, out(spark, source_dir, "rating_triples"))


def index_tips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tips of allow-listed businesses with both indices."""
    return prepared(spark, source_dir).indexed_tips


def index_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every review with both indices; biz_ix is null outside the allow-list."""
    return prepared(spark, source_dir).indexed_reviews


def frequency_index_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users numbered by review count descending, ties by id."""
    (reviews,) = tables(spark, source_dir, "reviews")
    return frequency_index(distinct_reviews(reviews), "user_id", "user_ix", count_col="reviews") \
        .select("user_id", "reviews", "user_ix")


def split_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """``review_id, split``: the reproducible 80/20 split."""
    (reviews,) = tables(spark, source_dir, "reviews")
    return (reviews.select("review_id").distinct()
            .select("review_id", split_label(F.col("review_id")).alias("split")))


LEARNING_CURVE_FRACTIONS = (0.25, 0.5, 0.75, 0.99)


def subsample_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """``fraction, review_id, split``: kept reviews per fraction, split 90/10."""
    (reviews,) = tables(spark, source_dir, "reviews")
    label = split_label(F.col("review_id"), train_share=0.9, names=("train", "test"))
    return (reviews.select("review_id").distinct()
            .select(F.explode(fractions_holding(F.col("review_id"), LEARNING_CURVE_FRACTIONS)).alias("fraction"),
                    "review_id", label.alias("split")))


SPLIT_SEEDS = (42, 43, 44, 45, 46)


def user_cold_start_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of validation users and businesses that a model fitted on train
    has never seen, for several split seeds."""
    (reviews,) = tables(spark, source_dir, "reviews")
    rated = restrict_to_ids(distinct_reviews(reviews.select("review_id", "user_id", "business_id")),
                            allow_list(spark, source_dir), "business_id")
    return unseen_shares(rated, F.col("review_id"),
                         {"user_id": ("user", "users"), "business_id": ("business", "businesses")}, SPLIT_SEEDS)


NEW_FEEDBACK_FROM = "2016-01-01"


def update_id_maps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extend the user map built from older feedback with users first seen
    from 2016 on; existing numbers never change."""
    reviews, tips = tables(spark, source_dir, "reviews", "tips")
    old_rows = [f.where(F.col("date") < NEW_FEEDBACK_FROM) for f in (reviews, tips)]
    new_rows = [f.where(F.col("date") >= NEW_FEEDBACK_FROM) for f in (reviews, tips)]
    old_map = write_and_read(dense_index(id_universe(old_rows, "user_id"), "user_id", "user_ix"),
                             out(spark, source_dir, "user_map_before_2016"))
    extended = extend_index(old_map, id_universe(new_rows, "user_id"), "user_id", "user_ix")
    return write_and_read(extended, out(spark, source_dir, "user_map_extended"))


def _written_ratings_csv(spark: SparkSession, source_dir: str) -> str:
    (reviews,) = tables(spark, source_dir, "reviews")
    unique = distinct_reviews(reviews).select("user_id", "business_id", "stars")
    users = dense_index(unique, "user_id", "_u")
    items = dense_index(unique, "business_id", "_b")
    encoded = (unique.join(users, "user_id").join(items, "business_id")
               .select(F.col("_u").alias("user_id"), F.col("_b").alias("business_id"), "stars"))
    return io.write_ratings_csv(encoded, out(spark, source_dir, "ratings_csv"))


def export_ratings_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every review as integer user, integer business and stars, written as CSV."""
    path = _written_ratings_csv(spark, source_dir)
    return spark.read.schema("user_id int, business_id int, stars int").option("header", True).csv(path)


def read_ratings_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ratings CSV of the reviews, then read it back strictly."""
    return io.read_ratings_csv(spark, _written_ratings_csv(spark, source_dir))
