"""Rating preparation: id maps, rating triples and indexed reviews and tips.

Users are indexed over everyone seen in reviews or tips; businesses are
indexed over the same universe *before* the allow-list is applied, so the
surviving business indices have gaps.  Joins against the maps are plain
equi-joins: the maps hold one row per id, so a hot business or user is
never duplicated and AQE splits any skewed partition of the fact side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from forkrank.operators.indexing import dense_index, id_universe
from forkrank.sources.tables import REVIEW_COLUMNS, TIP_COLUMNS


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id; rows sharing a review_id are copies."""
    return reviews.dropDuplicates(["review_id"])


def build_user_map(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """``user_id, user_ix`` over every user of reviews or tips, ascending id order."""
    return dense_index(id_universe([reviews, tips], "user_id"), "user_id", "user_ix")


def build_business_map(reviews: DataFrame, tips: DataFrame, allow_list: DataFrame) -> DataFrame:
    """``business_id, biz_ix``: indexed over reviews and tips, then restricted
    to the allow-list (a semi join, so repeated list entries do no harm)."""
    full = dense_index(id_universe([reviews, tips], "business_id"), "business_id", "biz_ix")
    return restrict_to_ids(full, allow_list, "business_id")


def restrict_to_ids(id_map: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    return id_map.join(ids.select(key), key, "left_semi")


def attach_item_index(facts: DataFrame, item_map: DataFrame) -> DataFrame:
    """Inner join adding ``biz_ix``; drops businesses without an index."""
    return facts.join(item_map, "business_id", "inner")


def attach_user_index(facts: DataFrame, user_map: DataFrame) -> DataFrame:
    """Left join adding ``user_ix``."""
    return facts.join(user_map, "user_id", "left")


@dataclass
class PreparedRatings:
    """Everything rating preparation produces."""

    user_map: DataFrame
    business_map: DataFrame
    triples: DataFrame
    indexed_tips: DataFrame
    indexed_reviews: DataFrame
    ratings: DataFrame  # review_id, user_ix, biz_ix, stars


def prepare_ratings(reviews: DataFrame, tips: DataFrame, allow_list: DataFrame) -> PreparedRatings:
    """Id maps, triples, indexed tips and all reviews with both indices."""
    user_map = build_user_map(reviews, tips)
    business_map = build_business_map(reviews, tips, allow_list)
    unique = distinct_reviews(reviews)
    ratings = (attach_user_index(attach_item_index(unique.select("review_id", "user_id", "business_id", "stars"),
                                                   business_map), user_map)
               .select("review_id", "user_ix", "biz_ix", "stars"))
    triples = ratings.select("user_ix", "biz_ix", "stars")
    indexed_tips = (attach_user_index(attach_item_index(tips, business_map), user_map)
                    .select(*TIP_COLUMNS, "user_ix", "biz_ix"))
    indexed_reviews = (unique.join(business_map, "business_id", "left")
                       .join(user_map, "user_id", "left")
                       .select(*REVIEW_COLUMNS, "user_ix", "biz_ix"))
    return PreparedRatings(user_map, business_map, triples, indexed_tips, indexed_reviews, ratings)
