"""Shared inputs of the jobs: raw tables, the allow-list and rated reviews."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkrank.config import output_path
from forkrank.operators.ratings import PreparedRatings, prepare_ratings
from forkrank.operators.sampling import split_label
from forkrank.sources.shell import extract_ids
from forkrank.sources.tables import load_table
from forkrank.sources.versions import save_version, write_version


def tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, source_dir, n) for n in names]


def allow_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct allow-listed business ids recovered from the shell output."""
    (lines,) = tables(spark, source_dir, "shell_lines")
    return extract_ids(lines)


def prepared(spark: SparkSession, source_dir: str) -> PreparedRatings:
    reviews, tips = tables(spark, source_dir, "reviews", "tips")
    return prepare_ratings(reviews, tips, allow_list(spark, source_dir))


@dataclass
class RatingSplit:
    ratings: DataFrame  # review_id, user_ix, biz_ix, stars, split
    train: DataFrame
    validation: DataFrame


def rating_split(spark: SparkSession, source_dir: str) -> RatingSplit:
    """Rated reviews of allow-listed businesses with the 80/20 hash split."""
    ratings = prepared(spark, source_dir).ratings.withColumn("split", split_label(F.col("review_id")))
    return RatingSplit(ratings, ratings.where(F.col("split") == "train"),
                       ratings.where(F.col("split") == "validation"))


def out(spark: SparkSession, source_dir: str, *parts: str) -> str:
    return output_path(spark, source_dir, *parts)


def save_model(spark: SparkSession, source_dir: str, name: str, save: Callable[[str], None]) -> str:
    """Save a model as the current version of ``name`` and return its folder."""
    return save_version(spark, out(spark, source_dir, "models", name), save)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the current version of ``path`` and return a scan of what was written."""
    return write_version(df, path)
