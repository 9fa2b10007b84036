"""Batch ingest of reviews and tips into merged, rerun-safe tables.

Reviews merge on ``review_id``: only ids not yet in the table are
appended, so a rerun or a resumed load adds nothing twice (a
load that stopped half-way is completed).  Tips merge on all four key fields:
a load compares only the months it touches and appends what the table lacks, so
no file is rewritten and earlier results stay readable.
Every load keeps its rejected rows in a quarantine folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkrank.operators.validation import TIP_KEY, merge_tips, review_problem, tip_problem
from forkrank.plans.common import out, tables
from forkrank.sources.tables import REVIEW_COLUMNS, TIP_COLUMNS, TIPS
from forkrank.sources.versions import holds_data, new_version, write_files


def merge_reviews(spark: SparkSession, raw: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Validate, quarantine and merge reviews into ``table`` on review_id."""
    checked = raw.withColumn("reason", review_problem(raw))
    write_files(checked.where(F.col("reason").isNotNull()), new_version(quarantine))
    valid = checked.where(F.col("reason").isNull()).select(*REVIEW_COLUMNS).dropDuplicates(["review_id"])
    if holds_data(spark, table):
        existing = spark.read.parquet(table).select("review_id")
        valid = valid.join(existing, "review_id", "left_anti")
    valid.write.mode("append").parquet(table)
    return spark.read.parquet(table)


def ingest_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated reviews merged into the review table, one row per review_id."""
    (raw,) = tables(spark, source_dir, "reviews")
    return merge_reviews(spark, raw, out(spark, source_dir, "review_table"),
                         out(spark, source_dir, "review_quarantine"))


def _tip_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(T.StructType([*TIPS.fields, T.StructField("month", T.IntegerType())])).parquet(table)


def _unknown_tips(spark: SparkSession, tips: DataFrame, table: str) -> DataFrame:
    """``tips`` that ``table`` lacks or holds with fewer compliments only."""
    months = [r.month for r in tips.select("month").distinct().collect()]  # calendar months, not data
    held = _tip_table(spark, table).where(F.col("month").isin(months))
    both = tips.withColumn("held", F.lit(False)).unionByName(held.withColumn("held", F.lit(True)))
    count, known = F.col("compliment_count"), F.col("held")
    return (both.groupBy("month", *TIP_KEY)
            .agg(F.max(F.when(~known, count)).alias("compliment_count"), F.max(F.when(known, count)).alias("before"),
                 F.bool_or(~known).alias("new"), F.bool_or(known).alias("old"))
            .where("new and (not old or compliment_count > before or (compliment_count is not null and before is null))")
            .select(*TIP_COLUMNS, "month"))


def merge_tip_rows(spark: SparkSession, raw: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Validate, quarantine and merge tips into ``table``, which is partitioned by month.

    A tip loaded again with more compliments is appended once more; the returned
    rows hold the largest count."""
    checked = raw.withColumn("reason", tip_problem(raw))
    write_files(checked.where(F.col("reason").isNotNull()), new_version(quarantine))
    tips = merge_tips(checked.where(F.col("reason").isNull()))
    tips = tips.select(*TIP_COLUMNS, (F.year("day") * 100 + F.month("day")).alias("month"))
    if holds_data(spark, table):
        tips = _unknown_tips(spark, tips, table)
    tips.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(table)  # splits a large month
    return merge_tips(_tip_table(spark, table))


def ingest_tips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated tips merged on (user, business, date, text)."""
    (raw,) = tables(spark, source_dir, "tips")
    return merge_tip_rows(spark, raw, out(spark, source_dir, "tips_by_month"), out(spark, source_dir, "tip_quarantine"))
