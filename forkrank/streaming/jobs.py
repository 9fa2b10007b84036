"""Streaming versions of ingest, indexing and scoring."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkrank.functions.text import probability_to_stars, score_to_rating
from forkrank.operators import naive_bayes as NB
from forkrank.operators.indexing import ordered_index
from forkrank.operators.sentiment import Lexicon, score_texts
from forkrank.operators.validation import TIP_KEY, review_problem, tip_day, tip_problem
from forkrank.plans.common import allow_list, out, prepared, save_model, tables
from forkrank.sources.tables import REVIEW_COLUMNS
from forkrank.sources.versions import current_version
from forkrank.streaming.common import (batch_folder, latest_per_key, read_batches, run_available,
                                       stream_table)


def _paths(spark: SparkSession, source_dir: str, name: str) -> dict[str, str]:
    root = out(spark, source_dir, "streams", name)
    return {k: f"{root}/{k}" for k in ("table", "quarantine", "checkpoint", "quarantine_checkpoint")}


def _quarantine(stream: DataFrame, reason, p: dict[str, str]) -> None:
    q = (stream.withColumn("reason", reason).where(F.col("reason").isNotNull())
         .writeStream.format("parquet").option("path", p["quarantine"])
         .option("checkpointLocation", p["quarantine_checkpoint"]).trigger(availableNow=True).start())
    run_available(q)


def ingest_review_stream(stream: DataFrame, p: dict[str, str]) -> None:
    """Valid reviews, deduplicated on review_id across batches (the seen ids
    live in the checkpointed state), appended by the exactly-once file sink."""
    valid = (stream.withColumn("_reason", review_problem(stream)).where(F.col("_reason").isNull())
             .select(*REVIEW_COLUMNS).dropDuplicates(["review_id"]))
    q = (valid.writeStream.format("parquet").option("path", p["table"])
         .option("checkpointLocation", p["checkpoint"]).trigger(availableNow=True).start())
    run_available(q)


def stream_ingest_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews ingested from arriving files, one row per valid review_id."""
    p = _paths(spark, source_dir, "reviews")
    _quarantine(stream_table(spark, source_dir, "reviews"),
                review_problem(stream_table(spark, source_dir, "reviews")), p)
    ingest_review_stream(stream_table(spark, source_dir, "reviews"), p)
    return spark.read.parquet(p["table"])


TIP_TABLE_SCHEMA = "user_id string, business_id string, date string, text string, compliment_count int, day date"


def stream_ingest_tips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tips merged on their four key fields as files arrive; each batch
    writes the updated keys to its own folder and the table is the newest
    row per key."""
    p = _paths(spark, source_dir, "tips")
    src = stream_table(spark, source_dir, "tips")
    _quarantine(src, tip_problem(src), p)
    valid = stream_table(spark, source_dir, "tips")
    valid = valid.withColumn("_reason", tip_problem(valid)).where(F.col("_reason").isNull())
    merged = (valid.groupBy(*TIP_KEY).agg(F.max("compliment_count").cast("int").alias("compliment_count"))
              .withColumn("day", tip_day(F.col("date"))))

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(batch_folder(p["table"], batch_id))

    q = (merged.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", p["checkpoint"]).trigger(availableNow=True).start())
    run_available(q)
    return latest_per_key(read_batches(spark, p["table"], TIP_TABLE_SCHEMA), TIP_KEY)


def stream_user_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """User index grown batch by batch: new ids get the next free numbers in
    ascending order; a replayed batch rewrites only its own folder."""
    p = _paths(spark, source_dir, "user_index")
    users = (stream_table(spark, source_dir, "reviews").select("user_id")
             .unionByName(stream_table(spark, source_dir, "tips").select("user_id")))

    def add_batch(df: DataFrame, batch_id: int) -> None:
        fresh = df.where(F.col("user_id").isNotNull() & (F.col("user_id") != "")).distinct()
        existing = read_batches(spark, p["table"], "user_id string, user_ix int")
        earlier = existing.where(F.col("batch") < batch_id).select("user_id", "user_ix")
        m = earlier.count()
        new = fresh.join(earlier.select("user_id"), "user_id", "left_anti")
        numbered = ordered_index(new, [F.col("user_id").asc()], "_local")
        numbered.select("user_id", (F.lit(m) + F.col("_local")).cast("int").alias("user_ix")) \
            .write.mode("overwrite").parquet(batch_folder(p["table"], batch_id))

    q = (users.writeStream.foreachBatch(add_batch).option("checkpointLocation", p["checkpoint"])
         .trigger(availableNow=True).start())
    run_available(q)
    return read_batches(spark, p["table"], "user_id string, user_ix int").select("user_id", "user_ix")


def stream_tip_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every arriving tip scored with the (fixed) lexicon and mapped to 1-5."""
    p = _paths(spark, source_dir, "tip_sentiment")
    (lexicon,) = tables(spark, source_dir, "lexicon")
    lex = Lexicon.from_table(lexicon)
    scored = score_texts(stream_table(spark, source_dir, "tips").select("user_id", "business_id", "date", "text"), lex)
    rated = scored.withColumn("final_rating", score_to_rating(F.col("score")))
    q = (rated.writeStream.format("parquet").option("path", p["table"])
         .option("checkpointLocation", p["checkpoint"]).trigger(availableNow=True).start())
    run_available(q)
    return spark.read.parquet(p["table"])


DAILY_SCHEMA = "business_id string, day date, reviews bigint, mean_stars double"


def stream_daily_business_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business and day review counts and mean stars, kept current as
    reviews arrive.  Late rows update their own day: there is no watermark,
    and repeated review ids are dropped by the deduplication state."""
    p = _paths(spark, source_dir, "daily_business_reviews")
    daily = (stream_table(spark, source_dir, "reviews").dropDuplicates(["review_id"])
             .groupBy("business_id", F.to_date("date").alias("day"))
             .agg(F.count("*").alias("reviews"), F.avg("stars").alias("mean_stars")))

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(batch_folder(p["table"], batch_id))

    q = (daily.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", p["checkpoint"]).trigger(availableNow=True).start())
    run_available(q)
    return latest_per_key(read_batches(spark, p["table"], DAILY_SCHEMA), ["business_id", "day"])


RATED_TIP_SCHEMA = "business_id string, user_id string, text string, prob_1 double, stars int"


def stream_rate_tips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arriving tips of allow-listed businesses rated with a classifier fitted
    once on all reviews; repeats of (user, business, text) add nothing.

    The first start fits and publishes the model and restarts use it again.
    The remembered tips and the stored ratings carry the original ids; index
    numbers are attached when the table is read, so renumbering cannot make an
    old tip look new."""
    p = _paths(spark, source_dir, "rate_tips")
    model_path = current_version(spark, out(spark, source_dir, "models", "stream_tip_classifier"))
    if model_path is None:
        fitted = NB.fit_text_classifier(NB.labelled_corpus(tables(spark, source_dir, "reviews")[0]), n=3)
        model_path = save_model(spark, source_dir, "stream_tip_classifier", fitted.save)
    model = NB.NaiveBayesModel.load(spark, model_path)
    prep = prepared(spark, source_dir)
    listed = stream_table(spark, source_dir, "tips").join(allow_list(spark, source_dir), "business_id")
    fresh = listed.select("user_id", "business_id", "text").dropDuplicates(["user_id", "business_id", "text"])

    def rate_batch(df: DataFrame, batch_id: int) -> None:
        batch = df.persist(StorageLevel.MEMORY_AND_DISK)
        scored = NB.classify_text(model, batch, n=3)
        (scored.select("business_id", "user_id", "text", "prob_1",
                       probability_to_stars(F.col("prob_1")).alias("stars"))
         .write.mode("overwrite").parquet(batch_folder(p["table"], batch_id)))
        batch.unpersist()

    q = (fresh.writeStream.foreachBatch(rate_batch).option("checkpointLocation", p["checkpoint"])
         .trigger(availableNow=True).start())
    run_available(q)
    rated = read_batches(spark, p["table"], RATED_TIP_SCHEMA)
    return (rated.join(prep.business_map, "business_id").join(prep.user_map, "user_id", "left")
            .select("biz_ix", "user_ix", "text", "prob_1", "stars"))
