"""From raw documents to token ids: the stages of a training corpus.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame that is
written as Parquet before the next one reads it.  All but the last return the
columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkrank.config import ensure_checkpoint_dir
from forkrank.llm import language_id, passage_dedup, piece_codec, simhash
from forkrank.llm.queries import piece_model, source_mix
from forkrank.sources.tables import load_table

MIN_LANGUAGE_SCORE = 0.2


def identified_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents without a letter and those whose n-grams fit no learned language."""
    filters = language_id.learn_languages(docs)
    found = docs.withColumn("__found", language_id.identify_language(F.col("text"), filters))
    return found.where((F.col("__found.language") != language_id.UNDETERMINED) & (F.col("__found.score") >= MIN_LANGUAGE_SCORE)).drop("__found")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds; documents of which nothing is left go."""
    cut = passage_dedup.remove_repeated_passages(docs, removed="__removed").where((F.size("__removed") == 0) | (F.col("text") != ""))
    return cut.withColumn("n_chars", F.when(F.size("__removed") == 0, F.col("n_chars")).otherwise(F.length("text"))).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Takes documents as often as the sources' weights ask: a row for each time."""
    mixed, _, _ = source_mix(docs)
    return mixed.where("times > 0").select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packed token ids of each text, their number, and whether they decode to it."""
    found = docs.withColumn("__found", piece_codec.encode_pieces(F.col("text"), piece_model()))
    return found.select("doc_id", "lang", "source", piece_codec.piece_count(F.col("__found.ids")).alias("n_tokens"), "__found.ids",
                        F.col("text").eqNullSafe(F.col("__found.text")).alias("decodes"))


STAGES = [
    ("language ID", identified_language),
    ("SimHash near-dedup", without_near_duplicates),
    ("substring dedup", without_repeated_passages),
    ("mixing sources", mixed_sources),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is written to a
    folder of its own beside the session's checkpoints."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = load_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
