"""The operators applied to the tables of one folder, with production settings.

Every function takes ``(spark, source_dir)`` and covers whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkrank.llm import (centroids, chat_format, collocations, html_text, language_id, line_quality, mixing, passage_dedup, piece_codec,
                          simhash, token_counts, url_filter, vector_graph)
from forkrank.sources.tables import load_table

PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
SOURCE_WEIGHTS = (5, 2, 1)


def piece_model() -> bytes:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return piece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    model = piece_model()
    documents = load_table(spark, source_dir, "documents")
    found = documents.select("doc_id", piece_codec.encode_pieces(F.col("text"), model).alias("found")).select("doc_id", "found.*")
    return found.select("doc_id", piece_codec.piece_count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block for every page by the listed hosts and paths; unlisted pages are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = load_table(spark, source_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def source_weight_targets(sizes: dict) -> dict:
    """Targets by the weights 5, 2, 1, repeating over the sources in code point order, null last."""
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    return mixing.capped_targets(sizes, {s: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, s in enumerate(ordered)})


def source_mix(documents: DataFrame) -> tuple[DataFrame, dict, dict]:
    return mixing.mix_sources(documents, F.array("source"), mixing.word_count(F.col("text")), source_weight_targets, ["doc_id", "text"])


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    documents = load_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    mixed, sizes, targets = source_mix(documents)
    known = spark.createDataFrame([(s, n, float(targets[s])) for s, n in sizes.items()], "name string, source_size long, target double")
    return (mixed.join(F.broadcast(known), F.col("row.source").eqNullSafe(F.col("name")))  # one row for each source
            .select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")))


def token_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words and greedy word-piece tokens of every document."""
    counts = token_counts.count_pieces(F.col("text"), piece_model())
    return load_table(spark, source_dir, "documents").select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base rule counts of every document, and whether it is kept by them and by its share of content lines."""
    documents = load_table(spark, source_dir, "documents")
    model = line_quality.learn_lines(documents, load_table(spark, source_dir, "labels"))
    judged = documents.select("doc_id", line_quality.judge_lines(F.col("text"), model).alias("judged")).select("doc_id", "judged.*")
    failed = (F.col("n_words") < line_quality.MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (judged.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= line_quality.MIN_CONTENT)))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth id."""
    return vector_graph.nearest_vectors(load_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by the checksum of their ids, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of those that are not held out."""
    documents = load_table(spark, source_dir, "documents")
    filters = language_id.learn_languages(documents.where(~is_held_out(F.col("doc_id"))))
    return (documents.select("doc_id", language_id.identify_language(F.col("text"), filters).alias("found"))
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("found.language").alias("lang_pred"), "found.score"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = load_table(spark, source_dir, "pages")
    return (pages.select("page_id", "url", html_text.extract_main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and the spans that were removed."""
    documents = load_table(spark, source_dir, "documents").select("doc_id", "text")
    return passage_dedup.remove_repeated_passages(documents)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    found = simhash.near_duplicates(load_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def clustered_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forty clusters of the embeddings on a grid of 1/256, begun at vectors drawn by the hash of their ids."""
    vectors = load_table(spark, source_dir, "embeddings")
    draw = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found, centres = centroids.cluster_vectors(vectors, centroids.grid(F.col("embedding")), "vec_id", draw)
    return centroids.with_inertia(found, centres)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Each conversation's length as a training text, and digests of what can be read back from it."""
    formatted = chat_format.format_conversations(conversations)
    read = formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                            chat_format.read_conversation(F.col("formatted"), F.col("learned")).alias("found"))
    turns = F.array_join(F.transform("found.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("found.turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("found.learned").cast("long").alias("loss_chars"), F.sha2("found.learned", 256).alias("loss_sha256"),
                       "formatted_chars")


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language whose words keep together."""
    return collocations.mine_collocations(load_table(spark, source_dir, "documents"))
