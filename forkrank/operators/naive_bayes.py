"""Binarised multinomial Naive Bayes over n-gram presence, in closed form.

With smoothing 1 and two classes the model is a handful of grouped counts:

* ``prior_c = ln((n_c + 1) / (n + 2))`` over training texts;
* ``d_ct`` = class-c training texts containing term t;
* ``L_ct = ln((d_ct + 1) / (sum_t d_ct + V))``, V the vocabulary size.

Fitting is one explode of distinct terms per text and one grouped count by
term (partially aggregated, so frequent terms do not skew it).  Scoring
joins each text's distinct terms to the term table; AQE broadcasts the
table when its measured size is small and otherwise shuffles both sides on
the term, splitting skewed term partitions.  Unknown terms drop out in the
join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkrank.config import ensure_checkpoint_dir
from forkrank.functions.text import binary_label, text_terms


def with_terms(df: DataFrame, text: str, n: int, out: str = "terms") -> DataFrame:
    """Adds the distinct n-grams of orders 1..n of the cleaned, tokenised text.

    The grams come from one regex pass per order over the cleaned text."""
    return df.withColumn(out, text_terms(F.col(text), n))


def labelled_corpus(reviews: DataFrame) -> DataFrame:
    """Distinct ``(text, stars)`` pairs with ``label`` (stars > 3)."""
    return (reviews.select("text", "stars").distinct()
            .withColumn("label", binary_label(F.col("stars"))))


@dataclass
class NaiveBayesModel:
    """Term table ``term, log_p0, log_p1`` and the two log priors."""

    terms: DataFrame
    prior0: float
    prior1: float
    missing0: float  # log likelihood of a term never seen in class 0
    missing1: float
    n: int

    def save(self, path: str) -> None:
        spark = self.terms.sparkSession
        self.terms.write.mode("overwrite").parquet(f"{path}/terms")
        spark.createDataFrame([(self.prior0, self.prior1, self.missing0, self.missing1, self.n)],
                              "prior0 double, prior1 double, missing0 double, missing1 double, n int") \
            .write.mode("overwrite").parquet(f"{path}/priors")

    @staticmethod
    def load(spark, path: str) -> "NaiveBayesModel":
        p = spark.read.parquet(f"{path}/priors").first()
        return NaiveBayesModel(spark.read.parquet(f"{path}/terms"), p["prior0"], p["prior1"],
                               p["missing0"], p["missing1"], p["n"])


def fit_text_classifier(train: DataFrame, n: int = 2, smoothing: float = 1.0,
                        text: str = "text", label: str = "label") -> NaiveBayesModel:
    """Fit on rows with ``text`` and a 0/1 ``label``."""
    docs = with_terms(train.select(F.col(label).alias("label"), F.col(text).alias("_text")), "_text", n)
    class_sizes = {r["label"]: r["n"] for r in docs.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n0, n1 = class_sizes.get(0, 0), class_sizes.get(1, 0)
    total = n0 + n1
    ensure_checkpoint_dir(train.sparkSession)
    # The term counts are the model: they are checkpointed once and then
    # serve both the normalising sums and every later scoring join.
    counts = (docs.select("label", F.explode("terms").alias("term"))
              .groupBy("term")
              .agg(F.count_if(F.col("label") == 0).alias("d0"), F.count_if(F.col("label") == 1).alias("d1"))
              .checkpoint(eager=True))
    sums = counts.agg(F.count("*").alias("v"), F.sum("d0").alias("s0"), F.sum("d1").alias("s1")).first()
    v, s0, s1 = int(sums["v"]), int(sums["s0"] or 0), int(sums["s1"] or 0)
    denom0, denom1 = s0 + smoothing * v, s1 + smoothing * v
    terms = counts.select(
        "term",
        F.log((F.col("d0") + smoothing) / F.lit(denom0)).alias("log_p0"),
        F.log((F.col("d1") + smoothing) / F.lit(denom1)).alias("log_p1"))
    prior0 = math.log((n0 + smoothing) / (total + 2 * smoothing))
    prior1 = math.log((n1 + smoothing) / (total + 2 * smoothing))
    miss0 = math.log(smoothing / denom0) if denom0 else float("-inf")
    miss1 = math.log(smoothing / denom1) if denom1 else float("-inf")
    return NaiveBayesModel(terms, prior0, prior1, miss0, miss1, total)


def classify_text(model: NaiveBayesModel, df: DataFrame, n: int = 2, text: str = "text",
                  key: Column | None = None) -> DataFrame:
    """Adds ``raw0, raw1, prob_1, prediction`` to every row of ``df``.

    ``prob_1 = 1 / (1 + e^(raw0 - raw1))``; prediction is 1 when raw1 > raw0."""
    k = key if key is not None else F.md5(F.coalesce(F.col(text), F.lit("")))
    keyed = df.withColumn("_key", k)
    # Terms are taken once per distinct text: rows repeating a text share its key.
    texts = keyed.select("_key", text).dropDuplicates(["_key"])
    exploded = (with_terms(texts, text, n).select("_key", F.explode("terms").alias("term"))
                .join(model.terms, "term", "inner"))
    sums = exploded.groupBy("_key").agg(F.sum("log_p0").alias("_l0"), F.sum("log_p1").alias("_l1"))
    scored = (keyed.join(sums, "_key", "left")
              .withColumn("raw0", F.lit(model.prior0) + F.coalesce("_l0", F.lit(0.0)))
              .withColumn("raw1", F.lit(model.prior1) + F.coalesce("_l1", F.lit(0.0))))
    return (scored.withColumn("prob_1", F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("raw0") - F.col("raw1"))))
            .withColumn("prediction", F.when(F.col("raw1") > F.col("raw0"), 1).otherwise(0).cast("int"))
            .drop("_key", "_l0", "_l1"))
