"""Text jobs: cleaning, tokens, n-grams, vocabularies, TF-IDF and the
Naive Bayes review classifier with its evaluation and tip ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkrank.functions import text as X
from forkrank.operators import naive_bayes as NB
from forkrank.operators import vocabulary as V
from forkrank.operators.metrics import classifier_report
from forkrank.operators.ratings import distinct_reviews
from forkrank.functions.hashing import salted_bucket
from forkrank.plans.common import out, prepared, save_model, tables, write_and_read

TOP_TERMS = 20
TRACKED_TERMS = 12_000  # words that the frequent-items sketch holds for each rating


def stop_terms(spark: SparkSession, source_dir: str) -> list[str]:
    """The custom stop-word list (a table of fixed, small size)."""
    (stops,) = tables(spark, source_dir, "stop_terms")
    return [r["term"] for r in stops.select("term").where(F.col("term").isNotNull()).collect()]


def _reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    (reviews,) = tables(spark, source_dir, "reviews")
    return distinct_reviews(reviews)


def clean_review_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review text without punctuation, digits and line breaks."""
    return _reviews(spark, source_dir).select("review_id", X.strip_text(F.col("text")).alias("clean_text"))


def content_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lower-case content words of each review for the topic model."""
    stops = stop_terms(spark, source_dir)
    return _reviews(spark, source_dir).select("review_id", X.content_tokens(F.col("text"), stops).alias("tokens"))


def binary_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive label for reviews with more than three stars."""
    return _reviews(spark, source_dir).select("review_id", "stars", X.binary_label(F.col("stars")).alias("label"))


def tokenize_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of the cleaned text as the classifier sees them."""
    return _reviews(spark, source_dir).select("review_id", X.tokenize(X.strip_text(F.col("text"))).alias("tokens"))


def text_ngrams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word n-grams of orders one and two per review."""
    reviews = _reviews(spark, source_dir).select("review_id", "text")
    rows = F.array(*[F.struct(F.lit(n).alias("n"), X.text_ngrams(F.col("text"), n).alias("grams")) for n in (1, 2)])
    return reviews.select("review_id", F.inline(rows))


def dedupe_labelled_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ``(text, stars)`` pairs, compared before cleaning."""
    (reviews,) = tables(spark, source_dir, "reviews")
    return reviews.select("text", "stars").distinct()


def distinct_texts_by_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cleaned texts per star value."""
    corpus = dedupe_labelled_reviews(spark, source_dir)
    return (corpus.select("stars", X.strip_text(F.col("text")).alias("clean"))
            .groupBy("stars").agg(F.countDistinct("clean").alias("texts")))


def term_presence_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classifier vocabulary per n-gram order, ranked by document frequency."""
    return V.term_presence_vocabulary(dedupe_labelled_reviews(spark, source_dir))


def _content_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    return content_tokens(spark, source_dir)


def term_count_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10,000 most frequent content words across reviews."""
    return V.term_count_vocabulary(_content_tokens(spark, source_dir))


def tf_idf_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """TF x IDF of each review's vocabulary words."""
    tokens = _content_tokens(spark, source_dir)
    vocab = write_and_read(V.term_count_vocabulary(tokens), out(spark, source_dir, "topic_vocabulary"))
    return V.tf_idf(tokens, vocab)


def _classifier_split(spark: SparkSession, source_dir: str) -> DataFrame:
    corpus = NB.labelled_corpus(tables(spark, source_dir, "reviews")[0])
    return corpus.withColumn("split", F.when(salted_bucket("42:", F.col("stars"), F.col("text")) < 8000,
                                             "train").otherwise("validation"))


def naive_bayes_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation texts scored by the 1-2-gram classifier fitted on train."""
    corpus = _classifier_split(spark, source_dir)
    model = NB.fit_text_classifier(corpus.where(F.col("split") == "train"), n=2)
    scored = NB.classify_text(model, corpus.where(F.col("split") == "validation"), n=2)
    return write_and_read(scored.select("text", "stars", "label", "prob_1", "prediction"),
                          out(spark, source_dir, "naive_bayes_scores"))


def evaluate_text_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area under ROC and PR, weighted F1 and accuracy on validation."""
    scored = naive_bayes_scores(spark, source_dir)
    return classifier_report(spark, scored, label="label", score="prob_1", prediction="prediction")


def tip_stars(spark: SparkSession, source_dir: str, reviews: DataFrame, model_name: str) -> DataFrame:
    """Every distinct tip of an allow-listed business with its positive probability and
    stars, from the 1-3-gram classifier fitted on ``reviews`` and saved as ``model_name``."""
    model = NB.fit_text_classifier(NB.labelled_corpus(reviews), n=3)
    model = NB.NaiveBayesModel.load(spark, save_model(spark, source_dir, model_name, model.save))
    tips = prepared(spark, source_dir).indexed_tips.select("user_ix", "biz_ix", "text").distinct()
    scored = NB.classify_text(model, tips, n=3)
    return scored.select("biz_ix", "user_ix", "text", "prob_1", X.probability_to_stars(F.col("prob_1")).alias("stars"))


def rate_tips(spark: SparkSession, source_dir: str) -> DataFrame:
    """1-5 stars for every distinct tip of an allow-listed business from the
    1-3-gram classifier fitted on all reviews; writes the tip ratings table."""
    rated = tip_stars(spark, source_dir, tables(spark, source_dir, "reviews")[0], "tip_classifier")
    result = write_and_read(rated, out(spark, source_dir, "tip_ratings_scored"))
    write_and_read(result.select("biz_ix", "user_ix", "stars"), out(spark, source_dir, "tip_ratings"))
    return result


def approx_top_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most frequent content words per star rating, estimated.

    Tasks keep a frequent-items sketch per rating and only sketches are merged,
    so what is shuffled does not grow with the vocabulary.  A count is never too
    low, and too high by at most 0.03% of the rating's words; it is exact while
    a rating has fewer different words than the sketch tracks.  Words rarer
    than that error are not reported."""
    stops = stop_terms(spark, source_dir)
    tokens = _reviews(spark, source_dir).select("stars", F.explode(X.content_tokens(F.col("text"), stops)).alias("term"))
    top = tokens.groupBy("stars").agg(F.expr(f"approx_top_k(term, {TOP_TERMS}, {TRACKED_TERMS})").alias("top"))
    ordered = F.array_sort(F.transform("top", lambda x: F.struct((-x["count"]).alias("less"), x["item"].alias("term"))))
    return (top.select("stars", F.posexplode(ordered).alias("at", "x"))
            .select("stars", (F.col("at") + 1).alias("rank"), "x.term", (-F.col("x.less")).alias("count_estimate")))


def approx_distinct_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business: exact distinct reviews and a HyperLogLog++ estimate of
    distinct reviewers (2% relative standard deviation).  The two are counted
    apart: together, every single review would carry a sketch of its own."""
    (reviews,) = tables(spark, source_dir, "reviews")
    exact = reviews.select("business_id", "review_id").distinct().groupBy("business_id").agg(F.count("review_id").alias("exact_reviews"))
    users = reviews.groupBy("business_id").agg(F.approx_count_distinct("user_id", rsd=0.02).cast("double").alias("users_estimate"))
    return (exact.unionByName(users, allowMissingColumns=True).groupBy("business_id")
            .agg(F.max("exact_reviews").alias("exact_reviews"), F.max("users_estimate").alias("users_estimate")))
