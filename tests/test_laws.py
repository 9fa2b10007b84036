"""Laws the jobs must satisfy, checked on the small samples."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from forkrank.plans import ingest, recommend, text
from forkrank.streaming import jobs as streams


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def _set(df):
    return sorted(tuple(None if isinstance(x, float) and math.isnan(x) else
                        (round(x, 9) if isinstance(x, float) else x) for x in r) for r in df.collect())


def test_stream_tips_equal_batch(spark, small):
    assert _set(streams.stream_ingest_tips(spark, small)) == _set(ingest.ingest_tips(spark, small))


def test_stream_reviews_equal_batch(spark, small):
    assert _set(streams.stream_ingest_reviews(spark, small)) == _set(ingest.ingest_reviews(spark, small))


def test_stream_daily_counts_equal_batch(spark, small):
    streamed = streams.stream_daily_business_reviews(spark, small)
    reviews = spark.read.parquet(f"{small}/reviews.parquet").dropDuplicates(["review_id"])
    batch = (reviews.groupBy("business_id", F.to_date("date").alias("day"))
             .agg(F.count("*").alias("reviews"), F.avg("stars").alias("mean_stars")))
    assert _set(streamed) == _set(batch)


def test_stream_rate_tips_equals_batch(spark, small):
    assert _set(streams.stream_rate_tips(spark, small)) == _set(text.rate_tips(spark, small))


def test_stream_user_index_is_dense(spark, small):
    rows = streams.stream_user_index(spark, small).collect()
    assert sorted(r["user_ix"] for r in rows) == list(range(len(rows)))
    users = (spark.read.parquet(f"{small}/reviews.parquet").select("user_id")
             .union(spark.read.parquet(f"{small}/tips.parquet").select("user_id")).distinct().count())
    assert len(rows) == users


def test_top_items_laws(spark, small):
    rows = recommend.top_items_per_user(spark, small).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r["user_ix"], []).append(r)
    for recs in by_user.values():
        recs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in recs] == list(range(1, len(recs) + 1))
        assert len({r["biz_ix"] for r in recs}) == len(recs)
        assert all(a["score"] >= b["score"] for a, b in zip(recs, recs[1:]))


def test_item_map_laws(spark, small):
    xy = np.array([(r["x"], r["y"]) for r in recommend.item_map_2d(spark, small).collect()])
    assert abs(xy[:, 0].mean()) < 1e-6 and abs(xy[:, 1].mean()) < 1e-6
    cov = np.cov(xy.T)
    assert abs(cov[0, 1]) < 1e-6 * max(1.0, cov[0, 0])
    assert cov[0, 0] + 1e-12 >= cov[1, 1]


def test_tuning_picks_one_winner(spark, small):
    rows = recommend.tune_recommender(spark, small).collect()
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["holdout_rmse"] is not None
    best = min(r["mean_rmse"] for r in rows)
    assert chosen[0]["mean_rmse"] == best


def test_approx_distinct_reviewers_within_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    est = {r["business_id"]: r for r in text.approx_distinct_reviewers(spark, folder).collect()}
    exact = {r["business_id"]: r["n"] for r in spark.read.parquet(f"{folder}/reviews.parquet")
             .groupBy("business_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    for b, r in est.items():
        assert abs(r["users_estimate"] - exact[b]) <= 0.15 * exact[b]
        assert r["users_estimate"] <= 1.15 * r["exact_reviews"]


def test_approx_top_terms_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = text.approx_top_terms(spark, folder).collect()
    stops = [r["term"] for r in spark.read.parquet(f"{folder}/stop_terms.parquet").collect()]
    from forkrank.functions.text import content_tokens
    reviews = spark.read.parquet(f"{folder}/reviews.parquet").dropDuplicates(["review_id"])
    true = {(r["stars"], r["term"]): r["n"] for r in reviews.select("stars", F.explode(content_tokens(F.col("text"), stops)).alias("term"))
            .groupBy("stars", "term").agg(F.count("*").alias("n")).collect()}
    for stars in {s for s, _ in true}:
        counts = {term: n for (s, term), n in true.items() if s == stars}
        allowed, got = 0.001 * sum(counts.values()), sorted((r for r in rows if r["stars"] == stars), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == list(range(1, min(20, len(counts)) + 1))
        assert all(counts[r["term"]] <= r["count_estimate"] <= counts[r["term"]] + allowed for r in got)
        assert [r["count_estimate"] for r in got] == sorted((r["count_estimate"] for r in got), reverse=True)
        twentieth = sorted(counts.values(), reverse=True)[:20][-1]
        assert {t for t, n in counts.items() if n > twentieth + allowed} <= {r["term"] for r in got}
