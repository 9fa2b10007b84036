import math
import os

import duckdb
import numpy as np
import pytest

from forkrank.operators import recommender as R
from forkrank.plans import ingest, ratings, recommend, text
from forkrank.sources import io
from forkrank.streaming import jobs as streams

TABLES = ["business_docs", "reviews", "tips", "shell_lines", "lexicon", "stop_terms"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def test_ingest_reviews_is_rerun_safe(spark, data_dir):
    folder = f"{data_dir}/odd"
    first = ingest.ingest_reviews(spark, folder).count()
    second = ingest.ingest_reviews(spark, folder).count()
    raw = spark.read.parquet(f"{folder}/reviews.parquet")
    assert first == second == raw.select("review_id").distinct().count()


def test_ingest_tips_is_rerun_safe(spark, data_dir):
    folder = f"{data_dir}/odd"
    a = sorted(tuple(r) for r in ingest.ingest_tips(spark, folder).collect())
    b = sorted(tuple(r) for r in ingest.ingest_tips(spark, folder).collect())
    assert a == b
    assert len({r[:4] for r in a}) == len(a)


def test_ratings_csv_round_trip(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    written = sorted(tuple(r) for r in ratings.export_ratings_csv(spark, folder).collect())
    read = sorted(tuple(r) for r in ratings.read_ratings_csv(spark, folder).collect())
    assert written == read
    reviews = spark.read.parquet(f"{folder}/reviews.parquet").dropDuplicates(["review_id"])
    assert len(read) == reviews.count()


def test_malformed_ratings_csv_stops_the_job(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("user_id,business_id,stars\n1,2,3\nuser_id,business_id,stars\n4,x,5\n")
    with pytest.raises(Exception):
        io.read_ratings_csv(spark, path).collect()
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("user_id,business_id,stars\n1,2,3\nuser_id,business_id,stars\n4,5,6\n")
    assert sorted(tuple(r) for r in io.read_ratings_csv(spark, path).collect()) == [(1, 2, 3), (4, 5, 6)]


def test_recommender_properties(spark):
    rows = [(u, i, float(1 + (u * 7 + i * 3) % 5)) for u in range(12) for i in range(9) if (u + i) % 3]
    df = spark.createDataFrame(rows, "user_ix int, biz_ix int, stars double")
    model = R.fit_recommender(df, rank=3, reg=0.1, max_iter=8)
    users = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    assert all((v >= 0).all() for v in list(users.values()) + list(items.values()))
    top = R.top_items_per_user(model, 4).collect()
    for u, vec in users.items():
        scores = sorted(((float(vec @ w), i) for i, w in items.items()), reverse=True)
        mine = sorted([r for r in top if r["user_ix"] == u], key=lambda r: r["rank"])
        assert len(mine) == 4
        assert [r["score"] for r in mine] == pytest.approx([s for s, _ in scores[:4]], rel=1e-4)
    pairs = spark.createDataFrame([(0, 0), (99, 0)], "user_ix int, biz_ix int")
    pred = {r["user_ix"]: r["prediction"] for r in R.predict_ratings(model, pairs).collect()}
    assert pred[0] == pytest.approx(float(users[0] @ items[0]), rel=1e-4)
    assert math.isnan(pred[99])


def test_train_recommender_report(spark, data_dir):
    report = {r["split"]: r for r in recommend.train_recommender(spark, f"{data_dir}/sf0.01").collect()}
    assert report["train"]["scored"] == report["train"]["ratings"]
    assert 0 <= report["validation"]["scored"] <= report["validation"]["ratings"]
    assert all(math.isfinite(r["rmse"]) and r["rmse"] >= 0 for r in report.values())


def test_stream_ingest_restarts_without_loss_or_repeats(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/odd"
    raw = spark.read.parquet(f"{folder}/reviews.parquet")
    source = os.path.join(scratch_dir, "incoming")
    halves = raw.randomSplit([0.5, 0.5], seed=7)
    halves[0].write.parquet(source + "/part=1")
    paths = {k: os.path.join(scratch_dir, k) for k in ("table", "quarantine", "checkpoint", "quarantine_checkpoint")}
    schema = raw.schema
    stream = lambda: spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source)
    streams.ingest_review_stream(stream(), paths)
    halves[1].write.parquet(source + "/part=2")
    streams.ingest_review_stream(stream(), paths)
    streams.ingest_review_stream(stream(), paths)
    got = spark.read.parquet(paths["table"])
    batch = ingest.merge_reviews(spark, raw, os.path.join(scratch_dir, "batch_table"), os.path.join(scratch_dir, "bq"))
    assert got.count() == got.select("review_id").distinct().count() == batch.count()
