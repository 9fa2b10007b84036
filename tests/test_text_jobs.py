"""Text, topic and recommendation jobs against plain Python and their laws."""

import math
from forkrank.plans import recommend, text


def test_recommended_restaurants_laws(spark, data_dir):
    rows = recommend.recommend_restaurants(spark, f"{data_dir}/sf0.001").collect()
    lists = {}
    for row in sorted(rows, key=lambda r: (r.user_id, r["rank"])):
        lists.setdefault(row.user_id, []).append(row)
    assert lists
    for recommended in lists.values():
        assert [r["rank"] for r in recommended] == list(range(1, len(recommended) + 1)) and len(recommended) <= 10
        assert len({r.business_id for r in recommended}) == len(recommended)
        assert all(a.score >= b.score for a, b in zip(recommended, recommended[1:]))


def test_classifier_report_equals_its_scores(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    report = {r.metric: r.value for r in text.evaluate_text_classifier(spark, folder).collect()}
    rows = text.naive_bayes_scores(spark, folder).collect()
    assert math.isclose(report["accuracy"], sum(r.label == r.prediction for r in rows) / len(rows))
    good, bad = ([r.prob_1 for r in rows if r.label == label] for label in (1, 0))
    wins = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert math.isclose(report["area_under_roc"], wins / (len(good) * len(bad)), abs_tol=1e-9)


def test_reviews_carry_no_sketch_of_their_own(spark, scratch_dir):
    """Made-up reviews: copies, a null business and a null id."""
    rows = [("r1", "u1", "b"), ("r1", "u1", "b"), ("r2", "u2", "b"), ("r3", "u1", None), (None, "u3", "c")]
    spark.createDataFrame(rows, "review_id string, user_id string, business_id string").write.parquet(scratch_dir + "/reviews.parquet")
    result = text.approx_distinct_reviewers(spark, scratch_dir)
    assert {tuple(r) for r in result.collect()} == {("b", 2, 2.0), (None, 1, 1.0), ("c", 0, 1.0)}
    plan = result._jdf.queryExecution().sparkPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketches and not any("review_id" in line for line in sketches)
