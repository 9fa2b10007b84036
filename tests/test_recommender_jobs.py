"""Recommender, sentiment and topic jobs on the smallest sample: what must hold whatever the model learns."""

import math
from threading import Barrier

import pytest
from forkrank.plans import ratings, recommend


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def lists(rows, owner, other):
    """The items of each owner in order of rank."""
    found = {}
    for row in sorted(rows, key=lambda r: (r[owner], r["rank"])):
        found.setdefault(row[owner], []).append(row)
    for owned in found.values():
        assert [r["rank"] for r in owned] == list(range(1, len(owned) + 1))
        assert len({r[other] for r in owned}) == len(owned)
        assert all(a.score >= b.score for a, b in zip(owned, owned[1:]))
    return found


def test_top_users_of_each_business(spark, small):
    found = lists(recommend.top_users_per_item(spark, small).collect(), "biz_ix", "user_ix")
    assert found and len({len(users) for users in found.values()}) == 1


def test_a_loaded_recommender_predicts_the_same(spark, small):
    rows = recommend.save_recommender(spark, small).collect()
    assert rows and all(r.same for r in rows)


def test_tuned_job_picks_from_its_grid(spark, small, monkeypatch):
    monkeypatch.setattr(recommend, "RANK_REG_GRID", [(2, 0.1)])
    assert lists(recommend.tuned_recommendations(spark, small).collect(), "user_ix", "biz_ix")


def test_learning_curves(spark, small, monkeypatch):
    monkeypatch.setattr(recommend, "ITERATION_CURVE", (1, 3))
    monkeypatch.setattr(recommend, "LEARNING_CURVE_FRACTIONS", (0.5,))
    by_iterations = recommend.rmse_by_iterations(spark, small).orderBy("max_iter").collect()
    assert [r.max_iter for r in by_iterations] == [1, 3] and by_iterations[0].scored == by_iterations[1].scored
    (error,), (time,) = recommend.rmse_by_fraction(spark, small).collect(), recommend.fit_time_by_fraction(spark, small).collect()
    assert error.train_rows == time.train_rows > 0 and time.seconds > 0


def test_evaluated_recommendations(spark, small):
    rows = {r.method: r for r in recommend.evaluate_recommendations(spark, small).collect()}
    assert rows.keys() == {"model", "most_reviewed"} and rows["model"].users == rows["most_reviewed"].users > 0
    assert all(0 <= x <= 1 for r in rows.values() for x in (r.precision, r.recall, r.ndcg))


def test_tips_only_add(spark, small):
    rows = {r.training: r for r in recommend.review_and_tip_recommender(spark, small).collect()}
    alone, both = rows["reviews"], rows["reviews_and_tips"]
    assert alone.submitted == both.submitted
    assert alone.train_rows < both.train_rows and alone.users <= both.users and alone.scored <= both.scored


def test_learning_curve_fits_share_the_cores(spark, small, monkeypatch):
    """All fits run at once, in no more blocks than their share of the cores, so that few copies of the factors are sent."""
    fractions, fit, blocks = recommend.LEARNING_CURVE_FRACTIONS, recommend.R.timed_fit, []
    together = Barrier(len(fractions))

    def one_iteration(train, **settings):
        together.wait(120)
        blocks.append(settings["blocks"])
        return fit(train, **settings | {"max_iter": 1})

    monkeypatch.setattr(recommend.R, "timed_fit", one_iteration)
    rows = recommend.rmse_by_fraction(spark, small).collect()
    assert [r.fraction for r in rows] == list(fractions)
    assert blocks == [max(3, spark.sparkContext.defaultParallelism // len(fractions))] * len(fractions)
