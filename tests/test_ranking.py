"""Measures of ranked recommendations, on small made-up lists."""


import pytest

from forkrank.operators.ranking import most_rated, ranking_report


def test_hits_at_ranks_two_and_five(spark):
    listed = spark.createDataFrame([(1, r, 100 + r) for r in range(1, 11)], "user_ix int, rank int, biz_ix int")
    relevant = spark.createDataFrame([(1, 102), (1, 105), (1, 7), (1, 7)], "user_ix int, biz_ix int")
    for found in (listed, listed.drop("user_ix")):
        row = ranking_report(found, relevant).first()
        assert row.users == 1
        assert [round(x, 4) for x in (row.precision, row.recall, row.ndcg)] == [0.2, 0.6667, 0.4776]


def test_means_over_users_count_those_without_hits(spark):
    listed = spark.createDataFrame([(1, 1, 5), (1, 2, 6), (2, 1, 5)], "user_ix int, rank int, biz_ix int")
    relevant = spark.createDataFrame([(1, 5), (1, 6), (2, 9)], "user_ix int, biz_ix int")
    assert tuple(ranking_report(listed, relevant, k=2).first()) == pytest.approx((2, 0.5, 0.5, 0.5))


def test_no_users_give_nulls(spark):
    none = spark.createDataFrame([], "user_ix int, biz_ix int")
    listed = spark.createDataFrame([(1, 5)], "rank int, biz_ix int")
    assert tuple(ranking_report(listed, none).first()) == (0, None, None, None)


def test_most_rated_prefers_the_smaller_item(spark):
    ratings = spark.createDataFrame([(i,) for i in (9, 9, 4, 4, 7, 7, 7, 1)], "biz_ix int")
    assert sorted((r["rank"], r.biz_ix) for r in most_rated(ratings, 3).collect()) == [(1, 7), (2, 4), (3, 9)]
    assert most_rated(ratings.limit(0), 3).count() == 0
