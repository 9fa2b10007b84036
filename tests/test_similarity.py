"""Similar restaurants and cold-start shares."""

import numpy as np

from forkrank.operators.sampling import unseen_shares
from forkrank.operators.similarity import nearest_items
from forkrank.plans import recommend
from pyspark.sql import functions as F


def test_nearest_items_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = {i: rng.random(4).tolist() for i in range(60)}
    vectors |= {60: [0.0] * 4, 61: None, 62: vectors[3]}
    factors = spark.createDataFrame(list(vectors.items()), "biz_ix int, features array<double>")
    found = {}
    for row in nearest_items(factors, k=5, block_rows=9).orderBy("item", "rank").collect():
        found.setdefault(row.item, []).append((row["rank"], row.similar, row.similarity))
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items() if v and any(v)}
    assert found.keys() == unit.keys()
    for item, rows in found.items():
        assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
        assert item not in [r[1] for r in rows] and len({r[1] for r in rows}) == 5
        expected = sorted((float(unit[item] @ v) for other, v in unit.items() if other != item), reverse=True)[:5]
        assert np.allclose([r[2] for r in rows], expected)


def test_equal_similarities_are_ranked_by_id(spark):
    factors = spark.createDataFrame([(i, [1.0, 0.0]) for i in range(40, 0, -1)], "biz_ix int, features array<double>")
    for block_rows in (9, 100):
        found = {}
        for row in nearest_items(factors, k=5, block_rows=block_rows).orderBy("item", "rank").collect():
            found.setdefault(row.item, []).append(row.similar)
        assert found == {i: [j for j in range(1, 7) if j != i][:5] for i in range(1, 41)}


def test_nearest_items_of_few_or_none(spark):
    schema = "biz_ix int, features array<double>"
    assert nearest_items(spark.createDataFrame([], schema)).count() == 0
    assert nearest_items(spark.createDataFrame([(1, [1.0, 0.0])], schema)).count() == 0
    two = nearest_items(spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 2.0])], schema)).collect()
    assert sorted((r.item, r["rank"], r.similar, r.similarity) for r in two) == [(1, 1, 2, 0.0), (2, 1, 1, 0.0)]


def test_similar_restaurants_laws(spark, data_dir):
    rows = recommend.similar_restaurants(spark, f"{data_dir}/sf0.001").collect()
    lists = {}
    for row in sorted(rows, key=lambda r: (r.business_id, r["rank"])):
        lists.setdefault(row.business_id, []).append(row)
    for business, similar in lists.items():
        assert [r["rank"] for r in similar] == list(range(1, min(10, len(lists) - 1) + 1))
        assert business not in {r.similar_business_id for r in similar}
        assert all(0 <= b.similarity <= a.similarity <= 1 for a, b in zip(similar, similar[1:]))


def test_shares_without_validation_rows_are_null(spark):
    none = spark.createDataFrame([], "review_id string, user_id string")
    (row,) = unseen_shares(none, F.col("review_id"), {"user_id": ("user", "users")}, [42]).collect()
    assert tuple(row) == (42, 0, 0, None)
