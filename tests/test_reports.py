"""Contrasting words and table profiles; rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from forkrank.operators.contrast import contrasting_terms
from forkrank.plans import reports


def test_score_of_a_contrasting_term(spark):
    rows = [("b", True, ["soup"])] * 6 + [("b", True, [])] * 4 + [("b", False, ["soup", "bill"])] * 2 + [("b", False, [])] * 28
    rows += [("alone", True, ["soup"])] * 3
    texts = spark.createDataFrame(rows, "id string, good boolean, words array<string>")
    found = contrasting_terms(texts, "id", "words", F.col("good"), ("praise", "complaint")).collect()
    assert {(r.id, r.side, r["rank"], r.term, r.texts, r.score) for r in found} == {
        ("b", "praise", 1, "soup", 6, 6.591674), ("b", "complaint", 1, "bill", 2, 0.575364)}


def test_praise_and_complaints_never_share_a_word(spark, data_dir):
    sides = {}
    for row in reports.restaurant_praise_and_complaints(spark, f"{data_dir}/sf0.001").collect():
        sides.setdefault(row.business_id, {"praise": [], "complaint": []})[row.side].append(row.term)
    assert sides
    for side in sides.values():
        assert not set(side["praise"]) & set(side["complaint"]) and max(map(len, side.values())) <= 10
