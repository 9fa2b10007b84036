import math

import pytest
from pyspark.sql import functions as F
from forkrank.operators import naive_bayes as NB
from forkrank.operators.indexing import dense_index, extend_index, frequency_index
from forkrank.operators.ratings import prepare_ratings
from forkrank.functions.documents import parse_document


def test_dense_index_equals_sorted_order(spark):
    ids = ["b", "a", None, "B", "é", "a", "aa", ""] * 3
    df = spark.createDataFrame([(i,) for i in ids], "k string")
    got = {r["k"]: r["ix"] for r in dense_index(df, "k", "ix", num_partitions=3).collect()}
    want = {k: i for i, k in enumerate(sorted({x for x in ids if x is not None}, key=lambda s: s.encode()))}
    assert got == want


def test_frequency_index_ranks_by_count_then_key(spark):
    df = spark.createDataFrame([(k,) for k in "ccbbaaad"], "k string")
    got = [(r["k"], r["count"], r["ix"]) for r in frequency_index(df, "k", "ix").orderBy("ix").collect()]
    assert got == [("a", 3, 0), ("b", 2, 1), ("c", 2, 2), ("d", 1, 3)]


def test_extend_index_never_renumbers(spark):
    old = spark.createDataFrame([("m", 0), ("z", 1)], "k string, ix int")
    new = spark.createDataFrame([(k,) for k in ["z", "a", "q", "a"]], "k string")
    got = {r["k"]: r["ix"] for r in extend_index(old, new, "k", "ix").collect()}
    assert got == {"m": 0, "z": 1, "a": 2, "q": 3}
    again = {r["k"]: r["ix"] for r in extend_index(old, old.select("k"), "k", "ix").collect()}
    assert again == {"m": 0, "z": 1}


def test_rating_preparation_example(spark):
    reviews = spark.createDataFrame(
        [("r1", "u2", "b1", 5), ("r2", "u2", "b3", 4), ("r3", "u2", "b3", 2), ("r4", "u3", "b2", 1)],
        "review_id string, user_id string, business_id string, stars int") \
        .withColumn("date", F.lit("2017-01-01")).withColumn("text", F.lit("")) \
        .withColumn("useful", F.lit(0)).withColumn("funny", F.lit(0)).withColumn("cool", F.lit(0))
    tips = spark.createDataFrame([("u1", "b3", "2017-01-02", "hi", 0)],
                                 "user_id string, business_id string, date string, text string, compliment_count int")
    allow = spark.createDataFrame([("b1",), ("b3",), ("b9",), ("b3",)], "business_id string")
    p = prepare_ratings(reviews, tips, allow)
    assert {r[0]: r[1] for r in p.user_map.collect()} == {"u1": 0, "u2": 1, "u3": 2}
    assert {r[0]: r[1] for r in p.business_map.collect()} == {"b1": 0, "b3": 2}
    assert sorted(tuple(r) for r in p.triples.collect()) == [(1, 0, 5), (1, 2, 2), (1, 2, 4)]
    assert p.indexed_tips.count() == 1
    assert {r["review_id"]: r["biz_ix"] for r in p.indexed_reviews.collect()}["r4"] is None


def brute_force_nb(train, texts, n):
    """Closed-form binarised Naive Bayes written out directly in Python."""
    import re

    def terms(t):
        t = re.sub(r"[\x21-\x40\x5B\x5D-\x60\x7B-\x7E\r\t\n]", "", t).lower()
        toks = re.split(r"[ \t\n\r\x0b\f]", t)
        while toks and toks[-1] == "" and len(toks) > 1:
            toks.pop()
        if t != "" and re.sub(r"[ \t\n\r\x0b\f]+$", "", t) == "":
            toks = []
        out = set()
        for k in range(1, n + 1):
            out |= {" ".join(toks[i:i + k]) for i in range(len(toks) - k + 1)}
        return out

    docs = [(terms(t), lab) for t, lab in train]
    vocab = set().union(*[d for d, _ in docs])
    nc = {c: sum(1 for _, lab in docs if lab == c) for c in (0, 1)}
    d = {c: {} for c in (0, 1)}
    for ts, lab in docs:
        for t in ts:
            d[lab][t] = d[lab].get(t, 0) + 1
    s = {c: sum(d[c].values()) for c in (0, 1)}
    out = []
    for t in texts:
        raw = {}
        for c in (0, 1):
            raw[c] = math.log((nc[c] + 1) / (len(docs) + 2)) + sum(
                math.log((d[c].get(w, 0) + 1) / (s[c] + len(vocab))) for w in terms(t) if w in vocab)
        out.append(1 / (1 + math.exp(raw[0] - raw[1])))
    return out


def test_naive_bayes_matches_brute_force(spark):
    # Made-up reviews for the test, with an odd empty text and repeated words.
    train = [("Great food, great staff!", 1), ("awful. just awful", 0), ("Good food but slow", 1),
             ("bad bad BAD", 0), ("", 0), ("  great  ", 1)]
    texts = ["great food", "awful staff", "unseen words only", "", "slow   bad"]
    df = spark.createDataFrame(train, "text string, label int")
    model = NB.fit_text_classifier(df, n=2)
    # A text repeated on two rows must score as if it were alone.
    rows = [(t, i) for i, t in enumerate(texts)] + [("great food", 99)]
    scored = NB.classify_text(model, spark.createDataFrame(rows, "text string, row int"), n=2).collect()
    assert len(scored) == len(rows)
    got = {r["text"]: r["prob_1"] for r in scored}
    assert len({r["prob_1"] for r in scored if r["text"] == "great food"}) == 1
    want = brute_force_nb(train, texts, 2)
    for t, w in zip(texts, want):
        assert got[t] == pytest.approx(w, rel=1e-9)


def test_flatten_one_level(spark):
    from forkrank.operators.flatten import flatten_records
    docs = ['{"c":["x","y"],"h":{"m":"9","p":{"q":1}}}', '{"c":[],"n":2,"s":null}']
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "id long, doc string") \
        .select("id", parse_document(F.col("doc")).alias("v"))
    rows = {r["id"]: r.asDict() for r in flatten_records(df, "v", keep=["id"]).collect()}
    assert rows[0]["c"] == "x,y" and rows[0]["h_m"] == "9" and rows[0]["h_p"] == '{"q":1}'
    assert rows[1]["c"] == "" and rows[1]["n"] == "2" and rows[1]["s"] is None and rows[1]["h_m"] is None
