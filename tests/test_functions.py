import hashlib

from pyspark.sql import functions as F

from forkrank.functions import documents as D
from forkrank.functions import text as X
from forkrank.functions.hashing import bucket
from forkrank.sources.shell import extract_id


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first()["y"]


def test_strip_text_deletes_punctuation_digits_and_breaks(spark):
    assert one(spark, X.strip_text, "a\\b [c]-d, 5é!\nx_y^") == "a\\b cd éxy"
    assert one(spark, X.strip_text, "") == ""
    assert one(spark, lambda c: X.strip_text(X.strip_text(c)), "Hi!! 42\tyo") == "Hi yo"


def test_content_tokens_example(spark):
    got = one(spark, lambda c: X.content_tokens(c, ["the", "dont"]), "The café, don't GO 24/7 pie pie")
    assert got == ["caf", "247", "pie", "pie"]


def test_tokenize_keeps_leading_and_inner_empties(spark):
    assert one(spark, X.tokenize, " A  b c  ") == ["", "a", "", "b", "c"]
    assert one(spark, X.tokenize, "") == [""]
    assert one(spark, X.tokenize, "  ") == []


def test_ngrams_of_order_two(spark):
    grams = lambda c: X.ngrams(c, 2)
    assert one(spark, grams, ["", "a", "", "b", "c"], "x array<string>") == [" a", "a ", " b", "b c"]
    assert one(spark, grams, [""], "x array<string>") == []


def test_labels_stars_and_ratings(spark):
    df = spark.createDataFrame([(s,) for s in (1, 3, 4, 5)], "s int")
    assert [r[0] for r in df.select(X.binary_label(F.col("s"))).collect()] == [0, 0, 1, 1]
    ps = [0.0, 0.2, 0.21, 0.4, 0.6, 0.8, 0.81, 1.0]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    assert [r[0] for r in df.select(X.probability_to_stars(F.col("p"))).collect()] == [1, 1, 2, 2, 3, 4, 5, 5]
    df = spark.createDataFrame([(s,) for s in (-1.0, 0.0, 0.25, 1.0)], "s double")
    assert [r[0] for r in df.select(X.score_to_rating(F.col("s"))).collect()] == [1.0, 3.0, 3.5, 5.0]


def test_bucket_matches_python_md5(spark):
    keys = ["42:abc", "42:", "sample:42:zz", "fold:42:é"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(bucket(F.col("k"))).collect()]
    want = [int(hashlib.md5(k.encode()).hexdigest()[:8], 16) % 10000 for k in keys]
    assert got == want


def test_document_predicates_keep_missing_and_null_apart(spark):
    docs = ['{"a":true}', '{"a":false}', '{"a":"true"}', '{"a":null}', '{}']
    df = spark.createDataFrame([(d,) for d in docs], "doc string").withColumn("v", D.parse_document(F.col("doc")))
    rows = df.select(D.path_exists(F.col("v"), ["a"]).alias("e"), D.path_not_null(F.col("v"), ["a"]).alias("n"),
                     D.path_is_boolean(F.col("v"), ["a"], True).alias("t")).collect()
    assert [tuple(r) for r in rows] == [(True, True, True), (True, True, False), (True, True, False),
                                        (True, False, False), (False, False, False)]


def test_category_matching_is_exact(spark):
    arrays = [["Restaurants", "Bars"], ["Bars"], ["restaurants"], [], None]
    df = spark.createDataFrame([(a,) for a in arrays], "c array<string>")
    got = df.select(D.has_any(F.col("c"), ["Restaurants"]).alias("a"), D.has_none(F.col("c"), ["Restaurants"]).alias("n")).collect()
    assert [r["a"] for r in got] == [True, False, False, False, False]
    assert [r["n"] for r in got] == [False, True, True, True, True]


def test_printed_ids_are_parsed_not_sliced(spark):
    # Made-up shell output for the test: a record, a banner, a prompt, a cut-off line.
    lines = ['{ "business_id" : "b7" }', "bye", '{"business_id":"x"}  ', '{ "business_id" : "b8',
             '{ "business_id" : "" }', '{ "business_id" : "b9", "n": 1 }', '{ "business_id" : 5 }']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r[0] for r in df.select(extract_id(F.col("line"))).collect()] == ["b7", None, "x", None, None, None, None]


def test_regex_ngrams_equal_token_ngrams(spark):
    # Made-up texts with odd spacing, control characters, accents and empties.
    texts = [" A  b c  ", "", "  ", "a\x0bb\x0cc d", "x", "a b ", " a", "é! ü\tq", "Hi!!\r\n42 there  you\x0b",
             "one two three four", "\f\f"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for n in (1, 2, 3):
        slow = X.ngrams(X.tokenize(X.strip_text(F.col("text"))), n)
        fast = X.text_ngrams(F.col("text"), n)
        rows = df.select(slow.alias("s"), fast.alias("f")).collect()
        assert all(r["s"] == r["f"] for r in rows), n
