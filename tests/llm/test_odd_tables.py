"""Empty tables, clashing columns and awkward texts in the operators and in every stage of the corpus pipeline."""

import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from forkrank.llm import language_id, line_quality, passage_dedup, piece_codec, simhash, url_filter
from forkrank.llm.queries import piece_model

CLASHING = ("removed", "size", "members", "times", "base", "extra", "cut", "row", "rank", "digest", "text_key", "elsewhere", "first", "found",
            "draw", "bucket", "before", "component", "fingerprint", "kept", "name", "fine_cut", "language", "score", "ids")


def documents(spark, n=120):
    rng = random.Random(3)
    words = {"en": ["the", "river", "house", "walked", "green"], "de": ["der", "Fluss", "Häuser", "gingen", "grün"]}
    line = "This notice stands in every one of these documents."
    rows = [(i, " ".join(rng.choices(words[lang := rng.choice(["en", "de"])], k=60)) + "\n" + line, lang, rng.choice(["a", "b", None]), 0) for i in range(n)]
    rows += [(n + i, rows[i][1], "en", "a", 0) for i in range(5)] + [(900, None, None, None, None), (901, "", "en", "b", 0), (902, "½ ² Ⅷ 12", "en", "b", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return table.withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in CLASHING})


def test_stages_leave_other_columns_alone(spark):
    docs = documents(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, "").collect()
        assert found, name
        for row in found:
            assert all(row[c] == f"{c}{row.doc_id}" for c in CLASHING), name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == docs.count()


def test_stages_decide_as_they_say(spark):
    docs = documents(spark)
    stages = dict(corpus_pipeline.STAGES)
    known = {r.doc_id for r in stages["language ID"](spark, docs, "").collect()}
    assert known == set(range(125))
    assert {r.doc_id for r in stages["SimHash near-dedup"](spark, docs, "").collect()} & set(range(125)) <= set(range(120))
    lines = [r.text for r in stages["substring dedup"](spark, docs.where("doc_id < 120"), "").collect()]
    assert sum("This notice" in t for t in lines) == 1 and len(lines) == 120
    tokens = stages["SentencePiece encoding"](spark, docs, "").collect()
    assert all(r.decodes for r in tokens if r.doc_id != 900)


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, "").count() == 0, name
    assert passage_dedup.remove_repeated_passages(none).count() == simhash.near_duplicates(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert line_quality.content_share("One line", line_quality.learn_lines(none, labels)) in (0.0, 1.0)
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    urls = spark.createDataFrame([("http://a.b/c",), (None,)], "url string")
    assert [r.verdict for r in url_filter.judge_urls(urls, rules).collect()] == ["allow", "allow"]
    assert url_filter.judge_urls(urls.limit(0), rules).count() == 0


def test_lines_are_learned_from_long_documents_too(spark):
    good = "\n".join(f"They went home by the river on day {i}, and it was calm." for i in range(400))
    bad = "\n".join(f"| Home | Login *** $$$ | Menu | {i}" for i in range(400))
    docs = spark.createDataFrame([(i, good if i % 2 else bad) for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (99, None)], "doc_id long, quality int")
    model = line_quality.learn_lines(docs, labels)
    assert line_quality.content_share("It was late, and they left the house early.\n" * 3, model) == 1
    assert line_quality.content_share("| Search *** $$$ | More |\n" * 3, model) == 0


@pytest.mark.parametrize("text", ["½ ² Ⅷ", "12 !", "_"])
def test_texts_without_letters_have_no_language(text):
    filters = language_id.LanguageFilters.build({"xx": [" a", "a "], "yy": ["b"]})
    assert language_id._Detector(filters).detect(text) == ("und", 0.0)


def test_long_unbroken_texts_take_time_in_proportion():
    codec = piece_codec.PieceCodec(piece_model())
    rng = random.Random(1)

    def seconds(n):
        text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
        started = time.process_time()
        codec.encode(text)
        return time.process_time() - started
    seconds(20_000)
    assert seconds(800_000) < 8 * seconds(200_000)


def test_removed_spans_give_the_text_that_is_left(spark):
    texts = {1: "  Same line here\nOwn one", 2: "Same line here\n\n  Own two \n\nSame line here\n ", 3: "Same line here"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for row in passage_dedup.remove_repeated_passages(rows).collect():
        whole, at, left = texts[row.doc_id], 0, ""
        for span in row.removed:
            left, at = left + whole[at:span.start], span.end
        assert left + whole[at:] == row.text
