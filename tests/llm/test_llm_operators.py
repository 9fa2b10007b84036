"""Each operator against a plain restatement of what it computes, on small made-up rows."""

import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from forkrank.llm import (components, html_text, language_id, line_quality, mixing, passage_dedup, piece_codec, simhash,
                          token_counts, url_filter, vector_graph)
from forkrank.llm.queries import PIECE_MODEL, piece_model, source_weight_targets

ODD_TEXTS = [None, "", " ", "  two  spaces ", "\n\n", "▁ literal ▁▁", "tab\tand\r\nbreak", "漢字と𓀀\x00\x7f", "a" * 5000, "word " * 3000,
             "…»’.,!?", "ÀÉ ñ ß ﬁ", "same text", "same text"]


def random_texts(n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice("aeinorst  h.,\n▁é漢#1") for _ in range(rng.randrange(60))) for _ in range(n)]


def test_encoding_equals_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    texts = ODD_TEXTS + random_texts(3000)
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    packed = rows.select("id", piece_codec.encode_pieces(F.col("text"), piece_model()).alias("found")).select("id", "found.*")
    found = packed.select("id", "ids", "text", piece_codec.decode_pieces(F.col("ids"), piece_model()).alias("decoded"),
                          piece_codec.piece_count(F.col("ids")).alias("n")).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = [1, *library.encode(texts[row.id] or ""), 2]
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == ids
        assert (row.n, row.decoded, row.text) == (len(ids), *[library.decode(ids)] * 2)


def test_texts_are_cut_without_slow_comparisons():
    """Patterns compare characters beyond U+FFFF one by one; texts that hold them still give the library's ids."""
    codec = piece_codec.PieceCodec(piece_model())
    assert max(codec.parts.__self__.pattern) <= "\uffff"
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    rare, rng = sorted(c for c in codec.alphabet if c > "\uffff"), random.Random(5)
    for _ in range(500):
        text = "".join(rng.choice([*"ab .,!'-\n", *rng.choices(rare, k=4)]) for _ in range(20))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == [1, *library.encode(text), 2]


def test_decoding_arbitrary_ids_equals_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    codec, rng = piece_codec.PieceCodec(piece_model()), random.Random(3)
    for _ in range(2000):
        ids = [rng.choice((rng.randrange(32000), rng.randrange(262))) for _ in range(rng.randrange(12))]
        assert codec.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_token_counts_equal_word_pieces(spark):
    first, later = ["th", "the", "t", "a", "ab", "abc", "ing", ".", "é"], ["e", "he", "ing", "in", "b", "bcd", "g", "s", "é"]
    vocabulary = {"[UNK]": 0, **{p: i + 1 for i, p in enumerate([*first, *("##" + p for p in later)])}}
    oracle = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10_000))
    counter, rng = token_counts.PieceCounter(first, later), random.Random(4)
    for _ in range(5000):
        word = "".join(rng.choice("theabcdings.é") for _ in range(rng.randrange(1, 12)))
        assert (counter.count(word) or 1) == len(oracle.encode(word).ids), word
    rows = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    counts = rows.select("text", token_counts.count_pieces(F.col("text"), piece_model()).alias("n")).collect()
    for row in counts:
        assert row.n.n_words == len(re.findall(r"[^\x20\x09-\x0D]+", row.text or ""))
        assert row.n.n_tokens >= row.n.n_words


def test_url_rules_by_brute_force(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es", "block")]
    rng = random.Random(5)
    urls = [None, "", "no scheme", "http://", "http://com", "HTTPS://WWW.Example.COM/en/x?y#z", "a://b.com/#://net/es", "x://net/es\nq"]
    urls += [f"http://{'.'.join(rng.choices(['www', 'example', 'com', 'net', 'ÀB', ''], k=rng.randrange(1, 5)))}{path}"
             for path in ("", "/", "/en/", "/en", "/es?x", "/esp/1", "?q=/en/") for _ in range(40)]
    rows = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls + urls[:9])], "id int, url string, rule string")
    found = url_filter.judge_urls(rows, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == rows.count()
    for row in found:
        host, path = "", ""
        if row.url and "://" in row.url:
            rest = row.url.split("://", 1)[1]
            host = re.match(r"[^/?#]*", rest)[0]
            path = re.match(r"[^?#]*", rest[len(host):])[0]
            host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, best and best[0] + best[1], best[2] if best else "allow")


def test_flow_takes_the_cheapest_words():
    taken = mixing.cheapest_flow({("a",): 100, ("a", "b"): 50, ("b",): 10}, {"a": 120, "b": 60})
    assert sum(taken.values()) == 180 and taken[("a",)] == 100 and taken[("a", "b")] <= 100 and taken[("b",)] <= 20
    assert mixing.capped_targets({"a": 10, "b": 90}, {"a": 5, "b": 1}) == {"a": 30.0, "b": 70.0}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["s1", "s1", "s1", "s2", "é", None]), "w " * rng.randrange(1, 40)) for i in range(3000)] + [(None, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("clash"))
    mixed, sizes, targets = mixing.mix_sources(docs, F.array("source"), mixing.word_count(F.col("text")), source_weight_targets, ["doc_id", "text"])
    got = mixed.collect()
    assert len(got) == len(rows) and all(0 <= r.times <= 3 for r in got)
    assert sum(sizes.values()) == pytest.approx(sum(targets.values()))
    for source, target in targets.items():
        assert sum(r["size"] * r.times for r in got if r.row.source == source) == pytest.approx(target, abs=60)
    assert sorted(map(str, got)) == sorted(map(str, mixed.collect()))
    assert mixing.mix_sources(docs.limit(0), F.array("source"), F.lit(1).cast("long"), source_weight_targets, ["doc_id"])[0].count() == 0


def test_quality_counts_and_labels(spark):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    rng = random.Random(7)
    for text in [t for t in ODD_TEXTS if len(t or "") < 4000] + [" ".join(rng.choices("abcd|", k=rng.randrange(40))) + "\nx\nx" for _ in range(200)]:
        assert line_quality.base_counts(text) == plain(text)
    good = ["\n".join("It was a calm day, and they went home by the river." for _ in range(n)).replace("calm", str(n)) for n in range(1, 60)]
    bad = ["\n".join("| Home | Login *** $$$ | Menu |" + str(i) for i in range(n)) for n in range(1, 60)]
    model = line_quality.fit_line_model([(line_quality.stretch_features(t), t in good) for t in good + bad])
    assert line_quality.content_share("They left the house early.\n" * 3, model) == 1
    assert line_quality.content_share("| Search *** $$$ | More |\n" * 3, model) == 0
    rows = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string").select(line_quality.judge_lines(F.col("text"), model).alias("j"))
    assert rows.where("j.content_share between 0 and 1").count() == len(ODD_TEXTS)


def test_viterbi_finds_the_best_sequence():
    model = line_quality.LineModel(tuple(np.linspace(-1, 1.5, line_quality.line_features(["a"]).shape[1])), ((0.7, -0.3), (-0.4, 0.2)))
    lines = ["One line here.", "*** $$$", "a b c d e f", "MENU!! NOW!!", "One line here.", "12345 67 89"]
    scores = line_quality.line_features(lines) @ np.array(model.weights)
    value = lambda marks: sum(s for s, m in zip(scores, marks) if m) + sum(model.moves[a][b] for a, b in zip(marks, marks[1:]))
    best = max(([i >> k & 1 for k in range(len(lines))] for i in range(1 << len(lines))), key=value)
    assert model.content_lines(lines) == [bool(m) for m in best]


def test_vector_search_recall_and_odd_rows(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[400:900] = vectors[400]  # many equal vectors
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, "x"), (5020, [0.0] * 16, "x"), (5040, [float("nan")] * 16, "x"), (5060, [None] * 16, "x"), (None, [1.0] * 16, "x"),
           (5080, [1.0, 2.0], "x"), rows[20]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank string")
    found: dict = {}
    for r in vector_graph.nearest_vectors(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for query in range(0, 1500, 20):
        scores = vectors @ vectors[query]
        exact = sorted((i for i in range(1500) if i != query), key=lambda i: (-round(scores[i], 9), i))[:20]
        assert len(found[query]) == 20
        assert all(s == pytest.approx(scores[i]) for i, s in found[query])
        hits += len({i for i, _ in found[query]} & set(exact))
    assert hits / 1500 >= 0.95 and 5080 not in found and 5020 not in found
    assert vector_graph.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_languages_of_held_out_texts(spark):
    words = {"xx": ["kato", "mila", "soren", "tavi"], "yy": ["brügge", "strom", "wachte", "zug"], "zz": ["quai", "leaux", "oise", "rêve"]}
    rng = random.Random(9)
    rows = [(" ".join(rng.choices(words[lang], k=20)), lang) for lang in words for _ in range(60)]
    filters = language_id.learn_languages(spark.createDataFrame([*rows, (None, "xx"), ("kato", None)], "text string, lang string"))
    texts = [(" ".join(rng.choices(w, k=8)).upper(), lang) for lang, w in words.items() for _ in range(10)] + [(None, "und"), ("12 !", "und"), ("", "und")]
    found = (spark.createDataFrame(texts, "text string, lang string")
             .select("lang", language_id.identify_language(F.col("text"), filters).alias("f")).collect())
    assert all(r.f.language == r.lang and 0 <= r.f.score <= 1 for r in found)
    nothing = language_id.learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert language_id._Detector(nothing).detect("kato") == ("und", 0.0)


def test_filters_hold_every_gram():
    filters = language_id.LanguageFilters.build({"a": [f"g{i}" for i in range(3000)], "b": [f"h{i}" for i in range(500)]})
    detector = language_id._Detector(filters)
    assert all(detector.gram_hits[f"g{i}"] & 1 for i in range(3000))
    assert sum(detector.gram_hits[f"n{i}"] & 1 for i in range(3000)) / 3000 == pytest.approx(filters.error_rates[0], abs=0.02)


def test_main_text_of_pages(spark):
    page = """<!-- made up for this test --><html><head><title>T</title><script>var a="</p>";</script></head><body><header><h1>Site</h1></header>
    <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies on this site, as all do.</div><div class=content><h1>Title</h1>
    <p>Short.<p>A long &eacute;&amp; paragraph with a <a href=x>link</a>\n in it, which goes on for a while.<ul><li>one<li>two</ul>
    <p>The end of the article, with more text for good measure.</div><div id="comments"><p>Great post, thank you very much for writing
    it!</div><aside>Side</aside><form>Find <input></form><footer>2020</footer></body>"""
    expected = ("Title\n\nShort.\n\nA long é& paragraph with a link in it, which goes on for a while.\n\none\n\ntwo\n\n"
                "The end of the article, with more text for good measure.")
    pages = [page, None, "", "<p", "<div><b>", "plain text", "<p>x" * 20_000]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "id int, html string")
    texts = {r.id: r.text for r in rows.select("id", html_text.extract_main_text(F.col("html")).alias("text")).collect()}
    assert texts[0] == expected
    assert (texts[1], texts[2], texts[4], texts[5]) == ("", "", "", "plain text")
    assert texts[6] == "\n\n".join(["x"] * 20_000)


@pytest.mark.parametrize("holder", ["article", "div"])
def test_main_text_keeps_all_parts_of_an_article(holder):
    text = lambda word, n: " ".join([word] * n)
    bodies = {
        "sections": [("<section><p>", text("first", 60), "</p></section>"), ("<section><p>", text("second", 40), "</p></section>")],
        "quote": [("<p>", text("before", 20), "</p>"), ("<blockquote>", text("quoted", 900), "</blockquote>"), ("<p>", text("after", 20), "</p>")],
        "table": [("<p>", text("before", 20), "</p>"), ("<table><tr><td>", text("cell", 90), "</td>"), ("<td>", "7", "</td></tr></table>")],
    }
    for parts in bodies.values():
        page = f"<body><nav>Home</nav><{holder}><h1>Title</h1>{''.join(map(''.join, parts))}</{holder}><footer>2020</footer></body>"
        assert html_text.main_text(page) == "\n\n".join(["Title", *(part[1] for part in parts)])
    assert html_text.main_text(f"<body><h1>Title</h1><p>Lead<div><p>{text('long', 400)}</div>") == f"Title\n\nLead\n\n{text('long', 400)}"


def test_names_do_not_hide_the_article():
    text = lambda word, n=60: f"<p>{' '.join([word] * n)}</p>"
    plain = lambda *words: "\n\n".join(" ".join([word] * 60) for word in words)
    comments = f'<div class="comments">{text("reply", 200)}</div>'
    widget = '<div class="elementor-widget elementor-widget-text-editor">'
    pages = {
        f'<div class="site-content has-sidebar"><article>{text("own")}</article>{comments}</div>': plain("own"),
        f'<div class="site-content has-sidebar">{text("own")}{text("more")}<div class="sidebar-ad ad">{text("buy", 9)}</div></div>': plain("own", "more"),
        f'{widget}{text("own")}</div>{widget}{text("more")}</div>{widget}{text("last")}</div>': plain("own", "more", "last"),
        f'<article>{text("own")}<div class="share">{text("share", 9)}</div></article>{comments}': plain("own"),
    }
    for page, expected in pages.items():
        assert html_text.main_text(f"<body><nav>Home</nav>{page}</body>") == expected


def test_repeated_passages_are_cut_once(spark):
    rng = random.Random(10)
    sentence = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n)).capitalize() + "."
    passage = " ".join(sentence(n) for n in (12, 3, 20, 18))
    own = [sentence(30) for _ in range(6)]
    texts = {1: f"{own[1]}\n{passage} {own[0]}", 2: f"{own[2]} {passage}", 3: f"Yes. {own[3]}\n{passage.upper()}\n{own[4]}", 4: f"Yes. {own[5]}", 5: None, 6: ""}
    rows = spark.createDataFrame([(k, t, 7) for k, t in texts.items()] + [(None, passage, 7)], "doc_id long, text string, removed int")
    found = {r.doc_id: r for r in passage_dedup.remove_repeated_passages(rows).collect()}
    assert {k: found[k].text for k in (1, 4, 5, 6)} == {k: texts[k] for k in (1, 4, 5, 6)}
    assert found[2].text == own[2] and found[None].text == ""
    assert found[3].text.split() == f"Yes. {own[3]} {own[4]}".split()
    (span,) = found[3].removed
    assert texts[3][span.start:span.end].strip() == passage.upper()


def test_finding_repeats_leaves_no_shuffle_files(spark):
    def shuffle_files():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return set(re.findall(r"shuffle_\d+_\d+_\d+", blocks.mkString(" ")))

    passage = " ".join(f"word{n}" for n in range(40))
    rows = spark.createDataFrame([(n, f"{n} {passage}") for n in range(4)], "doc_id long, text string")
    before = shuffle_files()
    cut = passage_dedup.remove_repeated_passages(rows)
    assert shuffle_files() <= before
    assert sorted(r.text.startswith("0 word0") for r in cut.collect()) == [False, False, False, True]
    assert not shuffle_files() <= before  # the files are found where there are some


def test_passages_are_found_inside_sentences(spark):
    rng = random.Random(11)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    long, exact, short = words(60), f"{words(12)}. {words(13)}", words(24)
    own = [words(30) for _ in range(8)]
    texts = {1: f"{own[0]} {long} {own[1]} {exact} {short} x.", 2: f"{own[2]} {long} {own[3]}.", 3: f"{own[4]} {exact} {own[5]}\n{short} y.",
             4: f"{own[6]}, {long}! {own[7]} {long}"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.text for r in passage_dedup.remove_repeated_passages(rows).collect()}
    assert found == {1: texts[1], 2: f"{own[2]} {own[3]}.", 3: f"{own[4]} {own[5]}\n{short} y.", 4: f"{own[6]}, {own[7]}"}


def test_repeated_lines_are_cut_however_short(spark):
    texts = {1: "All rights reserved\nOne text.", 2: "Another text.\nALL rights reserved.\nIts end.\n\n---\nIts end.",
             3: "Here all rights reserved are named.\nMore", 4: "One text. More"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.text for r in passage_dedup.remove_repeated_passages(rows).collect()}
    assert found == texts | {2: "Another text.\nIts end.\n\n---"}


def test_fingerprints_and_groups_by_brute_force(spark):
    def plain(text, n=4):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rng = random.Random(11)
    base = [rng.choices("abcdefghijkl", k=300) for _ in range(12)]
    texts = list(ODD_TEXTS)
    for words in base:
        for _ in range(12):
            words = list(words)
            words[rng.randrange(300)] = "É" + rng.choice("xyz")
            texts.append(" ".join(words))
    prints = [plain(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("component", F.lit("clash"))
    for r in simhash.near_duplicates(docs).collect():
        assert (r.fingerprint % (1 << 64), r.component_id) == (prints[r.doc_id], group[r.doc_id])
    twice = docs.unionByName(docs.where("doc_id < 3")).unionByName(docs.where("doc_id > 20").withColumn("doc_id", F.lit(None).cast("long")))
    assert sorted(r.doc_id for r in simhash.keep_one_of_each(twice).collect()) == sorted(set(group))


def test_large_buckets_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 40)
    rng = random.Random(12)
    values = sorted({sum(1 << b for b in rng.sample(range(40), rng.randrange(5))) for _ in range(600)})
    linked = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    assert {r.component for r in linked} == {0} and len(linked) == len(values)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 150)] + [(7, 7), (3, 2)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 150)}
