"""Collocations against plain counts of all phrases, on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from forkrank.llm import collocations


def plain(rows, max_words, min_count, absorbed, top):
    """The definition, phrase by phrase."""
    counts: dict = {}
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, max_words + 1):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: c for p, c in f.items() if len(p) > 1 and c >= min_count}
        inside = Counter()
        for p, c in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], c)
        rows = []
        for p, a in candidates.items():
            if 100 * inside[p] < absorbed * a or not inside[p]:
                score, _, left, right = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        found |= {(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])}
    return found


@pytest.mark.parametrize("max_words, chunk", [(3, 2_000_000), (4, 300), (2, 50)])
def test_collocations_by_brute_force(spark, monkeypatch, max_words, chunk):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", chunk)
    rng = random.Random(2)
    vocabulary = ["a", "B", "new", "York", "city", "é", "\xa0x", "漢", "0"] + [f"w{i}" for i in range(30)]
    weights = [9, 8, 7, 6, 5, 4, 3, 3, 3] + [1] * 30
    text = lambda: "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\r\n", ". ", "New York city "]) for w in rng.choices(vocabulary, weights, k=rng.randrange(60)))
    rows = [(rng.choice(["en", "en", "de", None]), text()) for _ in range(400)]
    rows += [("en", None), ("en", ""), (None, " . , "), ("fr", "one two"), ("en", "again and again " * 500), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int")
    found = collocations.mine_collocations(table, max_words=max_words, min_count=10, absorbed=50, top=40).collect()
    assert {tuple(r) for r in found} == plain(rows, max_words, 10, 50, 40) and len(found) > 60


def test_tables_without_words(spark):
    table = spark.createDataFrame([("en", None)], "lang string, text string")
    assert collocations.mine_collocations(table).count() == 0
    assert collocations.mine_collocations(table.limit(0)).count() == 0
