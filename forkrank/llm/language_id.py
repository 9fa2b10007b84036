"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of its commonest n-grams.  The filters are
stored side by side: row ``i`` holds bit ``i`` of all filters, one bit for each
language.  The AND of an n-gram's rows is thus the set of all languages that
contain it.  A text's hits are counted for each language, the hits that the
filter's own error rate explains are taken off, and the highest share wins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from forkrank.llm.arrow import each, small_batches
from forkrank.llm.memo import Memo, resident

UNDETERMINED = "und"
GRAM_LENGTHS = (2, 3, 4)
_LANE = 40  # bits of a packed count, enough for texts of 10^12 n-grams
_runs = re.compile(r"[^\W\d_]+").findall  # letters, and signs such as ½


def _grams(word: str) -> list[str]:
    edged = f" {word} "
    return [edged[i:i + n] for n in GRAM_LENGTHS for i in range(len(edged) - n + 1)]


@dataclass(frozen=True)
class LanguageFilters:
    languages: tuple[str, ...]
    rows: tuple[int, ...]  # one bit for each language
    hashes: int
    error_rates: tuple[float, ...]

    @staticmethod
    def build(grams: dict[str, list[str]], bits_per_gram: int = 12, hashes: int = 4) -> LanguageFilters:
        """Filters of each language's n-grams."""
        languages = tuple(sorted(grams))
        size = max(64, bits_per_gram * max((len(g) for g in grams.values()), default=1))
        rows = [0] * size
        for bit, language in enumerate(languages):
            for gram in grams[language]:
                for at in _positions(gram, hashes, size):
                    rows[at] |= 1 << bit
        filled = [sum(row >> bit & 1 for row in rows) / size for bit in range(len(languages))]
        return LanguageFilters(languages, tuple(rows), hashes, tuple(share ** hashes for share in filled))


def _positions(gram: str, hashes: int, size: int) -> list[int]:
    digest = xxh3_64_intdigest(gram)
    first, step = digest >> 32, digest & 0xFFFFFFFF | 1
    return [(first + i * step) % size for i in range(hashes)]


class _Detector:
    def __init__(self, filters: LanguageFilters):
        self.filters = filters
        self.total = _LANE * len(filters.languages)
        self.gram_hits = Memo(self._gram_hits)
        self.word_hits = Memo(self._word_hits)

    def _word_hits(self, run: str) -> int:
        words = (run if run.isalpha() else "".join(c if c.isalpha() else " " for c in run)).split()
        return sum(self.gram_hits[gram] for word in words for gram in _grams(word))

    def _gram_hits(self, gram: str) -> int:
        """Packed counts: one for the n-gram itself and one for each language that contains it."""
        found = -1
        for at in _positions(gram, self.filters.hashes, len(self.filters.rows)):
            found &= self.filters.rows[at]
        return (1 << self.total) + sum(1 << _LANE * bit for bit in range(len(self.filters.languages)) if found >> bit & 1)

    def detect(self, text: str | None) -> tuple[str, float]:
        packed = sum(map(self.word_hits.__getitem__, _runs(text.lower()))) if text else 0
        grams = packed >> self.total
        if not grams or not self.filters.languages:
            return UNDETERMINED, 0.0
        shares = [((packed >> _LANE * bit & (1 << _LANE) - 1) / grams - rate) / (1 - rate) if rate < 1 else 0.0
                  for bit, rate in enumerate(self.filters.error_rates)]
        best = max(range(len(shares)), key=lambda bit: (shares[bit], -bit))
        return self.filters.languages[best], min(1.0, max(0.0, shares[best]))


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang", docs_per_language: int = 1500,
                    grams_per_language: int = 3000) -> LanguageFilters:
    """Filters learned from a sample of the labelled texts.

    ``docs_per_language`` bounds the expected sample of each language; it is
    drawn by the texts' hash, so equal tables give equal filters.  Rows without
    text or language teach nothing.  Only the ``grams_per_language`` commonest
    n-grams of each language reach the driver.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    sizes = dict(rows.groupBy("language").count().collect())
    if not sizes:
        return LanguageFilters.build({})
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, docs_per_language / n))])
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("language")] * 1_000_000)
    words = (drawn.select("language", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
             .groupBy("language", "word").count())
    edged = words.select("language", "count", F.concat(F.lit(" "), "word", F.lit(" ")).alias("word"))
    grams = F.flatten(F.array(*[
        F.when(F.length("word") >= n, F.transform(F.sequence(F.lit(1), F.length("word") - n + 1),
                                                  lambda i, n=n: F.substring(F.col("word"), i, F.lit(n))))
        .otherwise(F.array().cast("array<string>")) for n in GRAM_LENGTHS]))
    counts = (edged.select("language", "count", F.explode(grams).alias("gram"))
              .groupBy("language", "gram").agg(F.sum("count").alias("count")))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("count"), "gram"))
    learned: dict[str, list[str]] = {name: [] for name in sizes}
    for row in counts.withColumn("rank", rank).where(F.col("rank") <= grams_per_language).select("language", "gram").collect():
        learned[row.language].append(row.gram)
    return LanguageFilters.build(learned)


def identify_language(text: Column, filters: LanguageFilters) -> Column:
    """``struct<language, score>`` of each whole text; ``und`` and 0 if it is
    null or has no letter.  The score is the corrected share, 0 to 1, of the
    text's n-grams that are common in the language."""

    @F.arrow_udf("struct<language: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        detector = resident(filters, _Detector)
        found = [detector.detect(t) for t in each(texts)]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["language", "score"])

    small_batches()
    return identify(text)
