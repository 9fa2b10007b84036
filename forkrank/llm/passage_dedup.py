"""Removal of lines and passages that repeat across documents.

A line that stands in an earlier document or earlier in the text is removed,
however short.  Passages are found wherever they begin and end: a word is
repeated where its whole sentence, or a window of ``min_words`` words around
it, stands in an earlier document or earlier in the text.  Repeated words are
removed where they follow one another for at least ``min_words``, so short
phrases that recur by chance inside a line stay.

Grouping every window of the corpus would shuffle a row for each word.  So
each window is first known by its anchor, the smallest digest of the short word
runs in it.  Equal windows have equal anchors and neighbours mostly share one;
only windows whose anchor stands in several documents are then grouped.
Between the steps, a bit array of fixed size tells the tasks which digests may
be shared, so the rest is never sent; what passes it by chance is sorted out by
the exact grouping that follows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkrank.config import ensure_checkpoint_dir, shuffles_removed
from forkrank.llm.arrow import each, small_batches
from forkrank.llm.bits import bit_array, may_hold
from forkrank.llm.memo import resident

MIN_WORDS = 25
_LAST = (1 << 63) - 1  # rank of documents without an id
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WHOLE_LINE, _SENTENCE, _ANCHOR, _WINDOW = range(4)  # the lowest two bits of a digest
_KNOWN_POWERS = 1 << 18
_WORD, _SPACE, _LINE, _STOP = 1, 2, 3, 4


def _tables(_: str) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """The class of each code point, a random number for those that words consist of, and powers."""
    every = map(chr, range(0x110000))
    classes = np.fromiter((_WORD if c.isalnum() or c == "_" else _SPACE if c.isspace() else 0 for c in every), np.uint8, 0x110000)
    classes[ord("\n")] = _LINE
    classes[[ord(c) for c in ".!?"]] = _STOP
    numbers = np.where(classes == _WORD, _mixed(np.arange(1, 0x110001, dtype=np.uint64)), np.uint64(0))
    return classes, numbers, {base: _new_powers(base, _KNOWN_POWERS) for base in (_BASE, _INVERSE)}


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _new_powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    return resident("words", _tables)[2][base][:n] if n <= _KNOWN_POWERS else _new_powers(base, n)


def _sums(numbers: np.ndarray) -> np.ndarray:
    """Sums of the numbers before each place, weighted by powers of the base."""
    sums = np.zeros(len(numbers) + 1, np.uint64)
    np.cumsum(numbers * _powers(_BASE, len(numbers)), out=sums[1:])
    return sums


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end of each run of true values."""
    padded = np.zeros(len(flags) + 2, bool)
    padded[1:-1] = flags
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2]


class _Words:
    """The words of a text in lower case, with digests of any runs of them."""

    def __init__(self, text: str):
        # Only this letter grows in lower case, which would move the offsets.
        codes = np.frombuffer(text.replace("İ", "i").lower().encode("utf-32-le"), np.uint32)
        classes, numbers, _ = resident("words", _tables)
        self.classes = classes[codes]
        self.starts, self.ends = _runs(self.classes == _WORD)
        n = len(self.starts)
        words = _sums(numbers[codes])
        words = _mixed((words[self.ends] - words[self.starts]) * _powers(_INVERSE, len(codes) + 1)[self.starts])
        self.sums, self.back = _sums(words), _powers(_INVERSE, n + 1)

    def digests(self, first: np.ndarray, end: np.ndarray, kind: int) -> np.ndarray:
        found = _mixed((self.sums[end] - self.sums[first]) * self.back[first] + (end - first).astype(np.uint64))
        return (found.view(np.int64) & ~3) | kind

    def _between(self, breaks: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = len(self.starts)
        edges = np.concatenate(([0], self.starts.searchsorted(breaks), [n]))
        first, end = edges[:-1], edges[1:]
        some = end > first
        first, end = first[some], end[some]
        return first, end, self.digests(first, end, kind)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, end and digest of each line that has a word."""
        return self._between(np.flatnonzero(self.classes == _LINE), _WHOLE_LINE)

    def sentences(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same of all sentences, which end with a line or a mark before white space."""
        marks = np.flatnonzero(self.classes >= _LINE)
        after = self.classes[np.minimum(marks + 1, len(self.classes) - 1)]
        return self._between(marks[(self.classes[marks] == _LINE) | (after == _SPACE)], _SENTENCE)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same of all runs of ``n`` words."""
        first = np.arange(max(0, len(self.starts) - n + 1))
        return first, first + n, self.digests(first, first + n, _WINDOW)

    def anchors(self, n: int) -> np.ndarray:
        """For each run of ``n`` words, the smallest digest of the runs of a third of its length."""
        short = max(1, n // 3)
        if len(self.starts) < n:
            return np.zeros(0, np.int64)
        first = np.arange(len(self.starts) - short + 1)
        least, width, wanted = self.digests(first, first + short, _ANCHOR), 1, n - short + 1
        while width < wanted:
            step = min(width, wanted - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        return least


def _said_before(digests: np.ndarray, distance: int = 1) -> np.ndarray:
    """Whether each digest first stands at least ``distance`` places before."""
    ordered = np.sort(digests)
    if not (ordered[1:] == ordered[:-1]).any():  # as in most texts
        return np.zeros(len(digests), bool)
    _, first, which = np.unique(digests, return_index=True, return_inverse=True)
    return first[which] <= np.arange(len(digests)) - distance


def _span(text: str, words: _Words, first: int, end: int) -> tuple[int, int]:
    """Offsets of a run of words with the marks around it and the white space on one side."""
    gap_start, start = int(words.ends[first - 1]) if first else 0, int(words.starts[first])
    stop, gap_end = int(words.ends[end - 1]), int(words.starts[end]) if end < len(words.starts) else len(text)
    line = text.rfind("\n", gap_start, start) + 1
    if line or not first:
        start = line
    else:
        start = next((i for i in range(gap_start, start) if text[i].isspace()), start)
    after = next((i for i in range(stop, gap_end) if text[i].isspace()), len(text) if gap_end == len(text) else stop)
    return start, after + ((line > 0 or not first) and after < len(text) and text[after].isspace())


def repeated_spans(text: str, elsewhere: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Spans to remove: repeated lines, and runs of at least ``min_words`` repeated
    words, by the digests found in earlier documents (``elsewhere``) or by this text."""
    words = _Words(text)

    def covered(first: np.ndarray, end: np.ndarray, digests: np.ndarray, distance: int = 1) -> np.ndarray:
        again = _said_before(digests, distance)
        if len(elsewhere):
            again |= np.isin(digests, elsewhere)
        if not again.any():
            return np.zeros(len(words.starts), bool)
        size = len(words.starts) + 1
        return np.cumsum(np.bincount(first[again], minlength=size) - np.bincount(end[again], minlength=size))[:-1] > 0

    removed = covered(*words.lines())
    for a, b in zip(*_runs(removed | covered(*words.sentences()) | covered(*words.windows(min_words), min_words))):
        removed[a:b] |= b - a >= min_words
    return [_span(text, words, a, b) for a, b in zip(*(edge.tolist() for edge in _runs(removed)))]


def _lists(found: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int64), *found]))


def _numbers(column: pa.Array) -> list[np.ndarray]:
    return [np.zeros(0, np.int64) if row.values is None else row.values.to_numpy() for row in column]


def _digests(text: Column, min_words: int) -> Column:
    """Digests of the lines and sentences, and the anchors of all windows."""
    def of(text: str) -> np.ndarray:
        words = _Words(text)
        anchors = words.anchors(min_words)
        return np.concatenate((words.lines()[2], words.sentences()[2], anchors[:1], anchors[1:][anchors[1:] != anchors[:-1]]))

    @F.arrow_udf("array<bigint>")
    def digests(texts: pa.Array) -> pa.Array:
        return _lists([of(t or "") for t in each(texts)])

    small_batches()
    return digests(text)


def _candidates(text: Column, min_words: int, shared: np.ndarray) -> Column:
    """Digests of the lines and sentences that may be shared, and of the windows whose anchor may be."""
    def of(text: str) -> np.ndarray:
        words = _Words(text)
        units = np.concatenate((words.lines()[2], words.sentences()[2]))
        possible = may_hold(shared, _place(words.anchors(min_words)))
        windows = words.windows(min_words)[2][possible] if possible.any() else np.zeros(0, np.int64)
        return np.unique(np.concatenate((units[may_hold(shared, _place(units))], windows)))

    @F.arrow_udf("array<bigint>")
    def digests(texts: pa.Array) -> pa.Array:
        return _lists([of(t or "") for t in each(texts)])

    small_batches()
    return digests(text)


def _only(digests: Column, shared: np.ndarray) -> Column:
    """Those that may be shared."""

    @F.arrow_udf("array<bigint>")
    def only(rows: pa.Array) -> pa.Array:
        return _lists([row[may_hold(shared, _place(row))] for row in _numbers(rows)])

    return only(digests)


def _place(digests: np.ndarray) -> np.ndarray:
    return digests.view(np.uint64) >> np.uint64(2)  # the lowest bits are the kind


def _kept(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What remains between the spans, without white space at both ends."""
    edges = [0, *(x for span in spans for x in span), len(text)]
    parts = [(a, b) for a, b in zip(edges[::2], edges[1::2]) if a < b]
    while parts and not text[parts[0][0]:parts[0][1]].strip():
        del parts[0]
    while parts and not text[parts[-1][0]:parts[-1][1]].strip():
        del parts[-1]
    if parts:
        a, b = parts[0]
        parts[0] = b - len(text[a:b].lstrip()), b
        a, b = parts[-1]
        parts[-1] = a, a + len(text[a:b].rstrip())
    return parts


def _cut(text: Column, elsewhere: Column, min_words: int) -> Column:
    @F.arrow_udf("struct<text: string, removed: array<struct<start: int, end: int>>>")
    def cut(texts: pa.Array, digests: pa.Array) -> pa.Array:
        kept, removed = [], []
        for t, d in zip(each(texts), _numbers(digests)):
            spans = repeated_spans(t, d, min_words) if t else []
            parts = _kept(t, spans) if spans else []
            kept.append("".join(t[a:b] for a, b in parts) if spans else t)
            edges = [0, *(x for part in parts for x in part), len(t)] if spans else []
            removed.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2]) if a < b])
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, spans_type)], ["text", "removed"])

    small_batches()
    return cut(text, elsewhere)


def _in_several(rows: DataFrame, digests: Column) -> DataFrame:
    """The digests that stand in documents of several ranks, with the first of these."""
    return (rows.select("rank", F.explode(digests).alias("digest")).groupBy("digest")
            .agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where("first < last").select("digest", "first"))


def remove_repeated_passages(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", min_words: int = MIN_WORDS,
                             removed: str = "removed") -> DataFrame:
    """``documents`` with repeated lines and passages cut out of ``text``, and ``removed``,
    the spans that were cut, as code point offsets in the original text.

    The document with the smallest id keeps them; null ids rank last.
    Documents that share an id rank alike and keep what only they share.  Null
    and empty texts stay as they are.  Where something is cut, white space at both
    ends goes too.  A column that is named like ``removed`` is replaced.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rank, key = F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST)), F.xxhash64(text)
    texts = documents.select(rank.alias("rank"), key.alias("text_key"), F.col(text).alias("text"))
    place = F.shiftrightunsigned("digest", 2)
    with shuffles_removed(documents.sparkSession):
        possible = bit_array(_in_several(texts, _digests(F.col("text"), min_words)), place)
        candidates = texts.select("rank", "text_key", _candidates(F.col("text"), min_words, possible).alias("digests")).where("size(digests) > 0").checkpoint()
        shared = _in_several(candidates, F.col("digests")).checkpoint()
        found = _only(F.col("digests"), bit_array(shared, place))
        elsewhere = (candidates.select("rank", "text_key", F.explode(found).alias("digest")).join(shared, "digest").where("rank > first")
                     .groupBy("rank", "text_key").agg(F.collect_list("digest").alias("elsewhere"))).checkpoint()
    # The caller's columns travel inside one, so that none can clash.
    keyed = documents.select(rank.alias("rank"), key.alias("text_key"), F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    cut = (keyed.join(elsewhere, ["rank", "text_key"], "left")
           .select("row", _cut(F.col("row").getField(text), F.col("elsewhere"), min_words).alias("cut")))
    return cut.select(*[(F.col("cut.text") if c == text else F.col("row").getField(c)).alias(c) for c in documents.columns if c != removed],
                      F.col("cut.removed").alias(removed))
