"""Collocations, mined from relations of word occurrences (SETM).

Every text is cut into pieces at punctuation and line breaks.  The relation of
occurrences is sorted by piece and position and written in chunks, each with a
dictionary of its own words.  A longer phrase occurs where two occurrences of
shorter ones stand in adjacent positions of one piece, so each relation comes
from the one before by a merge join inside its chunk.  Occurrences are grouped
and counted in the chunk, then over all chunks; before phrases grow further,
those that are too rare are taken out.

Frequent phrases are known to the chunks by a bit array of fixed size.  A rare
phrase that passes it by chance only costs time: its extensions are counted in
full and are too rare themselves.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forkrank.config import ensure_checkpoint_dir
from forkrank.llm.arrow import BATCH_ROWS, each, small_batches
from forkrank.llm.bits import bit_array, may_hold

SEED = 42  # of Spark's xxhash64
CHUNK_WORDS = 500_000
CHUNKS_AT_ONCE = {BATCH_ROWS: 4, "spark.sql.parquet.columnarReaderBatchSize": 4}  # a row is a whole chunk
CHUNK = "lang string, words array<string>, counts array<long>, items binary, pieces binary, starts binary"
_ENDS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)


class _Numbers(dict):
    """Numbers words in the order in which they first come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Chunk:
    """Occurrences of one language: the word at each position, and the length of each piece."""

    def __init__(self):
        self.numbers, self.items, self.pieces = _Numbers(), [], []

    def add(self, text: bytes) -> int:
        words: list[bytes] = []
        for piece in text.translate(_ENDS).split(b"\n"):
            if found := piece.split():
                words += found
                self.pieces.append(len(found))
        self.items.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        return len(words)

    def row(self, lang: str) -> pa.RecordBatch:
        items = np.concatenate(self.items)
        words = pa.array(list(self.numbers), pa.binary()).cast(pa.string())
        return _row(lang, words, np.bincount(items, minlength=len(words)), items, np.array(self.pieces, np.int32))


def _row(lang: str, words: pa.Array, counts: np.ndarray, items: np.ndarray, pieces: np.ndarray, starts: np.ndarray | None = None) -> pa.RecordBatch:
    """A chunk: numbers in as few bytes as its words need, and a bit for each position where a phrase starts (null: all)."""
    lists = [pa.ListArray.from_arrays(np.array([0, len(c)], np.int32), c) for c in (words, pa.array(counts, pa.int64()))]
    packed = [items.astype(np.min_scalar_type(len(words))).tobytes(), pieces.tobytes(), None if starts is None else np.packbits(starts).tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([lang], pa.string()), *lists, *(pa.array([p], pa.binary()) for p in packed)],
                                      ["lang", "words", "counts", "items", "pieces", "starts"])


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted relation of single words, one row for each chunk and language."""
    chunks: dict[str, _Chunk] = {}
    held = 0
    for batch in batches:
        for lang, text in zip(each(batch["lang"]), each(batch["text"].cast(pa.binary()))):
            held += chunks.setdefault(lang, _Chunk()).add(text)
            if held >= CHUNK_WORDS:
                yield from (chunk.row(name) for name, chunk in chunks.items())
                chunks, held = {}, 0
    yield from (chunk.row(name) for name, chunk in chunks.items())


def _hashes(words: pa.Array, salt: str) -> np.ndarray:
    end = salt.encode()
    return np.fromiter((xxh64_intdigest(w + end, SEED) for w in each(words.cast(pa.binary()))), np.uint64, len(words))


def _told_apart(words: DataFrame) -> tuple[DataFrame, str]:
    """``words`` with a hash that no two words of a language share, and the salt that it took."""
    for attempt in count():
        salt = "\n" * attempt  # no word holds one
        hashed = words.withColumn("word0", F.xxhash64(F.concat("word", F.lit(salt))))
        if hashed.groupBy("lang", "word0").count().where("count > 1").isEmpty():
            return hashed, salt


def _mixed(parts: list[np.ndarray]) -> np.ndarray:
    """One number for each phrase, from the hashes of its words."""
    return reduce(lambda a, b: (a >> np.uint64(5)) ^ b, parts)


def _mixed_key(length: int) -> Column:
    """The same number in SQL."""
    return reduce(lambda a, b: F.shiftrightunsigned(a, 5).bitwiseXOR(b), map(F.col, _keys(length)))


def _longer(frequent: np.ndarray, length: int, salt: str, grouped: bool):
    """From occurrences of ``length`` words to those of one more: their relation, or their groups' counts."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                lang, words = batch["lang"][i].as_py(), batch["words"][i].values
                items = np.frombuffer(batch["items"][i].as_py(), np.min_scalar_type(len(words)))
                pieces, starts = np.frombuffer(batch["pieces"][i].as_py(), np.int32), batch["starts"][i].as_py()
                at = np.arange(len(items)) if starts is None else np.flatnonzero(np.unpackbits(np.frombuffer(starts, np.uint8), count=len(items)))
                hashes = _hashes(words, salt)
                at = at[may_hold(frequent, _mixed([hashes[items[at + k]] for k in range(length)]))]
                piece = np.repeat(np.arange(len(pieces), dtype=np.int32), pieces)
                at = at[:-1][(at[1:] == at[:-1] + 1) & (piece[at[:-1]] == piece[at[1:]])]
                if grouped:
                    yield _groups(lang, items, at, hashes, length + 1)
                else:
                    starts = np.zeros(len(items), bool)
                    starts[at] = True
                    yield _row(lang, words, np.zeros(0, np.int64), items, pieces, starts)
    return join


def _groups(lang: str, items: np.ndarray, at: np.ndarray, hashes: np.ndarray, length: int) -> pa.RecordBatch:
    """How often each phrase of ``length`` words occurs at the positions ``at``."""
    groups = items[at].astype(np.int64)
    for k in range(1, length):
        if k > 1:
            groups = np.unique(groups, return_inverse=True)[1]
        groups = groups * len(hashes) + items[at + k]
    _, first, times = np.unique(groups, return_index=True, return_counts=True)
    keys = [pa.array(hashes[items[at[first] + k]].view(np.int64)) for k in range(length)]
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(first), pa.string()), *keys, pa.array(times)],
                                      ["lang", *_keys(length), "times"])


def _keys(length: int) -> list[str]:
    return [f"word{k}" for k in range(length)]


def mine_collocations(documents: DataFrame, text: str = "text", lang: str = "lang", max_words: int = 3, min_count: int = 10,
                      absorbed: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``max_words`` words in each language whose
    words keep together: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A-Z count as lower case.  ``a`` is how often the phrase occurs, ``n`` the number
    of words.  Cut in two, its parts occur ``l`` and ``r`` times, and the score is
    ``1000000 * a * a / (l * r)``, rounded down; the cut with the lowest score
    counts.  Phrases are at least ``min_count`` times there; those that stand to
    ``absorbed`` percent or more in one longer phrase are left out.  Ties go by
    ``a``, then by the phrase.  A null language is ``und``; null texts have no words; an
    empty table has no phrases.
    """
    spark = documents.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/collocations-{uuid.uuid4()}"
    small_batches()
    before = {key: spark.conf.get(key) for key in CHUNKS_AT_ONCE}

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text is not null")
    relation = written(texts.mapInArrow(_occurrences, CHUNK), "occurrences1")
    words = (relation.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
             .groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("times")))
    words, salt = _told_apart(written(words, "words"))
    sizes = words.groupBy("lang").agg(F.sum("times").alias("n"))
    counts = {1: words.where(F.col("times") >= min_count)}
    try:
        for key, rows in CHUNKS_AT_ONCE.items():
            spark.conf.set(key, rows)
        for length in range(1, max_words):
            bits = bit_array(counts[length], _mixed_key(length))
            if length > 1:
                relation = written(relation.mapInArrow(_longer(known, length - 1, salt, False), CHUNK), f"occurrences{length}")
            known = bits
            schema = ", ".join(["lang string", *(f"{k} long" for k in _keys(length + 1)), "times long"])
            groups = relation.mapInArrow(_longer(bits, length, salt, True), schema).groupBy("lang", *_keys(length + 1)).agg(F.sum("times").alias("times"))
            counts[length + 1] = written(groups.where(F.col("times") >= min_count), f"phrases{length + 1}")
    finally:
        for key, rows in before.items():
            spark.conf.set(key, rows)
    scored = reduce(DataFrame.unionByName, [_scored(counts, k, absorbed if k < max_words else None) for k in range(2, max_words + 1)])
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(F.broadcast(sizes), "lang")  # a row for each language
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _scored(counts: dict[int, DataFrame], length: int, absorbed: int | None) -> DataFrame:
    """Phrases of one length with their text and their lowest-scoring cut."""
    keys, found = _keys(length), counts[length].withColumnRenamed("times", "a")
    if absorbed is not None:
        longer = counts[length + 1]
        within = reduce(DataFrame.unionByName, [longer.select("lang", *[F.col(f"word{s + k}").alias(f"word{k}") for k in range(length)], "times") for s in (0, 1)])
        most = within.groupBy("lang", *keys).agg(F.max("times").alias("longest"))
        found = found.join(most, ["lang", *keys], "left").where(F.col("longest").isNull() | (100 * F.col("longest") < absorbed * F.col("a"))).drop("longest")
    for first in range(length):
        for end in range(first + 1, length + 1):
            if end - first == 1 or end - first < length and (first == 0 or end == length):
                part = counts[end - first].select("lang", *[F.col(f"word{k}").alias(f"word{first + k}") for k in range(end - first)],
                                                  F.col("times").alias(f"times{first}_{end}"), *([F.col("word").alias(f"text{first}")] if end - first == 1 else []))
                found = found.join(part, ["lang", *keys[first:end]])
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = []
    for k in range(1, length):
        left, right = f"times0_{k}", f"times{k}_{length}"
        square = (F.lit(1_000_000).cast("decimal(7,0)") * F.col("a").cast("decimal(15,0)") * F.col("a").cast("decimal(15,0)"))
        score = F.call_function("div", square, exact(left) * exact(right))
        cuts.append(F.struct(score.cast("long").alias("score"), F.lit(k).alias("cut"), F.col(left).alias("l"), F.col(right).alias("r")))
    return (found.withColumn("best", F.least(*cuts) if len(cuts) > 1 else cuts[0])
            .select("lang", F.concat_ws(" ", *[f"text{k}" for k in range(length)]).alias("phrase"), "a", "best.l", "best.r", "best.score"))
