"""Document quality from labelled lines.

A linear-chain conditional random field marks each line of a text as content or
boilerplate: a line's own signs speak for one of the two, and neighbours tend
to agree.  Viterbi decoding finds the best sequence, and the share of the text
in content lines decides whether the document is kept.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkrank.llm.arrow import each, small_batches

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"
MIN_WORDS = 50
MIN_CONTENT = 0.5
_UPPER, _DIGITS, _SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>{}[]\\^~=_@+"


def line_features(lines: list[str]) -> np.ndarray:
    """One row of signs for each line, most of them 0 or 1."""
    seen: set[str] = set()
    rows = []
    for line in lines:
        raw = line.encode()
        size, words = len(raw), len(parts := raw.split())
        signs = (size - len(raw.translate(None, _SIGNS))) / size
        upper = (size - len(raw.translate(None, _UPPER))) / size
        digits = (size - len(raw.translate(None, _DIGITS))) / size
        rows.append((1.0, words < 4, words < 10, words > 30, signs > 0.005, signs > 0.03, upper > 0.2, upper > 0.5, digits > 0.1,
                     line.count("!!") > 0.1 * words, size > 14 * words, 2 * len(set(parts)) < words, line in seen,
                     "©" in line or "license" in line.lower()))
        seen.add(line)
    return np.array(rows, np.float64).reshape(len(lines), -1)


@dataclass(frozen=True)
class LineModel:
    """Weights of a two-state chain: state 1 is content, state 0 boilerplate."""

    weights: tuple[float, ...]
    moves: tuple[tuple[float, float], tuple[float, float]]

    def content_lines(self, lines: list[str]) -> list[bool]:
        """The likeliest sequence of marks, by Viterbi decoding."""
        (stay0, up), (down, stay1) = self.moves
        bad, good, came = 0.0, 0.0, []
        for i, score in enumerate((line_features(lines) @ np.array(self.weights)).tolist()):
            if i:
                from_bad, from_good = (bad + stay0 < good + down), (bad + up < good + stay1)
                bad, good = (good + down if from_bad else bad + stay0), (good + stay1 if from_good else bad + up)
                came.append((from_bad, from_good))
            good += score
        marks = [good >= bad]
        for step in reversed(came):
            marks.append(step[marks[-1]])
        return marks[::-1]


def stretch_features(text: str | None, max_lines: int = 50) -> np.ndarray:
    """The signs of a text's lines; of more than ``max_lines``, those of a stretch that the text's checksum draws."""
    features = line_features(text_lines(text))
    first = zlib.crc32(text.encode()) % (len(features) - max_lines + 1) if len(features) > max_lines else 0
    return features[first:first + max_lines]


def fit_line_model(documents: list[tuple[np.ndarray, bool]], steps: int = 150, rate: float = 0.2, decay: float = 1e-3) -> LineModel:
    """Maximum likelihood by gradient ascent, from the signs of each document's lines, which share its label."""
    documents = [(features, label) for features, label in documents if len(features)]
    if not documents:
        return LineModel((0.0,) * line_features(["a"]).shape[1], ((0.0, 0.0), (0.0, 0.0)))
    sizes = np.array([len(x) for x, _ in documents])
    order = np.argsort(-sizes, kind="stable")
    sizes, labels = sizes[order], np.array([y for _, y in documents])[order].astype(int)
    features = np.zeros((sizes[0], len(sizes), documents[0][0].shape[1]))
    for i, at in enumerate(order):
        features[:sizes[i], i] = documents[at][0]
    open_at = [int((sizes > t).sum()) for t in range(sizes[0])]
    values, mean, spread = np.zeros(features.shape[2] + 4), 0.0, 0.0
    for step in range(1, steps + 1):
        weights, moves = values[:-4], values[-4:].reshape(2, 2)
        scores = np.stack([np.zeros(features.shape[:2]), features @ weights], -1)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, sizes[0]):
            n = open_at[t]
            ahead[t, :n] += np.logaddexp.reduce(ahead[t - 1, :n, :, None] + moves, axis=1)
        for t in range(sizes[0] - 2, -1, -1):
            n = open_at[t + 1]
            behind[t, :n] = np.logaddexp.reduce(moves + (scores + behind)[t + 1, :n, None], axis=2)
        total = np.logaddexp.reduce((ahead + behind)[0], axis=-1)
        slope, slope_moves = np.zeros_like(weights), np.zeros((2, 2))
        for t in range(sizes[0]):
            n = open_at[t]
            share = np.exp(ahead[t, :n, 1] + behind[t, :n, 1] - total[:n])
            slope += ((labels[:n] - share) / sizes[:n] / len(sizes)) @ features[t, :n]
            if t:
                pair = np.exp(ahead[t - 1, :n, :, None] + moves + (scores + behind)[t, :n, None] - total[:n, None, None])
                seen = np.zeros_like(pair)
                seen[np.arange(n), labels[:n], labels[:n]] = 1
                slope_moves += ((seen - pair) * (1 / sizes[:n] / len(sizes))[:, None, None]).sum(0)
        slope = np.r_[slope, slope_moves.ravel()] - decay * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        values = values + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(tuple(values[:-4].tolist()), tuple(map(tuple, values[-4:].reshape(2, 2).tolist())))


def text_lines(text: str | None) -> list[str]:
    """The lines that hold a word."""
    return [line for line in text.split("\n") if line.strip(BLANKS)] if text else []


def content_share(text: str | None, model: LineModel) -> float:
    """The share of the characters that stand in content lines; 0 without a line."""
    lines = text_lines(text)
    if not lines:
        return 0.0
    return sum(len(line) for line, good in zip(lines, model.content_lines(lines)) if good) / sum(map(len, lines))


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated three-word windows."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()  # on bytes: ASCII white space only
    lines = text_lines(text)
    windows = list(zip(words, words[1:], words[2:]))
    covered = 0
    if len(set(windows)) < len(windows):
        times, until = Counter(windows), 0
        for at, window in enumerate(windows):
            if times[window] > 1:
                covered += at + 3 - max(at, until)
                until = at + 3
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), covered)


def learn_lines(documents: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", quality: str = "quality",
                max_documents: int = 2000, max_lines: int = 50) -> LineModel:
    """A model from documents labelled 1 (good) or 0 (bad).  ``max_documents``
    bounds the sample, drawn by the ids' hash, and ``max_lines`` the stretch of each document
    that it learns from.  Only the signs of these lines reach the driver."""
    known = labels.select(doc_id, F.col(quality).alias("good")).where(F.col("good").isin(0, 1)).distinct()
    draw = F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) / 1_000_000
    drawn = known.where(draw < 0.9 * max_documents / max(1, known.count()))

    @F.arrow_udf("array<array<double>>")
    def signs(texts: pa.Array) -> pa.Array:
        return pa.array([stretch_features(t, max_lines).tolist() for t in each(texts)], pa.list_(pa.list_(pa.float64())))

    small_batches()
    rows = (documents.select(doc_id, text).join(F.broadcast(drawn), doc_id)  # drawn is no larger than the sample
            .select(F.xxhash64(text).alias("key"), signs(F.col(text)).alias("signs"), "good").orderBy("key", "good").limit(max_documents).collect())
    return fit_line_model([(np.array(r.signs), r.good == 1) for r in rows])


def judge_lines(text: Column, model: LineModel) -> Column:
    """``struct`` of the base counts and ``content_share`` for each whole text;
    null counts as empty: all 0."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    judged = pa.struct([*((n, pa.int64()) for n in names), ("content_share", pa.float64())])

    @F.arrow_udf("struct<" + ", ".join(f"{n}: bigint" for n in names) + ", content_share: double>")
    def judge(texts: pa.Array) -> pa.Array:
        rows = [(*base_counts(t), content_share(t, model)) for t in each(texts)]
        return pa.array([dict(zip([*names, "content_share"], row)) for row in rows], judged)

    small_batches()
    return judge(text)
