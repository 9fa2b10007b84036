"""Word-piece token counts of whole texts without building the pieces.

The vocabulary's trie is given failure links: where no piece goes on, the link
leads to the node of what is left after the longest pieces so far are taken
off, and the number taken is stored beside it.  One pass over a word's
characters then adds up how many pieces greedy longest-match-first would give.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from forkrank.llm.arrow import each, small_batches
from forkrank.llm.memo import Memo, resident

_parts = re.compile(r"\w+|[^\w\s]").findall
_words = re.compile(r"[^\x20\x09-\x0D]+").findall


class PieceCounter:
    """Counts greedy pieces: ``first`` may begin a word, ``later`` may follow."""

    START, REST, NONE = 0, 1, -1

    def __init__(self, first: Iterable[str], later: Iterable[str]):
        self.children: list[dict[str, int]] = [{}, {}]
        ends: set[int] = set()
        for root, pieces in ((self.START, first), (self.REST, later)):
            for piece in filter(None, pieces):
                node = root
                for c in piece:
                    if c not in self.children[node]:
                        self.children[node][c] = len(self.children)
                        self.children.append({})
                    node = self.children[node][c]
                ends.add(node)
        self.link, self.popped = [self.NONE] * len(self.children), [0] * len(self.children)
        queue = deque([self.START, self.REST])
        while queue:
            parent = queue.popleft()
            for c, node in self.children[parent].items():
                queue.append(node)
                if node in ends:
                    self.link[node], self.popped[node] = self.REST, 1
                    continue
                back, popped = self.link[parent], self.popped[parent]
                while back != self.NONE and c not in self.children[back]:
                    popped += self.popped[back]
                    back = self.link[back]
                if back != self.NONE:
                    self.link[node], self.popped[node] = self.children[back][c], popped
        self.by_chunk = Memo(lambda chunk: sum(self.count(word) or 1 for word in _parts(chunk)))

    def count(self, word: str) -> int:
        """Pieces of one word; 0 if the vocabulary cannot spell it."""
        children, link, popped = self.children, self.link, self.popped
        node, pieces = self.START, 0
        for c in word:
            while c not in children[node]:
                pieces += popped[node]
                node = link[node]
                if node == self.NONE:
                    return 0
            node = children[node][c]
        while node != self.REST:
            pieces += popped[node]
            node = link[node]
            if node == self.NONE:
                return 0
        return pieces


def piece_counter(model: bytes) -> PieceCounter:
    """A counter over a SentencePiece vocabulary: pieces with a leading space
    begin words, the others go on; single characters may do both."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    pieces = [p.piece for p in proto.pieces if p.type == 1]
    return PieceCounter([p.lstrip("▁") for p in pieces if p[0] == "▁" or len(p) == 1], [p for p in pieces if p[0] != "▁"])


def count_pieces(text: Column, model: bytes) -> Column:
    """``struct<n_words, n_tokens>`` of each whole text.  Words are split at
    white space and around signs; one that the vocabulary cannot spell counts
    as one unknown token.  Null counts as empty: no words, no tokens."""

    @F.arrow_udf("struct<n_words: bigint, n_tokens: bigint>")
    def count(texts: pa.Array) -> pa.Array:
        tokens = resident(("counter", model), lambda key: piece_counter(key[1])).by_chunk
        rows = [(len(chunks), sum(map(tokens.__getitem__, chunks))) for chunks in (_words(t or "") for t in each(texts))]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)], ["n_words", "n_tokens"])

    small_batches()
    return count(text)
