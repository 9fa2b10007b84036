"""SentencePiece BPE encoding and decoding of whole texts.

The encoder finds the exact merge result without running the merges over the
text.  A trie gives the longest piece at a position; a piece may follow the one
before it only if merging the two alone gives back just these two; when nothing
fits, the position is marked as failed and the search steps back.  Every sequence
whose neighbours are all compatible is the merge result, so the first one found
is the answer.

No piece of the usual vocabularies holds a space after another character, or a
mark after a letter, so a text can be cut there without changing the result;
parts that repeat are encoded once per process.
"""

from __future__ import annotations

import codecs
import re
from collections import defaultdict
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from forkrank.llm.arrow import each, small_batches
from forkrank.llm.memo import Memo, resident

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
UNKNOWN_SURFACE = " ⁇ "
MAX_PAIRS = 250_000


def _replace_one_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("replace_each_byte", _replace_one_byte)


class PieceCodec:
    """Encoder and decoder for one serialized SentencePiece BPE model."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if (proto.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.add_dummy_prefix or not rules.escape_whitespaces
                or not proto.trainer_spec.byte_fallback or any(p.type == USER_DEFINED for p in proto.pieces)):
            raise ValueError("only BPE models with byte fallback, a leading space and no other normalisation are supported")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        kinds = {p.type: i for i, p in enumerate(proto.pieces) if p.type == CONTROL}
        self.begin = next((i for i, p in enumerate(proto.pieces) if p.piece == proto.trainer_spec.bos_piece), None)
        self.end = next((i for i, p in enumerate(proto.pieces) if p.piece == proto.trainer_spec.eos_piece), None)
        if not kinds or self.begin is None or self.end is None:
            raise ValueError("the model has no begin and end pieces")
        self.alphabet = {c for piece in self.ids for c in piece}
        pieces = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in self.ids:
            pieces.add_word(piece)
        self.reach = pieces.longest_prefix  # how far a text goes on like the beginning of any piece
        self.most = max(map(len, self.ids))
        self.longest: dict[str, str] = {}  # the longest piece that each beginning of a piece begins with
        for piece in sorted(self.ids, key=len):
            for n in range(1, len(piece) + 1):
                begun = piece[:n]
                if begun not in self.longest:
                    self.longest[begun] = begun if begun in self.ids else self.longest.get(begun[:-1], "")
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), "") for p in self.ids}
        self.parts = re.compile(self._cuts()).findall
        self.followers: dict[str, dict[str, str]] = defaultdict(lambda: {"": ""})  # of each piece: what may follow it, by the longest candidate
        self.pairs_known = 0
        self.packed_ids = {p: i.to_bytes(4, "little") for p, i in self.ids.items()}
        self.packed_parts = Memo(self._encode_part, max_entries=120_000)
        self.surfaces = [self._surface(p) for p in proto.pieces]
        self.spaced_ids = {i for piece, i in self.ids.items() if piece[0] == SPACE}
        self.control_ids = {i for i, p in enumerate(proto.pieces) if p.type == CONTROL}

    def _cuts(self) -> str:
        """Pattern of a text's parts, which no piece crosses: spaces, then marks,
        then the rest.  Marks are the signs that no piece holds after a character
        other than a space or a mark; those beyond U+FFFF are left out, since
        a pattern compares them one by one."""
        neighbours = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        if "\n" in self.alphabet or any(a != SPACE == b for a, b in neighbours):
            return r"(?s).+"
        marks = {c for c in self.alphabet if c != SPACE and c <= "\uffff" and not c.isalpha() and not c.isdecimal()}
        while late := {b for a, b in neighbours if b in marks and a != SPACE and a not in marks}:
            marks -= late
        signs = re.escape("".join(sorted(marks)))
        return rf"\n|{SPACE}*[{signs}]*[^{SPACE}\n{signs}]*" if marks else rf"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+"

    @staticmethod
    def _surface(piece) -> bytes:
        if piece.type == BYTE:
            return bytes([int(piece.piece[1:-1], 16)])
        text = {CONTROL: "", UNKNOWN: UNKNOWN_SURFACE}.get(piece.type, piece.piece.replace(SPACE, " "))
        return text.encode()

    def merge(self, text: str) -> list[str]:
        """The pieces of ``text`` by the definition: join the neighbours whose
        piece scores highest, leftmost first, until none can be joined."""
        parts, score = list(text), self.scores.get
        while True:
            best, at = None, 0
            for i, (left, right) in enumerate(zip(parts, parts[1:])):
                joined = score(left + right)
                if joined is not None and (best is None or joined > best):
                    best, at = joined, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' text alone gives back these two."""
        return self.merge(left + right) == ([left, right] if left else [right])

    def _follower(self, left: str, candidate: str) -> str:
        """The longest piece that ``candidate`` begins with and that may follow
        ``left``, empty if none may; remembered for next time."""
        if self.pairs_known >= MAX_PAIRS:
            for known in self.followers.values():
                known.clear()
                known[""] = ""
            self.pairs_known = 0
        known, tried = self.followers[left], []
        while (fits := known.get(candidate)) is None:
            tried.append(candidate)
            if self._compatible(left, candidate):
                fits = candidate
                break
            candidate = self.shorter[candidate]
        known.update(dict.fromkeys(tried, fits))
        self.pairs_known += len(tried)
        return fits

    def _backtrack(self, text: str) -> list[str]:
        """Pieces of ``text``, all of whose characters are pieces."""
        shorter, size, reach, longest, most = self.shorter, len(text), self.reach, self.longest, self.most
        found, followers = [""], self.followers[""]
        failed = bytearray(size + 1)
        at, candidate = 0, longest[text[:reach(text)]]
        while True:
            piece = followers.get(candidate)
            if piece is None:
                piece = self._follower(found[-1], candidate)
            if not piece:
                failed[at] = 1
                piece = found.pop()
                followers = self.followers[found[-1]]
                at -= len(piece)
                candidate = shorter[piece]
            elif failed[at + len(piece)]:
                candidate = shorter[piece]
            else:
                found.append(piece)
                at += len(piece)
                if at == size:
                    return found[1:]
                followers, rest = self.followers[piece], text[at:at + most]
                candidate = longest[rest[:reach(rest)]]

    def _encode_part(self, part: str) -> bytes:
        """Packed ids of a part."""
        if not part:
            return b""
        if self.alphabet.issuperset(part):
            return b"".join(map(self.packed_ids.__getitem__, self._backtrack(part)))
        # A character outside the vocabulary merges with nothing and becomes its bytes.
        runs = re.split("([" + re.escape("".join(set(part) - self.alphabet)) + "])", part)
        return b"".join(b"".join(self.byte_ids[b].to_bytes(4, "little") for b in run.encode()) if i % 2
                        else self._encode_part(run) for i, run in enumerate(runs))

    def encode(self, text: str | None) -> bytes:
        """Ids with begin and end, as little-endian unsigned 32-bit integers."""
        parts = self.parts(SPACE + text.replace(" ", SPACE)) if text else ()
        return b"".join(chain((self.begin.to_bytes(4, "little"),), map(self.packed_parts.__getitem__, parts),
                              (self.end.to_bytes(4, "little"),)))

    def decode(self, packed: bytes) -> str:
        ids = memoryview(packed).cast("I").tolist()
        text = b"".join(map(self.surfaces.__getitem__, ids))
        if next((i for i in ids if i not in self.control_ids), None) in self.spaced_ids:
            text = text[1:]  # the space that encoding put before the text
        return text.decode("utf-8", errors="replace_each_byte")


def _codec(model: bytes) -> PieceCodec:
    return resident(("codec", model), lambda key: PieceCodec(key[1]))


def read_model(path: str) -> bytes:
    """The model file's bytes, read where the job is planned and sent along with its tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(text: Column, model: bytes) -> Column:
    """``struct<ids, text>`` of each whole text: its ids, begin and end included,
    as packed little-endian unsigned 32-bit integers (the layout of token
    files), and the text that these ids decode to.  Null counts as empty."""

    @F.arrow_udf("struct<ids: binary, text: string>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(model)
        ids = pa.array(map(codec.encode, each(texts)), pa.binary())
        return pa.StructArray.from_arrays([ids, pa.array(map(codec.decode, each(ids)), pa.string())], ["ids", "text"])

    small_batches()
    return encode(text)


def decode_pieces(packed: Column, model: bytes) -> Column:
    """The text of packed ids; null stays null, bytes that form no character become U+FFFD."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        codec = _codec(model)
        return pa.array((None if r is None else codec.decode(r) for r in each(rows)), pa.string())

    small_batches()
    return decode(packed)


def piece_count(packed: Column) -> Column:
    """How many ids a packed value holds."""
    return (F.octet_length(packed) / 4).cast("long")
