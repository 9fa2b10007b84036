"""Conversations as training texts, and back.

Turns are marked by control strings.  Where a text holds one itself, a
backslash goes in after its first character, so texts cannot forge turns; one
backslash more is added where some stand there already, which makes it
reversible.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkrank.llm.arrow import each, small_batches
from forkrank.llm.chat_template import Template
from forkrank.llm.memo import resident

CONTROLS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
TURNS = """\
{%- for turn in turns -%}
  <|im_start|>{{ turn.role | line }}{{ '\\n' }}
  {%- if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}{% endif -%}
  <|im_end|>{{ '\\n' }}
{%- endfor -%}"""
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)
_LINE = {"\\": "\\\\", "\n": "\\n"}


class Escapes:
    """Reversible escaping of control strings, whose first characters occur nowhere else in them."""

    def __init__(self, controls: tuple[str, ...] = CONTROLS):
        firsts: dict[str, list[str]] = defaultdict(list)
        for control in controls:
            firsts[control[0]].append(re.escape(control[1:]))
        if any(len(c) < 2 or not firsts.keys().isdisjoint(c[1:]) for c in controls):
            raise ValueError("a control string's first character must not occur later in any of them")
        ahead = {re.escape(first): rf"(?=\\*(?:{'|'.join(rests)}))" for first, rests in firsts.items()}
        self._plain = re.compile("|".join(first + rest for first, rest in ahead.items()))
        self._escaped = re.compile("|".join(first + r"\\" + rest for first, rest in ahead.items()))

    def escape(self, text: str | None) -> str:
        return self._plain.sub(lambda m: m[0] + "\\", text or "")

    def restore(self, text: str) -> str:
        return self._escaped.sub(lambda m: m[0][:-1], text)

    def line(self, text: str | None) -> str:
        """Escaped and without line feeds."""
        return re.sub(r"[\\\n]", lambda m: _LINE[m[0]], self.escape(text))

    def restore_line(self, text: str) -> str:
        return self.restore(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text))


def _template(source: str) -> Template:
    escapes = Escapes()
    return resident(("template", source), lambda key: Template(key[1], {"escape": escapes.escape, "line": escapes.line}))


def format_conversations(turns: DataFrame, template: str = TURNS, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """``conversation``, ``formatted`` and ``learned``: one text for each conversation,
    and the spans of it, in code points, that a model learns to write.

    Rows go by ``turn``, null last, ties by role and text; repeated rows stay.
    Null texts and roles count as empty.  Each row without a conversation is one
    of its own.  A conversation becomes one value and must fit in a row.
    """
    single = F.when(F.col(conversation).isNull(), F.monotonically_increasing_id())
    rows = turns.select(F.col(conversation).alias("conversation"), single.alias("single"),
                        F.struct(F.col(turn).isNull().alias("last"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                                 F.coalesce(F.col(text), F.lit("")).alias("text")).alias("row"))
    grouped = rows.groupBy("conversation", "single").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    @F.arrow_udf("struct<formatted: string, learned: array<struct<start: int, end: int>>>")
    def render(conversations: pa.Array) -> pa.Array:
        compiled = _template(template)
        found = [compiled.render(turns=rows) for rows in each(conversations)]
        spans = pa.array([[{"start": a, "end": b} for a, b in learned] for _, learned in found], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        return pa.StructArray.from_arrays([pa.array([t for t, _ in found], pa.string()), spans], ["formatted", "learned"])

    small_batches()
    turns_only = F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text")))
    return grouped.select(F.col("conversation").alias(conversation), render(turns_only).alias("found")).select(conversation, "found.*")


def read_conversation(formatted: Column, learned: Column) -> Column:
    """``struct<turns, learned>`` read from texts in the standard format: roles and
    texts as they were, and the text inside the spans to learn."""

    @F.arrow_udf("struct<turns: array<struct<role: string, text: string>>, learned: string>")
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        escapes, turns, inside = Escapes(), [], []
        for text, marked in zip(each(texts), each(spans)):
            turns.append([{"role": escapes.restore_line(m[1]), "text": escapes.restore(m[2])} for m in _TURN.finditer(text)])
            inside.append("".join(escapes.restore(text[s["start"]:s["end"]]) for s in marked))
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.StructArray.from_arrays([pa.array(turns, pa.list_(turn)), pa.array(inside, pa.string())], ["turns", "learned"])

    small_batches()
    return read(formatted, learned)
