"""Chat templates, compiled to Python closures.

A template is text with ``{{ expression }}``, ``{% statement %}`` and
``{# comment #}``; a dash inside the braces trims the white space beside them.
Statements are ``for .. in``, ``if``/``elif``/``else``, ``set`` and
``generation``, whose output is what a model learns to write.  Expressions are
literals, names, items (``m.role`` or ``m['role']``), comparisons, ``and``,
``or``, ``not``, ``+``, ``a if b else c`` and filters (``text | trim``).  There
are no calls, and items are looked up in dictionaries and lists only, so a
template reaches nothing but its data.

The source becomes a syntax tree; what depends on constants alone is computed
once, branches that can't be taken go, and every node that is left becomes a
closure.
"""

from __future__ import annotations

import ast
import json
import operator
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

TAGS = re.compile(r"(?s)\{\{-?(?P<shown>.*?)-?\}\}|\{%-?(?P<done>.*?)-?%\}|\{#.*?#\}")
FILTERS: dict[str, Callable] = {"trim": lambda s: str(s).strip(), "upper": lambda s: str(s).upper(), "lower": lambda s: str(s).lower(),
                                "length": len, "string": lambda s: _shown(s), "tojson": lambda v: json.dumps(v, ensure_ascii=False)}
COMPARISONS = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt,
               ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b, ast.Is: operator.is_, ast.IsNot: operator.is_not}


class TemplateError(ValueError):
    """The template is not well formed, or asks for something that is not allowed."""


@dataclass(frozen=True)
class Const:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """A pure function of its operands."""
    function: Callable
    operands: tuple


@dataclass(frozen=True)
class Choice:
    """``then`` or ``other``; ``then`` is None where the condition's own value is meant."""
    condition: Any
    then: Any
    other: Any
    negated: bool = False


@dataclass(frozen=True)
class Text:
    text: str


@dataclass(frozen=True)
class Show:
    value: Any


@dataclass(frozen=True)
class Assign:
    name: str
    value: Any


@dataclass(frozen=True)
class Branch:
    condition: Any
    then: tuple
    other: tuple


@dataclass(frozen=True)
class Loop:
    name: str
    items: Any
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def _shown(value: Any) -> str:
    return "" if value is None else value if isinstance(value, str) else str(value)


def _item(holder: Any, key: Any) -> Any:
    """An item of a dictionary or list; None if there is none, as for anything else."""
    if isinstance(holder, dict):
        return holder.get(key)
    if isinstance(holder, (list, tuple)) and isinstance(key, int) and -len(holder) <= key < len(holder):
        return holder[key]
    return None


def _add(a: Any, b: Any) -> Any:
    return a + b if isinstance(a, (int, float)) and isinstance(b, (int, float)) else _shown(a) + _shown(b)


class _Parser:
    """Builds the syntax tree, folding constants on the way."""

    def __init__(self, source: str, filters: dict[str, Callable]):
        self.filters, self.tokens, at = filters, [], 0
        for tag in TAGS.finditer(source):
            text = source[at:tag.start()]
            text = text.lstrip() if at and source[at - 3] == "-" else text
            self.tokens.append(("text", text.rstrip() if tag[0][2] == "-" else text))
            self.tokens += [(kind, value.strip()) for kind, value in tag.groupdict().items() if value is not None]
            at = tag.end()
        self.tokens.append(("text", source[at:].lstrip() if at and source[at - 3] == "-" else source[at:]))
        self.tokens.reverse()

    def block(self, *ends: str) -> tuple[tuple, str]:
        """The nodes up to one of the statements ``ends``, and that statement."""
        nodes: list = []
        while self.tokens:
            kind, value = self.tokens.pop()
            if kind == "text":
                node = Text(value)
            elif kind == "shown":
                node = Show(self.expression(value))
                node = Text(_shown(node.value.value)) if isinstance(node.value, Const) else node
            else:
                word = value.split(None, 1)[0] if value else ""
                if word in ends:
                    return tuple(nodes), value
                node = self.statement(word, value[len(word):].strip())
            for part in node if isinstance(node, tuple) else (node,):
                if isinstance(part, Text) and nodes and isinstance(nodes[-1], Text):
                    nodes[-1] = Text(nodes[-1].text + part.text)
                elif part != Text(""):
                    nodes.append(part)
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return tuple(nodes), ""

    def statement(self, word: str, rest: str):
        if word == "for" and (parts := re.fullmatch(r"([^\W\d]\w*)\s+in\s+(.+)", rest, re.S)):
            return Loop(parts[1], self.expression(parts[2]), self.block("endfor")[0])
        if word == "if":
            condition = self.expression(rest)
            then, end = self.block("elif", "else", "endif")
            other = ()
            if end.startswith("elif"):
                other = self.statement("if", end[4:].strip())
                other = other if isinstance(other, tuple) else (other,)
            elif end == "else":
                other = self.block("endif")[0]
            return (then if condition.value else other) if isinstance(condition, Const) else Branch(condition, then, other)
        if word == "set" and (parts := re.fullmatch(r"([^\W\d]\w*)\s*=(?!=)\s*(.+)", rest, re.S)):
            return Assign(parts[1], self.expression(parts[2]))
        if word == "generation" and not rest:
            return Generation(self.block("endgeneration")[0])
        raise TemplateError(f"unknown statement: {word} {rest}")

    def expression(self, source: str):
        try:
            return self.fold(ast.parse(f"({source})", mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(f"not an expression: {source}") from error

    def apply(self, function: Callable, *operands):
        if all(isinstance(o, Const) for o in operands):
            try:
                return Const(function(*(o.value for o in operands)))
            except Exception as error:
                raise TemplateError(f"cannot be computed: {error}") from error
        return Apply(function, operands)

    def choice(self, condition, then, other, negated=False):
        if isinstance(condition, Const):
            return (then or condition) if bool(condition.value) != negated else other
        return Choice(condition, then, other, negated)

    def fold(self, node: ast.AST):
        match node:
            case ast.Constant(value=str() | int() | float() | None):
                return Const(node.value)
            case ast.Name():
                return Const(None) if node.id == "none" else Const(node.id == "true") if node.id in ("true", "false") else Name(node.id)
            case ast.Attribute():
                return self.apply(_item, self.fold(node.value), Const(node.attr))
            case ast.Subscript() if not isinstance(node.slice, ast.Slice):
                return self.apply(_item, self.fold(node.value), self.fold(node.slice))
            case ast.List() | ast.Tuple():
                return self.apply(lambda *items: list(items), *map(self.fold, node.elts))
            case ast.BinOp(op=ast.Add()):
                return self.apply(_add, self.fold(node.left), self.fold(node.right))
            case ast.BinOp(op=ast.BitOr(), right=ast.Name()) if node.right.id in self.filters:
                return self.apply(self.filters[node.right.id], self.fold(node.left))
            case ast.UnaryOp(op=ast.Not()):
                return self.apply(operator.not_, self.fold(node.operand))
            case ast.Compare(ops=[test]) if type(test) in COMPARISONS:
                return self.apply(COMPARISONS[type(test)], self.fold(node.left), self.fold(node.comparators[0]))
            case ast.IfExp():
                return self.choice(self.fold(node.test), self.fold(node.body), self.fold(node.orelse))
            case ast.BoolOp():
                value = self.fold(node.values[-1])
                for left in reversed(node.values[:-1]):
                    value = self.choice(self.fold(left), None, value, negated=isinstance(node.op, ast.And))
                return value
        raise TemplateError(f"not allowed: {ast.unparse(node)}")


@dataclass
class _Output:
    parts: list[str] = field(default_factory=list)
    size: int = 0
    learned: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


def _value(node) -> Callable[[dict], Any]:
    match node:
        case Const(value):
            return lambda scope: value
        case Name(name):
            return lambda scope: scope.get(name)
        case Apply(function, (one,)):
            only = _value(one)
            return lambda scope: function(only(scope))
        case Apply(function, (one, Const(known))):
            first = _value(one)
            return lambda scope: function(first(scope), known)
        case Apply(function, operands):
            values = tuple(map(_value, operands))
            return lambda scope: function(*(value(scope) for value in values))
        case Choice(condition, then, other, negated):
            test, otherwise = _value(condition), _value(other)
            chosen = None if then is None else _value(then)

            def choose(scope):
                found = test(scope)
                if bool(found) == negated:
                    return otherwise(scope)
                return found if chosen is None else chosen(scope)
            return choose


def _body(nodes: tuple) -> Callable[[dict, _Output], None]:
    steps = tuple(map(_step, nodes))
    if len(steps) == 1:
        return steps[0]

    def run(scope, out):
        for step in steps:
            step(scope, out)
    return run


def _step(node) -> Callable[[dict, _Output], None]:
    match node:
        case Text(text):
            return lambda scope, out: out.write(text)
        case Show(value):
            shown = _value(value)
            return lambda scope, out: out.write(_shown(shown(scope)))
        case Assign(name, value):
            assigned = _value(value)
            return lambda scope, out: scope.__setitem__(name, assigned(scope))
        case Branch(condition, then, other):
            test, yes, no = _value(condition), _body(then), _body(other)
            return lambda scope, out: (yes if test(scope) else no)(scope, out)
        case Generation(body):
            inside = _body(body)

            def learn(scope, out):
                start = out.size
                inside(scope, out)
                out.learned.append((start, out.size))
            return learn
        case Loop(name, items, body):
            listed, inside = _value(items), _body(body)

            def repeat(scope, out):
                every = listed(scope) or ()
                if not isinstance(every, (list, tuple)):
                    raise TemplateError("only lists can be looped over")
                for i, item in enumerate(every):
                    inside(scope | {name: item, "loop": {"index": i + 1, "index0": i, "first": i == 0, "last": i == len(every) - 1,
                                                         "length": len(every)}}, out)
            return repeat


class Template:
    """A compiled template; ``filters`` adds pure functions of one value."""

    def __init__(self, source: str, filters: dict[str, Callable] | None = None):
        self.tree, _ = _Parser(source, FILTERS | (filters or {})).block()
        self._run = _body(self.tree)

    def render(self, **data) -> tuple[str, list[tuple[int, int]]]:
        """The text, and the spans of it that ``generation`` marks."""
        out = _Output()
        self._run(data, out)
        return "".join(out.parts), out.learned
