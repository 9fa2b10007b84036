"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams through a page and closes a line at each
block element.  A line's ratio is its characters for each tag in it; ratios are
smoothed with a Gaussian over neighbouring lines and a threshold splits them
into text and clutter.  The article or main element with most of the text, or
else the smallest part of the page with nearly all of it, is the article, and
all its lines are returned, short ones too.  Menus, forms, adverts
and other parts that their element or its name declares are left out before.
Names can mislead, as in "has-sidebar": they do not count for what surrounds
the article element, nor where they would take most of the text lines.  Forms and
menus can surround a whole page, or lack their end: one that holds the first
article element, or more text in paragraphs than all the rest, stays as well.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Container
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from forkrank.llm.arrow import each, small_batches

BLOCKS = frozenset("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLUTTER = frozenset("aside button dialog footer form head iframe menu nav noscript object script select style svg template "
                    "textarea title".split())
SECTIONS = frozenset("article main section".split())
HOLDERS = frozenset("article body center div html main section td".split())  # what can hold a whole article
CLUTTER_NAMES = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|login|masthead|menu|modal|nav|"
    r"navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|"
    r"toolbar|widget)(?:$|[\s_-])", re.I)
WRAPPERS = frozenset("form header menu nav".split())  # clutter that can surround an article
CLUTTER_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
SMOOTHING = (math.exp(-2.0), math.exp(-0.5), 1.0, math.exp(-0.5), math.exp(-2.0))  # a Gaussian of one line's width

NEARLY_ALL = 0.95


class _Lines(HTMLParser):
    """Collects ``(text, tags, container)`` of each line outside clutter.

    Elements have numbers in page order.  Those that can hold an article or have a
    clutter name are containers; ``around`` has the next one outside each, so what
    holds for all containers of a line is passed on from the outer ones to the inner.
    """

    def __init__(self, trusted: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.trusted = trusted  # wrappers that are no clutter
        self.lines: list[tuple[str, int, int]] = []
        self.open: list[tuple[str, int, bool, int]] = []  # tag, number, whether it is clutter, innermost container
        self.within: Counter = Counter()  # open elements by tag
        self.around: dict[int, int] = {}
        self.articles: set[int] = set()  # article and main elements
        self.wrapper: int | None = None  # the one that hides what comes now
        self.wrapped: Counter = Counter()  # characters in paragraphs that a wrapper hides
        self.named: dict[int, set[str]] = {}  # elements whose class or id has clutter words
        self.titles: list[int] = []  # lines in h1 elements
        self.hidden = 0
        self.parts: list[str] = []
        self.tags = self.count = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            if self.within["h1"]:
                self.titles.append(len(self.lines))
            self.lines.append((text, self.tags, self.open[-1][3] if self.open else 0))
        self.parts.clear()
        self.tags = 0

    def is_clutter(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ("html", "body", "article", "main"):
            return False
        if tag in CLUTTER or tag == "header" and not any(self.within[t] for t in SECTIONS):
            return True
        given = dict(attrs)
        return "hidden" in given or (given.get("role") or "").lower() in CLUTTER_ROLES

    def note_names(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("article", "main"):
            self.articles.add(self.count)
        elif tag not in ("html", "body"):
            names = " ".join([value for name, value in attrs if name in ("class", "id") and value]) if attrs else ""
            words = {word.lower() for word in CLUTTER_NAMES.findall(names)} if names else None
            if words:
                self.end_line()
                self.named[self.count] = words

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            if not self.hidden:
                self.end_line()
            if self.open and (self.open[-1][0] == tag == "li" or any(t == "p" for t, *_ in self.open[-8:])):
                self.leave("li" if tag == "li" == self.open[-1][0] else "p")
        elif tag == "br":
            self.parts.append(" ")
        self.tags += 1
        if tag not in EMPTY:
            if self.hidden and tag in ("article", "main") and not self.articles:
                self.show_wrapped()
            self.count += 1
            clutter = self.count not in self.trusted and self.is_clutter(tag, attrs)
            if clutter and not self.hidden:
                self.end_line()
                self.wrapper = self.count if tag in WRAPPERS else None
            if not self.hidden and not clutter:
                self.note_names(tag, attrs)
            container = outer = self.open[-1][3] if self.open else 0
            if tag in HOLDERS or self.count in self.named:
                container = self.count
                self.around[container] = outer
            self.open.append((tag, self.count, clutter, container))
            self.within[tag] += 1
            self.hidden += clutter

    def show_wrapped(self) -> None:
        """Stop hiding what comes if only wrappers do."""
        if all(tag in WRAPPERS for tag, _, clutter, _ in self.open if clutter):
            self.open = [(tag, n, False, container) for tag, n, _, container in self.open]
            self.hidden = 0

    def leave(self, tag: str) -> None:
        if self.within[tag]:
            at = next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag)
            left = self.open[at:]
            if self.named and not self.hidden and any(n in self.named for _, n, *_ in left):
                self.end_line()
            self.hidden -= sum(clutter for *_, clutter, _ in left)
            self.within.subtract(t for t, *_ in left)
            del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if not self.hidden and tag in BLOCKS:
            self.end_line()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
        elif self.wrapper and self.hidden == 1 and self.within["p"]:
            self.wrapped[self.wrapper] += len(data.strip())

    def inside(self, chosen: Container[int]) -> dict[int, bool]:
        """For each container, whether it is one of ``chosen`` or in one; 0 is the page."""
        found = {0: False}
        for n, outer in self.around.items():
            found[n] = n in chosen or found[outer]
        return found


def _text_lines(lines: list[tuple[str, int, int]]) -> list[bool]:
    """Which lines are above the threshold after smoothing."""
    ratios = [len(text) / max(1, tags) for text, tags, _ in lines]
    around = [0.0, 0.0, *ratios, 0.0, 0.0]
    smooth = [sum(w * r for w, r in zip(SMOOTHING, around[i:i + 5])) / sum(SMOOTHING) for i in range(len(ratios))]
    mean = sum(smooth) / len(smooth)
    deviation = math.sqrt(sum((s - mean) ** 2 for s in smooth) / len(smooth))
    return [s >= min(deviation, mean) for s in smooth]


def _misnamed(page: _Lines) -> set[int]:
    """Named elements that are no clutter."""
    depth = {0: 0}  # named elements around and at each container
    for n, around in page.around.items():
        depth[n] = depth[around] + (n in page.named)
    least = min((depth[n] for n in page.articles), default=None)
    outer = {n for n in page.articles if depth[n] == least}
    seen: set[int] = set()
    for n in outer:
        while n and n not in seen:
            seen.add(n)
            n = page.around[n]
    excused = seen & page.named.keys()
    words: dict[int, frozenset] = {0: frozenset()}  # clutter words of each container and those around it
    for n, around in page.around.items():
        words[n] = words[around] | page.named[n] if n in page.named and n not in excused else words[around]
    in_article = page.inside(outer)
    # Characters of text lines by clutter word, and in all (None): on the page, and in the articles, where long comments do not count.
    everywhere, within = Counter(), Counter()
    for (text, _, container), is_text in zip(page.lines, _text_lines(page.lines)):
        if is_text:
            for taken in (everywhere, within)[:2 if in_article[container] else 1]:
                taken.update(dict.fromkeys((None, *words[container]), len(text)))
    doubted = set().union(*(page.named[c] for c in excused)) if outer else everywhere.keys()
    wrong = ({w for w, n in within.items() if 2 * n > within[None]}
             | {w for w, n in everywhere.items() if w in doubted and 2 * n > everywhere[None]})
    return excused | {c for c, words in page.named.items() if words <= wrong}


def _parsed(html: str, trusted: frozenset[int] = frozenset()) -> _Lines:
    page = _Lines(trusted)
    page.feed(html)
    page.close()
    page.end_line()
    return page


def main_text(html: str | None) -> str:
    """The article's blocks, white space made single, joined by two line feeds."""
    if not html:
        return ""
    page = _parsed(html)
    shown_chars = sum(len(text) for text, *_ in page.lines)
    trusted = frozenset(n for n, chars in page.wrapped.items() if chars > shown_chars)
    if trusted:
        page = _parsed(html, trusted)
    if not page.lines:
        return ""
    if page.named:
        clutter = page.inside(page.named.keys() - _misnamed(page))
        shown = [i for i, (*_, container) in enumerate(page.lines) if not clutter[container]]
        if shown:
            titles = set(page.titles)
            page.titles = [at for at, i in enumerate(shown) if i in titles]
            page.lines = [page.lines[i] for i in shown]
    chosen = _text_lines(page.lines)
    inside: Counter = Counter()  # characters of text lines in each element
    for (text, _, container), is_text in zip(page.lines, chosen):
        if is_text:
            inside[container] += len(text)
    for n in reversed(page.around):
        if inside[n]:
            inside[page.around[n]] += inside[n]
    del inside[0]
    total = sum(len(text) for (text, *_), is_text in zip(page.lines, chosen) if is_text)
    marked = {c: n for c, n in inside.items() if c in page.articles and 2 * n > total}
    if marked:
        inside, total = marked, marked[min(marked)]
    # The innermost element with nearly all of the text; numbers grow inwards.
    article = max((c for c, n in inside.items() if n >= NEARLY_ALL * total), default=None)
    within = page.inside({article})
    held = [i for i, (*_, container) in enumerate(page.lines) if article is None or within[container]]
    if not marked and not set(held) & set(page.titles):
        # The title stands before the element, perhaps with a lead.
        held = [*range(max((i for i in page.titles if i < held[0]), default=held[0]), held[0]), *held]
    return "\n\n".join(page.lines[i][0] for i in held)


def extract_main_text(html: Column) -> Column:
    """The main text of each whole page; empty for null or where there is none."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in each(pages)], pa.string())

    small_batches()
    return extract(html)
