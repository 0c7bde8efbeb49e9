"""Visible text of HTML pages, laid out as a reader sees it.

The page is read once from front to back.  A stack holds the open elements;
tags that HTML lets authors leave out are supplied, and whatever is hidden
is skipped.  When a block element closes, its finished lines go into its
parent: paragraphs are set apart by an empty line, list items get a marker
and an indent, and the cells of a table are aligned in columns.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import zip_longest

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_ATTRIBUTES = r"""(?:[\s/]++|[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>"'][^\s>]*+)?)?|=)*+"""
_MARKUP = re.compile(rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>?|<[!?/][^>]*+>?",
                     re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>"'][^\s>]*+))?)?""")
_HIDING = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)(?![\w-])", re.IGNORECASE)
_HIDDEN_INPUT = re.compile(r"type\s*=\s*[\"']?hidden", re.IGNORECASE)
_COLSPAN = re.compile(r"\s*(\d{1,3})")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title noscript iframe".split())
UNSEEN = set("head script style title template noscript iframe object svg math datalist".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCK = SPACED | set("address article aside body dd details dialog div dt fieldset figcaption footer form "
                     "header html legend li main menu nav option section summary tr td th caption".split())
#: An opening tag ends these open elements, up to the nearest element of the second set.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tr", "td", "th", "thead", "tbody", "tfoot", "caption"}, {"table"}),
    "thead": ({"tr", "td", "th", "thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"tr", "td", "th", "thead", "tbody", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
#: Cells wider than this do not widen their column.
ALIGNED_WIDTH = 60
#: Elements nested deeper than this replace the innermost one.
MAX_DEPTH = 256


def _attributes(written: str) -> dict[str, str]:
    """Values by lower-case name; of a repeated attribute the first one counts."""
    found: dict[str, str] = {}
    for m in _ATTRIBUTE.finditer(written):
        found.setdefault(m[1].lower(), html.unescape(m[2] or m[3] or m[4] or ""))
    return found


class _Box:
    """An open block element: its finished lines and the line being filled."""

    def __init__(self, tag: str, hidden: bool, pre: bool, span: int = 1) -> None:
        self.tag, self.hidden, self.pre, self.span = tag, hidden, pre, span
        self.lines: list[str] = []
        self.line: list[str] = []
        self.rows: list[list[tuple[int, list[str]]]] = []
        self.gap = False
        self.items = 0

    def end_line(self, always: bool = False) -> None:
        text = "".join(self.line)
        text = text.rstrip() if self.pre else " ".join(text.split())
        self.line = []
        if text or always:
            self.add([text])

    def add(self, lines: list[str]) -> None:
        if self.gap and self.lines and lines:
            self.lines.append("")
        self.gap = False
        self.lines.extend(lines)


def _table(rows: list[list[tuple[int, list[str]]]]) -> list[str]:
    widths: dict[int, int] = {}
    for row in rows:
        at = 0
        for span, cell in row:
            if span == 1:
                width = max((len(x) for x in cell if len(x) <= ALIGNED_WIDTH), default=0)
                widths[at] = max(widths.get(at, 0), width)
            at += span
    lines = []
    for row in rows:
        for parts in zip_longest(*(cell for _, cell in row), fillvalue=""):
            line, at = [], 0
            for (span, _), part in zip(row, parts, strict=True):
                line.append(part.ljust(sum(widths.get(at + i, 0) for i in range(span)) + 2 * (span - 1)))
                at += span
            lines.append("  ".join(line).rstrip())
    return lines


class _Page:
    def __init__(self) -> None:
        self.boxes = [_Box("", False, False)]
        self.open: list[str] = []  # all open elements; block ones have a box
        self.count: Counter[str] = Counter()

    def text(self, text: str) -> None:
        box = self.boxes[-1]
        if text and not box.hidden:
            if box.pre:
                first, *rest = text.split("\n")
                box.line.append(first)
                for part in rest:
                    box.end_line(always=True)
                    box.line.append(part)
            else:
                box.line.append(text)

    def start(self, tag: str, written: str) -> None:
        ends, until = IMPLIED_ENDS.get(tag, (set(), set()))
        if tag in BLOCK and self.count["p"]:
            self._close_within({"p"}, {"td", "th", "table", "li", "div", "button"})
        if ends:
            self._close_within(ends, until)
        if tag == "br":
            self.boxes[-1].end_line(always=bool(self.boxes[-1].pre))
        elif tag == "hr":
            self.boxes[-1].end_line()
            self.boxes[-1].gap = True
        if tag in VOID:
            return
        self._close_from(MAX_DEPTH)
        parent = self.boxes[-1]
        attributes = _attributes(written)
        hidden = (parent.hidden or tag in UNSEEN or "hidden" in attributes
                  or bool(_HIDING.search(attributes.get("style", "")))
                  or tag == "dialog" and "open" not in attributes)
        self.open.append(tag)
        self.count[tag] += 1
        if tag in BLOCK or hidden and not parent.hidden:
            span = int(m[1]) if tag in ("td", "th") and (m := _COLSPAN.match(attributes.get("colspan", ""))) else 1
            self.open[-1] = tag + "\0"
            self.boxes.append(_Box(tag, hidden, tag == "pre" or parent.pre, max(span, 1)))

    def _close_within(self, ends: set[str], until: set[str]) -> None:
        """End the outermost open element of ``ends`` that no element of ``until`` encloses less."""
        found = None
        for at in range(len(self.open) - 1, -1, -1):
            tag = self.open[at].rstrip("\0")
            if tag in until:
                break
            if tag in ends:
                found = at
        if found is not None:
            self._close_from(found)

    def end(self, tag: str) -> None:
        if not self.count[tag]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            here = self.open[at].rstrip("\0")
            if here == tag:
                self._close_from(at)
                return
            if here in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot", "td", "th"):
                return

    def _close_from(self, at: int) -> None:
        while len(self.open) > at:
            tag = self.open.pop()
            self.count[tag.rstrip("\0")] -= 1
            if tag.endswith("\0"):
                self._finish(self.boxes.pop())

    def _finish(self, box: _Box) -> None:
        box.end_line()
        parent = self.boxes[-1]
        if box.hidden:
            return
        if box.tag in ("td", "th"):
            row = next((b for b in reversed(self.boxes) if b.tag == "tr"), None)
            if row is not None:
                row.rows.append([(box.span, box.lines or [""])])
                return
        if box.tag == "tr":
            table = next((b for b in reversed(self.boxes) if b.tag == "table"), None)
            if table is not None:
                table.rows.append([cell for (cell,) in box.rows])
                table.lines.extend(box.lines)
                return
            box.lines += _table([[cell for (cell,) in box.rows]])
        if box.tag == "table":
            box.lines += _table(box.rows)
        if box.tag == "li":
            parent.items += 1
            mark = f"{parent.items}. " if parent.tag == "ol" else "- "
            box.lines = [(mark if i == 0 else " " * len(mark)) + x if x or i == 0 else x
                         for i, x in enumerate(box.lines)]
        elif box.tag in ("dd", "blockquote"):
            box.lines = ["  " + x if x else x for x in box.lines]
        parent.end_line()
        spaced = box.tag in SPACED and not (parent.tag == "li" and box.tag in ("ul", "ol"))
        parent.gap |= spaced
        parent.add(box.lines)
        parent.gap |= spaced and bool(parent.lines)


def visible_text(page: str | None) -> str | None:
    """The visible text of one page; null stays null, and a page without any gives ``""``.

    Damaged markup never fails: an unclosed tag ends with the page, and a
    stray ``<`` is text.
    """
    if page is None:
        return None
    out, at = _Page(), 0
    while m := _MARKUP.search(page, at):
        out.text(html.unescape(page[at:m.start()]))
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            out.end(tag)
            continue
        out.start(tag, m[3])
        if tag in RAW:
            closing = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(page, at)
            upto = closing.start() if closing else len(page)
            if tag == "textarea":
                out.text(html.unescape(page[at:upto]))
            at = upto
    out.text(html.unescape(page[at:]))
    out._close_from(0)
    out.boxes[0].end_line()
    return "\n".join(out.boxes[0].lines).strip("\n")


def page_text(page: Column) -> Column:
    """:func:`visible_text` of a column of pages."""

    @F.pandas_udf("string")
    def rendered(pages: pd.Series) -> pd.Series:
        return pages.map(visible_text, na_action="ignore")

    return rendered(page)
