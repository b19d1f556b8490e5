"""Visible text of HTML pages, laid out as a browser would place it.

A tree is built from the tags, closing what HTML lets authors leave open, then
rendered: hidden parts go, blocks start on their own lines with a blank line
around those that have margins, list items get markers, and table cells are
padded to align in columns, also where cells span several. Of a closed selection
list the chosen option shows, of drawings their text. Elements may be nested to
any depth. A tag that the page's end cuts off shows nothing. Nulls and empty
pages give an empty text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Generator, Iterator
from html.parser import HTMLParser
from itertools import accumulate
from math import inf

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript title datalist iframe object audio video canvas".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre figure table hr".split())
BLOCKS = SPACED | frozenset(
    "html body div section article aside header footer nav main address form fieldset li dt dd figcaption caption details summary".split()
)
# An opening tag closes an open element of these kinds, up to the nearest container named after them.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
CELLS = frozenset(("td", "th"))
SECTIONS = frozenset(("thead", "tbody", "tfoot"))
# A part of a table closes all that is open inside the nearest of these.
TABLE_PARTS = dict.fromkeys(("caption", "colgroup", *SECTIONS), frozenset(("table",))) | {"tr": SECTIONS | {"table"}}
TABLE_PARTS |= dict.fromkeys(CELLS, SECTIONS | {"table", "tr"})
# What may stand in a head; anything else ends it.
HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Parts of a drawing that are not drawn where they stand.
UNDRAWN = frozenset("clippath defs desc marker mask metadata pattern symbol".split())
# Wider cells would be wrapped on any screen, so they don't push the next column further.
MAX_CELL_WIDTH = 200
# Most columns and rows that HTML lets a cell span.
MAX_COLUMNS, MAX_ROWS = 1000, 65534


class Node:
    __slots__ = ("attrs", "children", "tag")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs, self.children = tag, attrs, []


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]
        # Where the open elements of each tag are, so that closing one needs no search.
        self.places: dict[str, list[int]] = defaultdict(list)

    def _nearest(self, tags: set[str] | frozenset[str]) -> int:
        """Place of the nearest open element of ``tags``, or 0 for none."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def _cut(self, at: int) -> None:
        """Close the open elements from place ``at`` on."""
        while len(self.open) > at:
            self.places[self.open.pop().tag].pop()

    def _close(self, tags: set[str] | frozenset[str], within: set[str]) -> None:
        """Close the nearest open element of ``tags`` unless an element of ``within`` lies nearer."""
        at = self._nearest(tags)
        if at and at >= self._nearest(within):
            self._cut(at)

    def _back_to(self, tags: frozenset[str]) -> None:
        """Close what is open inside the nearest element of ``tags``, if the page has one open in this template."""
        at = self._nearest(tags)
        if at > self._nearest({"template"}):
            self._cut(at + 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in HEAD_PARTS:
            self._cut(len(self.open) - 1)
        if tag in BLOCKS:
            self._close({"p"}, {"table", "td", "th", "li", "div", "button"})
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        if tag in TABLE_PARTS:
            self._back_to(TABLE_PARTS[tag])
            if tag in CELLS and (self.open[-1].tag == "table" or self.open[-1].tag in SECTIONS):
                self.handle_starttag("tr", [])
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        # A form between the cells of a table holds nothing, so that rows and cells stay the table's own.
        if tag == "form" and (self.open[-1].tag in ("table", "tr") or self.open[-1].tag in SECTIONS):
            return
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # Only drawings have elements that end in their opening tag.
        if self.places["svg"] and self.open[-1].tag == tag:
            self._cut(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        within = {"table", "template"} if tag not in ("table", "template", "html", "body") else set()
        # These two count as opened where they close nothing.
        if tag == "br" or (tag == "p" and self._nearest({"p"}) <= self._nearest(within)):
            self.handle_starttag(tag, [])
        self._close({tag}, within)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._cut(len(self.open) - 1)
        self.open[-1].children.append(data)


def is_hidden(node: Node) -> bool:
    style = re.sub(r"\s", "", (node.attrs.get("style") or "").lower())
    return node.tag in HIDDEN or "hidden" in node.attrs or "display:none" in style or "visibility:hidden" in style


class Layout:
    """Lines of rendered text; margins of neighbouring blocks collapse into one blank line."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank = False

    def text(self, text: str, keep: bool = False) -> None:
        if keep:
            first, *rest = text.split("\n")
            self._add(first)
            for line in rest:
                self.end_line(force=True)
                self._add(line)
            return
        words = " ".join(text.split())
        if words:
            gap = " " if text[0].isspace() and self.line and not self.line[-1].endswith(" ") else ""
            self._add(gap + words + (" " if text[-1].isspace() else ""))
        elif text and self.line and not self.line[-1].endswith(" "):
            self._add(" ")

    def _add(self, text: str) -> None:
        if text:
            if self.blank and self.lines and not self.line:
                self.lines.append("")
            self.blank = False
            self.line.append(text)

    def end_line(self, force: bool = False) -> None:
        line = "".join(self.line).rstrip()
        if line or force:
            self.lines.append(line)
        self.line = []

    def margin(self) -> None:
        self.end_line()
        self.blank = True

    def block(self, lines: list[str]) -> None:
        self.end_line()
        for line in lines:
            self._add(line)
            self.end_line(force=True)


# A step of the rendering yields the steps it needs done first and is sent their results.
Step = Generator["Step", list[str] | None, list[str] | None]


def _done(step: Step) -> list[str] | None:
    """Result of a step; the steps under way are kept in a list, as pages nest deeper than calls can."""
    steps, result = [step], None
    while steps:
        try:
            steps.append(steps[-1].send(result))
            result = None
        except StopIteration as end:
            steps.pop()
            result = end.value
    return result


def _children(node: Node, layout: Layout, keep: bool) -> Step:
    for child in node.children:
        if isinstance(child, str):
            layout.text(child, keep)
        else:
            yield _render(child, layout, keep)


def _inner(node: Node, keep: bool) -> Step:
    layout = Layout()
    yield _children(node, layout, keep)
    layout.end_line()
    return layout.lines


def _span(cell: Node, name: str, most: int) -> int:
    value = (cell.attrs.get(name) or "").strip()
    return min(max(int(value), 1), most) if re.fullmatch("[0-9]{1,9}", value) else 1


def _columns(rows: list[list[tuple[Node, list[str]]]]) -> list[list[int]]:
    """The column in which each cell starts, next to those that reach down from earlier rows."""
    starts, reaching = [], []
    for at, row in enumerate(rows):
        reaching = [span for span in reaching if span[2] > at]
        taken, column, places = iter(sorted(reaching)), 0, []
        start, end, _ = next(taken, (inf, inf, 0))
        for cell, _ in row:
            while start <= column:
                column = max(column, end)
                start, end, _ = next(taken, (inf, inf, 0))
            places.append(column)
            after = column + _span(cell, "colspan", MAX_COLUMNS)
            if (down := _span(cell, "rowspan", MAX_ROWS)) > 1:
                reaching.append((column, after, at + down))
            column = after
        starts.append(places)
    return starts


def _table(node: Node) -> Step:
    """Rows of a table, each cell starting where its column does.

    Captions and whatever else stands outside the cells come before the rows.
    """
    loose, rows, stack = Layout(), [], [iter(node.children)]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
            loose.end_line()
        elif isinstance(child, str):
            loose.text(child)
        elif child.tag not in TABLE_PARTS or child.tag == "caption":
            yield _render(child, loose, False)
        elif not is_hidden(child):
            if child.tag in CELLS:
                rows[-1].append((child, (yield _inner(child, False))))
                continue
            if child.tag == "tr":
                rows.append([])
            loose.end_line()
            stack.append(iter(child.children))
    loose.end_line()
    lines, columns = loose.lines, _columns(rows)
    # A cell over several columns needs no width of its own; what follows it is moved on where it is longer.
    widths = dict.fromkeys(sorted({column for places in columns for column in places}), 0)
    for row, places in zip(rows, columns):
        for (cell, text), column in zip(row, places):
            if _span(cell, "colspan", MAX_COLUMNS) == 1:
                widths[column] = max([widths[column], *(min(len(line), MAX_CELL_WIDTH) for line in text)])
    offsets = dict(zip(widths, accumulate((width + 2 for width in widths.values()), initial=0)))
    for row, places in zip(rows, columns):
        for k in range(max((len(text) for _, text in row), default=0)):
            parts, length = [], 0
            for (_, text), column in zip(row, places):
                if k < len(text) and text[k]:
                    gap = max(offsets[column] - length, 2 if length else 0)
                    parts += [" " * gap, text[k]]
                    length += gap + len(text[k])
            lines.append("".join(parts).rstrip())
    return lines


def _selection(node: Node, layout: Layout) -> Step:
    """The chosen option of a list, the first for want of one, or all where several may be chosen."""
    options, stack = [], [iter(node.children)]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        elif isinstance(child, Node) and not is_hidden(child):
            if child.tag == "option":
                options.append(child)
            else:
                stack.append(iter(child.children))
    if "multiple" not in node.attrs:
        options = [option for option in options if "selected" in option.attrs][-1:] or options[:1]
    for option in options:
        layout.text(" ")
        yield _children(option, layout, False)
        layout.text(" ")


def _drawing(node: Node, layout: Layout) -> Step:
    """The texts of a drawing, in the order of the page."""
    stack = [iter(node.children)]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        elif isinstance(child, Node) and child.tag not in UNDRAWN and not is_hidden(child):
            if child.tag in ("text", "foreignobject"):
                layout.text(" ")
                yield _children(child, layout, False)
                layout.text(" ")
            else:
                stack.append(iter(child.children))


def _render(node: Node, layout: Layout, keep: bool) -> Step:
    if is_hidden(node):
        return
    tag = node.tag
    if tag == "br":
        layout.end_line(force=True)
    elif tag == "img":
        layout.text(f" {node.attrs.get('alt') or ''} ")
    elif tag == "select":
        yield _selection(node, layout)
    elif tag == "svg":
        yield _drawing(node, layout)
    elif tag in BLOCKS:
        around = layout.margin if tag in SPACED else layout.end_line
        around()
        if tag == "table":
            layout.block((yield _table(node)))
        elif tag in ("ul", "ol"):
            yield _list(node, layout)
        elif tag in ("blockquote", "dd"):
            layout.block([f"  {line}" if line else "" for line in (yield _inner(node, keep))])
        else:
            yield _children(node, layout, keep or tag == "pre")
        around()
    else:
        yield _children(node, layout, keep)


def _list(node: Node, layout: Layout) -> Step:
    start = node.attrs.get("start") or ""
    number = int(start) if re.fullmatch(r"-?\d{1,9}", start) else 1
    for child in node.children:
        if isinstance(child, Node) and child.tag == "li":
            if is_hidden(child):
                continue
            marker = f"{number}. " if node.tag == "ol" else "* "
            number += 1
            lines = (yield _inner(child, False)) or [""]
            layout.block([marker + lines[0], *(" " * len(marker) + line if line else "" for line in lines[1:])])
        elif isinstance(child, str):
            layout.text(child)
        else:
            yield _render(child, layout, False)


def page_text(html: str | None) -> str:
    builder = TreeBuilder()
    builder.feed(html or "")
    # What is left starts at a tag without an end, or is text that the parser holds back.
    if builder.cdata_elem or not re.match("<[a-zA-Z/!?]", builder.rawdata):
        builder.close()
    return "\n".join(_done(_inner(builder.root, False))).strip("\n")


def visible_text(html: Column) -> Column:
    """The rendered text of each page."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(map(page_text, batch.to_pylist()), pa.string())

    return text(html)
