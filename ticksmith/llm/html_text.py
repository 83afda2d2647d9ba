"""Visible text of HTML pages, laid out by blocks, lists and table columns."""

from __future__ import annotations

import html
import re
import unicodedata
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, types as T

#: Comment, declaration or tag. Quotes matter only after an equals sign.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)>", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style template title iframe noembed noframes object audio video canvas "
                   "svg datalist noscript".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table "
    "tr ul caption thead tbody tfoot".split())
#: Elements nested deeper are laid out as siblings, as browsers do; hidden ones stay hidden.
DEEPEST = 200
#: Parts of a table. Only their end tags reach beyond the cell or caption that they stand in.
TABLE_PARTS = frozenset("table thead tbody tfoot tr td th caption".split())
#: Most columns and rows that a cell may span, as browsers do.
WIDEST_SPAN, TALLEST_SPAN = 1000, 65534
#: Blocks with an empty line around them.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure".split())
#: Start tags that end an open element, and the elements that bound the search for it.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "body": ({"head"}, {"html"}),
}
_CLOSES_P = BLOCKS - {"html", "body", "tr", "caption", "thead", "tbody", "tfoot"}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACES = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Node:
    tag: str
    hidden: bool = False
    start: int = 1
    columns: int = 1
    rows: int = 1
    children: list[Node | str] = field(default_factory=list)


def _attributes(source: str) -> dict[str, str]:
    return {name.lower(): html.unescape((value or "").strip("\"'"))
            for name, value in _ATTRIBUTE.findall(source)}


def _span(known: dict[str, str], name: str, most: int) -> int:
    value = known.get(name, "").strip()
    return min(int(value), most) or 1 if re.fullmatch(r"[0-9]{1,9}", value) else 1


def _node(tag: str, rest: str) -> Node:
    known = _attributes(rest) if rest.strip(" /") else {}
    node = Node(tag, tag in UNSEEN or "hidden" in known or bool(_HIDDEN_STYLE.search(
        known.get("style", ""))) or (tag == "dialog" and "open" not in known))
    if tag == "ol" and re.fullmatch(r"-?\d{1,9}", known.get("start", "")):
        node.start = int(known["start"])
    if tag in ("td", "th"):
        node.columns = _span(known, "colspan", WIDEST_SPAN)
        node.rows = _span(known, "rowspan", TALLEST_SPAN)
    if tag == "img" and known.get("alt"):
        node.children.append(known["alt"])
    return node


class _Tree:
    """The open elements while a page is read, and how many there are of each tag."""

    def __init__(self) -> None:
        self.root = Node("#root")
        self.stack, self.open = [self.root], Counter()

    def add(self, item: Node | str) -> None:
        """Append to the innermost element, or beside it where elements are nested too deep."""
        if len(self.stack) <= DEEPEST:
            self.stack[-1].children.append(item)
        else:
            self.stack[DEEPEST - 1].children.append(Node("#deep", self.stack[-1].hidden, children=[item]))

    def enter(self, node: Node) -> None:
        if len(self.stack) >= DEEPEST:
            node.hidden = node.hidden or self.stack[-1].hidden
        self.stack.append(node)
        self.open[node.tag] += 1

    def leave(self, depth: int) -> None:
        self.open.subtract(node.tag for node in self.stack[depth:])
        del self.stack[depth:]

    def end(self, tag: str) -> None:
        """Close the innermost element of that tag; a stray end tag is ignored."""
        if not self.open[tag]:
            return
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                return self.leave(depth)
            if self.stack[depth].tag in ("td", "th", "caption") and tag not in TABLE_PARTS:
                return

    def imply_end(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost element of ``tags`` that lies within those elements."""
        if not any(self.open[tag] for tag in tags):
            return
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag in tags:
                # Go on: a row also ends the cell and the row around that cell.
                while depth > 1 and self.stack[depth - 1].tag in tags:
                    depth -= 1
                return self.leave(depth)
            if self.stack[depth].tag in within:
                return


def parse(page: str) -> Node:
    """Tree of a page; missing end tags are implied and stray ones ignored."""
    tree, done, at, last = _Tree(), 0, 0, page.rfind(">")
    while (at := page.find("<", at)) >= 0:
        match = _TOKEN.match(page, at) if at < last or page.startswith("<!--", at) else None
        if not match:
            if at > last:  # no further tag can end
                break
            at += 1
            continue
        if at > done:
            tree.add(html.unescape(page[done:at]))
        done = at = match.end()
        ending, tag, rest = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if ending:
            tree.end(tag)
            continue
        if tag in _CLOSES_P:
            tree.imply_end({"p"}, {"td", "th", "li", "div", "table", "button"})
        if tag in IMPLIED_END:
            tree.imply_end(*IMPLIED_END[tag])
        node = _node(tag, rest)
        tree.add(node)
        if tag in RAW:
            end = re.compile(f"</{tag}\\s*>", re.I).search(page, at)
            node.children.append(html.unescape(page[at:end.start() if end else len(page)]))
            done = at = end.end() if end else len(page)
        elif tag not in VOID:
            tree.enter(node)
    if done < len(page):
        tree.add(html.unescape(page[done:]))
    return tree.root


class _Page:
    """Lines of text as they fill up; ``gap`` is the number of line ends still owed."""

    def __init__(self) -> None:
        self.lines, self.line, self.gap = [], [], 0

    def write(self, text: str, exact: bool = False) -> None:
        if exact:
            first, *others = text.split("\n")
            self._add(first)
            for part in others:
                self._end()
                self._add(part)
            return
        text = _SPACES.sub(" ", text)
        if text.startswith(" ") and (not self.line or self.line[-1].endswith(" ")):
            text = text[1:]
        self._add(text)

    def _add(self, text: str) -> None:
        if text:
            if self.gap > 1 and self.lines and not self.line:
                self.lines.append("")
            self.gap = 0
            self.line.append(text)

    def _end(self) -> None:
        self.lines.append("".join(self.line).rstrip())
        self.line = []

    def block(self, ends: int) -> None:
        if self.line:
            self._end()
        self.gap = max(self.gap, ends)

    def text(self) -> str:
        if self.line:
            self._end()
        return "\n".join(self.lines).strip("\n")


def _width(text: str) -> int:
    """Columns that a line takes: wide East Asian characters two, combining marks none."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1
               for c in text)


def _placed(cells: list[Node | str], taken: dict[int, int]) -> list[tuple[int, int, list[str]]]:
    """Column, span and lines of a row's cells; ``taken`` counts the rows that spanning cells still fill."""
    row, column, begun = [], 0, {}
    for cell in cells:
        while taken.get(column, 0) > 0:
            column += 1
        columns, rows = (cell.columns, cell.rows) if isinstance(cell, Node) else (1, 1)
        row.append((column, columns, render(cell).split("\n")))
        begun |= {place: rows for place in range(column, column + columns)} if rows > 1 else {}
        column += columns
    for place in [*taken]:
        taken[place] -= 1
        if taken[place] <= 0:
            del taken[place]
    taken |= {place: rows - 1 for place, rows in begun.items()}
    return row


def _table(node: Node) -> str:
    """Rows as lines, with every cell at the start of its column."""
    lines, rows, taken, waiting = [], [], {}, list(reversed(node.children))
    while waiting:
        child = waiting.pop()
        if isinstance(child, str):
            lines.append(_SPACES.sub(" ", child).strip())
        elif child.hidden:
            continue
        elif child.tag in ("thead", "tbody", "tfoot"):
            waiting += reversed(child.children)
        elif child.tag == "tr":
            rows.append(_placed([cell for cell in child.children if isinstance(cell, Node) and not cell.hidden
                                 or isinstance(cell, str) and cell.strip()], taken))
        else:
            lines.append(render(child))
    lines = [line for line in lines if line]
    widths: dict[int, int] = {}
    for column, columns, cell in sorted((cell for row in rows for cell in row), key=lambda cell: cell[1]):
        over = max(map(_width, cell)) - 2 * (columns - 1) - sum(
            widths.get(place, 0) for place in range(column, column + columns))
        widths[column + columns - 1] = widths.get(column + columns - 1, 0) + max(0, over)
    starts = list(accumulate((widths.get(place, 0) + 2 for place in range(max(widths, default=0) + 1)), initial=0))
    for row in rows:
        for k in range(max((len(cell) for _, _, cell in row), default=0)):
            line, filled = [], 0
            for column, _, cell in row:
                if k < len(cell) and cell[k]:
                    line += [" " * (starts[column] - filled), cell[k]]
                    filled = max(filled, starts[column]) + _width(cell[k])
            lines.append("".join(line).rstrip())
    return "\n".join(lines)


def render(node: Node | str) -> str:
    """All visible text below a node."""
    page = _Page()
    waiting: list[tuple] = [("open", node, False)]
    while waiting:
        action, item, exact = waiting.pop()
        if action == "end":
            page.block(item)
        elif isinstance(item, str):
            page.write(item, exact)
        elif item.hidden:
            continue
        elif item.tag == "br":
            page._end()
        elif item.tag == "table" and item is not node:
            page.block(2)
            page.write(_table(item), exact=True)
            page.block(2)
        elif item.tag in ("ul", "ol", "menu") and item is not node:
            ends = 1 if isinstance(node, Node) and node.tag == "li" else 2
            page.block(ends)
            page.write(_list(item), exact=True)
            page.block(ends)
        else:
            ends = 2 if item.tag in SPACED else 1 if item.tag in BLOCKS else 0
            if ends:
                page.block(ends)
                waiting.append(("end", ends, exact))
            exact = exact or item.tag in ("pre", "textarea")
            waiting += [("open", child, exact) for child in reversed(item.children)]
    return page.text()


def _list(node: Node) -> str:
    """Items after a bullet or number, their further lines indented below the text."""
    lines, number = [], node.start
    for child in node.children:
        if isinstance(child, str) and not child.strip() or isinstance(child, Node) and child.hidden:
            continue
        text = render(child).strip()
        mark = f"{number}. " if node.tag == "ol" else "- "
        if isinstance(child, Node) and child.tag == "li":
            number += 1
        else:
            mark = ""
        if text:
            lines.append(mark + text.replace("\n", "\n" + " " * len(mark)))
    return "\n".join(lines)


def extract_text(pages: DataFrame, markup: str = "html", text: str = "text") -> DataFrame:
    """Add the visible text of each whole page; null pages have null text.

    A column named like the new one is replaced.
    """
    kept = pages.drop(text)

    def run(batches):
        for batch in batches:
            found = [None if value.as_py() is None else render(parse(value.as_py()))
                     for value in batch.column(batch.schema.get_field_index(markup))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())],
                                             [*batch.schema.names, text])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(text, T.StringType())]))
