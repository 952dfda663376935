"""Renders HTML pages as the text a reader would see.

A page is read into a tree with the end tags that HTML implies. Walking the
tree leaves out what is not displayed, puts a blank line around paragraphs and
other blocks, marks list items, keeps preformatted text as it is, and sets
table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset(
    """head script style template noscript iframe object datalist audio video canvas title
    defs desc metadata annotation annotation-xml""".split()
)
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = SPACED | frozenset(
    """address article aside body caption center dd details dialog div dt fieldset figcaption footer form header
    hgroup html legend li main menu nav section summary tbody td tfoot th thead tr option""".split()
)
# An opening tag ends these open elements, looking no further up than the given ancestors.
ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
    "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select"), "body": ("head", "html"),
    "tbody": ("thead tbody tfoot tr td th", "table"), "tfoot": ("thead tbody tr td th", "table"),
}
ENDS = {tag: (frozenset(ended.split()), frozenset(within.split())) for tag, (ended, within) in ENDS.items()}
ENDS |= {tag: (frozenset({"p"}), frozenset("td th li button table".split())) for tag in BLOCKS - ENDS.keys() - {"html", "body"}}
# The parts of a table, each with the elements that may hold it.
TABLE_PARTS = {
    "caption": "table", "colgroup": "table", "col": "table colgroup", "thead": "table", "tbody": "table", "tfoot": "table",
    "tr": "table thead tbody tfoot", "td": "table thead tbody tfoot tr", "th": "table thead tbody tfoot tr",
}
TABLE_PARTS = {tag: frozenset(holders.split()) for tag, holders in TABLE_PARTS.items()}
IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes style script template".split())
HIDING_STYLE = re.compile(r"visibility\s*:\s*(?:hidden|collapse)", re.IGNORECASE)
REMOVING_STYLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
SHOWING_STYLE = re.compile(r"visibility\s*:\s*visible", re.IGNORECASE)
# Cells are padded to so many characters at most and reach over so few columns that a table's text stays in
# proportion to its page. Taller cells, and those with blank lines, hold running text, which is read cell by cell.
WIDEST, MOST_COLUMNS, TALLEST = 40, 8, 5
SPACE = re.compile(r"[ \t\n\r\f]+")


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs = tag, attrs
        self.children: list[Node | str] = []

    def _styled(self, style: re.Pattern[str]) -> bool:
        return bool(style.search(self.attrs.get("style") or ""))

    def removed(self) -> bool:
        """Whether neither the element nor anything in it is shown."""
        closed = self.tag == "dialog" and "open" not in self.attrs
        return self.tag in UNSEEN or "hidden" in self.attrs or closed or self.tag == "input" or self._styled(REMOVING_STYLE)

    def hidden(self) -> bool:
        return self.removed() or self._styled(HIDING_STYLE)

    def shown_again(self) -> list[Node]:
        """The outermost elements that are visible within an invisible one."""
        found, todo = [], [self]
        while todo:
            node = todo.pop()
            if node.removed():
                continue
            if node._styled(SHOWING_STYLE):
                found.append(node)
            else:
                todo += [c for c in reversed(node.children) if isinstance(c, Node)]
        return found

    def columns(self) -> int:
        """Over how many columns a table cell reaches."""
        span = self.attrs.get("colspan") or ""
        return min(max(int(span), 1), MOST_COLUMNS) if span.isascii() and span.isdigit() and len(span) < 6 else 1


class TreeBuilder(HTMLParser):
    """Builds the tree, closing the elements that HTML lets authors leave open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Node("#root", {})]
        # Open elements per tag, so that deeply nested pages are searched only for what is there.
        self.counts: Counter[str] = Counter()

    def _close_from(self, depth):
        self.counts.subtract(node.tag for node in self.open[depth:])
        del self.open[depth:]

    def parse_marked_section(self, i, report=1):
        """In HTML, unlike in SGML, everything from ``<![`` to the next ``>`` is a comment."""
        return self.parse_bogus_comment(i, 0)

    def _leave_head(self):
        """Closes an open head before something that may not stand in it."""
        if self.open[-1].tag == "head":
            self._close_from(len(self.open) - 1)

    def _table(self):
        """Depth of the table that is open outside of its cells and caption; 0 if there is none."""
        depth = len(self.open) - 1
        if self.counts["table"]:
            while self.open[depth].tag in TABLE_PARTS["td"] - {"table"}:
                depth -= 1
        return depth if self.open[depth].tag == "table" else 0

    def _append(self, child):
        """Adds to the innermost open element. What stands in a table but in no cell is shown before the table."""
        if depth := self._table():
            # An open table is the last child of the element around it.
            self.open[depth - 1].children.insert(-1, child)
        else:
            self.open[-1].children.append(child)

    def _open_part(self, tag, attrs):
        """Opens a part of the innermost table, whatever else was left open there; a cell gets a row if it has none."""
        depth = len(self.open) - 1
        while self.open[depth].tag not in TABLE_PARTS[tag]:
            depth -= 1
        self._close_from(depth + 1)
        if tag in ("td", "th") and self.open[-1].tag != "tr":
            self._open_part("tr", [])
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        # Columns hold nothing to show, so they need not stay open.
        if tag not in ("col", "colgroup"):
            self.open.append(node)
            self.counts[tag] += 1

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self._leave_head()
        if tag in TABLE_PARTS and self.counts["table"]:
            self._open_part(tag, attrs)
            return
        if tag in ("table", "form") and (depth := self._table()):
            # A form around rows does not hold them, and a table outside of a cell ends the one before.
            if tag == "form":
                return
            self._close_from(depth)
        ended, within = ENDS.get(tag, ((), ()))
        if any(self.counts[x] for x in ended):
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in within:
                    break
                if self.open[depth].tag in ended:
                    self._close_from(depth)
        node = Node(tag, dict(attrs))
        self._append(node)
        if tag not in VOID:
            self.open.append(node)
            self.counts[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if not self.counts[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self._close_from(depth)
                break
            if self.open[depth].tag in ("td", "th", "table") and tag not in ("tr", "table", "tbody", "thead", "tfoot", "body", "html"):
                break

    def handle_data(self, data):
        if data.strip(" \t\n\r\f"):
            self._leave_head()
            self._append(data)
        else:
            self.open[-1].children.append(data)


class Page:
    """Collects lines; breaks between blocks are merged, and only text makes them real."""

    def __init__(self):
        self.lines: list[str] = []
        self.line = ""
        self.gap = 0
        self.marked = False

    def mark(self, bullet: str) -> None:
        """Begins a list item; its first text follows on the same line, also from within a block."""
        self.line, self.marked = "", False
        self.text(bullet, True)
        self.marked = True

    def text(self, data: str, kept: bool) -> None:
        parts = data.split("\n") if kept else [SPACE.sub(" ", data)]
        for i, part in enumerate(parts):
            if i:
                self.end_line()
            if not kept and (not self.line or self.line.endswith(" ")):
                part = part.lstrip(" ")
            if part:
                self.marked = False
                if not self.line and self.lines:
                    self.lines += [""] * self.gap
                self.gap = 0
                self.line += part

    def end_line(self, gap: int = 0) -> None:
        if self.marked:
            return
        if self.line.strip():
            self.lines.append(self.line.rstrip())
        self.line = ""
        self.gap = max(self.gap, gap)

    def done(self) -> str:
        self.marked = False
        self.end_line()
        return "\n".join(self.lines)


def _rows(table: Node) -> list[list[Node]]:
    """The table's own rows of cells, nested tables left aside."""
    rows, todo = [], [table]
    while todo:
        node = todo.pop()
        if node.hidden():
            continue
        if node.tag == "tr":
            rows.append([c for c in node.children if isinstance(c, Node) and c.tag in ("td", "th") and not c.hidden()])
        elif node is table or node.tag in ("thead", "tbody", "tfoot"):
            todo += [c for c in reversed(node.children) if isinstance(c, Node)]
    return [row for row in rows if row]


def _aligned(rows: list[list[tuple[list[str], int]]]) -> list[str]:
    """The table's lines from its cells, each given as lines and a number of columns."""
    width = [0] * max(sum(columns for _, columns in row) for row in rows)
    for row in rows:
        at = 0
        for lines, columns in row:
            if columns == 1:
                width[at] = max(width[at], min(max(map(len, lines)), WIDEST))
            at += columns
    found = []
    for row in rows:
        for k in range(max(len(lines) for lines, _ in row)):
            parts, at = [], 0
            for lines, columns in row:
                room = sum(width[at : at + columns]) + 2 * (columns - 1)
                parts.append((lines[k] if k < len(lines) else "").ljust(room))
                at += columns
            found.append("  ".join(parts).rstrip())
    return found


def render(root: Node, depth: int = 0) -> str:
    """The visible text below a node.

    The walk keeps its own stack, so deeply nested pages are no problem. Only
    tables inside table cells go through another call; below eight of them,
    and where a cell holds running text, cells are set one below the other.
    """
    page = Page()
    todo: list[tuple[Node | str, bool, int, bool]] = [(root, False, 0, False)]
    while todo:
        item, kept, indent, leaving = todo.pop()
        if isinstance(item, Mark):
            page.mark(item)
            continue
        if isinstance(item, str):
            page.text(item, kept)
            continue
        gap = int(item.tag in SPACED)
        nested = item.tag in ("ul", "ol") and indent > 0
        if leaving:
            page.end_line(0 if nested else gap)
            continue
        if item is not root and item.hidden():
            todo += [(node, kept, indent, False) for node in reversed(item.shown_again())]
            continue
        if item.tag == "br":
            page.end_line()
            continue
        if item.tag == "img":
            continue
        if item.tag in BLOCKS:
            page.end_line(0 if nested else gap)
            todo.append((item, kept, indent, True))
        if item.tag == "table" and depth < 8:
            rows = [[(render(cell, depth + 1).split("\n"), cell.columns()) for cell in row] for row in _rows(item)]
            if rows and all(len(lines) <= TALLEST and (len(lines) == 1 or "" not in lines) for row in rows for lines, _ in row):
                captions = [c for c in item.children if isinstance(c, Node) and c.tag == "caption"]
                text = "\n".join([render(c, depth + 1) for c in captions if not c.hidden()] + _aligned(rows))
                todo.append((text, True, indent, False))
                continue
        number = 0
        inner: list[tuple[Node | str, bool, int, bool]] = []
        for child in item.children:
            deeper = indent + (item.tag in ("ul", "ol", "menu"))
            if isinstance(child, Node) and child.tag == "li" and not child.hidden():
                number += 1
                mark = f"{number}. " if item.tag == "ol" else "- "
                child.children.insert(0, Mark("  " * max(deeper - 1, 0) + mark))
            inner.append((child, kept or item.tag in ("pre", "textarea"), deeper, False))
        todo += reversed(inner)
    return page.done()


class Mark(str):
    """A list item's indent and bullet, which keeps its spaces."""


def page_text(html: str | None) -> str:
    """The page's visible text; empty for null or empty pages."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return render(builder.open[0])


def _render_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch[["page_id"]].assign(text=[page_text(html) for html in batch["html"]])


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id and ``text`` of every page.

    A null or empty page gives an empty text. Repeated rows are each rendered;
    columns other than page_id and html play no part.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "html")
    return rows.mapInPandas(_render_batches, "page_id long, text string")


def page_texts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The visible text of every page."""
    return page_texts(read_table(spark, sf_dir, "pages"))
