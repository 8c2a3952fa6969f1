"""The visible text of web pages, laid out as a reader sees it.

The markup is first made into a tree: start tags close the elements that they
imply an end to, stray end tags are ignored, and what is left open ends with its
parent. Elements that a browser doesn't show are left out, all others are
rendered: paragraphs and headings stand apart, list items carry their marks and
are indented, and table cells line up in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import zip_longest

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("audio canvas datalist head iframe noscript object script style svg template title video".split())
#: Blocks with a blank line around them, and those that only begin a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr fieldset".split())
BLOCKS = SPACED | frozenset("""html body address article aside dd details div dt figcaption footer form
header legend li main nav section summary caption option center menu dialog""".split())
#: What a start tag ends, and the elements beyond which it doesn't reach.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "caption"}, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "caption"}, {"table"})),
    "body": ({"head"}, {"html"}),
}
#: What may stand in a head. Any other start tag ends it, as text does.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements deeper than this become siblings, as in browsers.
DEEPEST = 120
#: Columns are filled up to this width at most; longer cells stick out.
WIDEST_COLUMN = 40

_SPACE = re.compile(r"[ \t\n\r\f]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Element:
    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    @property
    def visible(self) -> bool:
        return not (self.tag in UNSEEN or "hidden" in self.attributes
                    or _HIDDEN.search(self.attributes.get("style") or ""))


class TreeBuilder(HTMLParser):
    """Builds the tree under ``root``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag not in IN_HEAD:
            self._end_head()
        if tag in BLOCKS:
            self._end({"p"}, {"td", "th", "li", "table", "button"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        del self.open[DEEPEST:]
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):  # elsewhere the slash means nothing
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, {"table"} if tag != "table" else set())

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self._end_head()
        self.open[-1].children.append(data)

    def _end_head(self) -> None:
        if self.open[-1].tag == "head":
            self.open.pop()

    def _end(self, tags: set[str], barriers: set[str]) -> None:
        """Close the innermost open element of ``tags`` this side of a barrier,
        with all that is in it."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                del self.open[k:]
                return
            if self.open[k].tag in barriers:
                return


class Page:
    """Lines of text as they come, with the spacing between blocks."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.apart = False

    def text(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        if not self.line or self.line[-1].endswith(" "):
            text = text.removeprefix(" ")
        if text:
            self.line.append(text)

    def end_line(self) -> None:
        if line := "".join(self.line).strip(" "):
            self.add([line])
        self.line = []

    def add(self, lines: list[str]) -> None:
        if self.apart and self.lines and self.lines[-1]:
            self.lines.append("")
        self.apart = False
        self.lines += lines

    def block(self, lines: list[str], spaced: bool) -> None:
        self.end_line()
        if lines:
            self.apart |= spaced
            self.add(lines)
            self.apart |= spaced


def _lines(element: Element) -> list[str]:
    """The lines of all that is in an element."""
    page = Page()
    _fill(page, element)
    page.end_line()
    return page.lines


def _fill(page: Page, element: Element) -> None:
    for child in element.children:
        if isinstance(child, str):
            page.text(child)
        elif not child.visible:
            continue
        elif child.tag == "br":
            if page.line:
                page.end_line()
            elif page.lines and not page.apart:
                page.add([""])
        elif child.tag == "hr":
            page.block(["---"], True)
        elif child.tag == "pre":
            page.block("".join(_strings(child)).expandtabs().strip("\n").split("\n"), True)
        elif child.tag in ("ul", "ol", "menu"):
            page.block(_list(child), element.tag != "li")
        elif child.tag == "table":
            page.block(_table(child), True)
        elif child.tag == "blockquote":
            page.block(["  " + line if line else "" for line in _lines(child)], True)
        elif child.tag in BLOCKS:
            page.block(_lines(child), child.tag in SPACED)
        else:
            _fill(page, child)


def _strings(element: Element):
    for child in element.children:
        if isinstance(child, str):
            yield child
        elif child.visible:
            yield "\n" if child.tag == "br" else "".join(_strings(child))


def _list(element: Element) -> list[str]:
    out, number = [], 1
    start = element.attributes.get("start") or ""
    if start.isascii() and start.isdigit():
        number = int(start[:9])
    loose = Element("li", children=[x for x in element.children if isinstance(x, str) or x.tag != "li"])
    out += _lines(loose)
    for item in element.children:
        if isinstance(item, Element) and item.tag == "li" and item.visible:
            mark = f"{number}. " if element.tag == "ol" else "- "
            number += 1
            first, *rest = _lines(item) or [""]
            out += [(mark + first).rstrip(), *(" " * len(mark) + line if line else "" for line in rest)]
    return out


def _rows(element: Element, out: list[tuple[Element, list[Element]]], above: list[str]) -> None:
    """Rows of a table, each with the section it is in; what else stands in it comes
    before them, as in browsers."""
    loose = Element("div")
    for child in element.children:
        if isinstance(child, str) or child.tag not in ("tr", "td", "th", "thead", "tbody", "tfoot"):
            loose.children.append(child)
        elif not child.visible:
            continue
        elif child.tag == "tr":
            out.append((element, [cell for cell in child.children if isinstance(cell, Element) and cell.visible]))
            loose.children += [cell for cell in child.children if isinstance(cell, str)]
        elif child.tag in ("td", "th"):
            out.append((element, [child]))
        else:
            _rows(child, out, above)
    above += _lines(loose)


def _span(cell: Element, name: str, most: int) -> int:
    """How many columns or rows a cell takes; a row span of 0 goes on to the end."""
    value = (cell.attributes.get(name) or "").strip()
    if not (value.isascii() and value.isdigit()):
        return 1
    return min(int(value[:9]) or (most if name == "rowspan" else 1), most)


def _placed(rows: list[tuple[Element, list[Element]]]) -> list[list[tuple[int, int, list[str]]]]:
    """``(column, columns taken, lines)`` of the cells in each row. Columns that a
    cell further up reaches down into are left free, within its section."""
    placed, section, taken = [], None, {}
    for k, (own, cells) in enumerate(rows):
        if own is not section:
            section, taken = own, {}
        column, row = 0, []
        for cell in cells:
            while taken.get(column, 0) > k:
                column += 1
            wide, high = _span(cell, "colspan", 1_000), _span(cell, "rowspan", 65_534)
            row.append((column, wide, _lines(cell)))
            if high > 1:
                taken |= dict.fromkeys(range(column, column + wide), k + high)
            column += wide
        placed.append(row)
    return placed


def _table(element: Element) -> list[str]:
    rows: list[tuple[Element, list[Element]]] = []
    out: list[str] = []
    _rows(element, rows, out)
    placed = _placed(rows)
    # Columns in which no cell begins take no room.
    widths = dict.fromkeys(sorted({column for row in placed for column, _, _ in row}), 0)
    for column, wide, lines in (cell for row in placed for cell in row):
        if wide == 1:
            widths[column] = max(widths[column], min(WIDEST_COLUMN, max(map(len, lines), default=0)))
    columns = list(widths)
    for column, wide, lines in (cell for row in placed for cell in row):
        if wide > 1:  # the last column it spans makes up for what the others lack
            *others, last = columns[bisect_left(columns, column):bisect_left(columns, column + wide)]
            room = sum(widths[other] + 2 for other in others)
            widths[last] = max(widths[last], min(WIDEST_COLUMN, max(map(len, lines), default=0)) - room)
    begins, at = {}, 0
    for column, width in widths.items():
        begins[column] = at
        at += width + 2
    for row in placed:
        for parts in zip_longest(*(lines for _, _, lines in row), fillvalue=""):
            line = ""
            for (column, _, _), part in zip(row, parts):
                if part:
                    line = (line + "  " if line else "").ljust(begins[column]) + part
            out.append(line.rstrip())
    return out


def visible_text(html: str | None) -> str:
    """The text of a page; empty for null and for pages that show none."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return "\n".join(_lines(builder.root)).replace("\xa0", " ").strip("\n")


def _visible_texts(pages: pd.Series) -> pd.Series:
    return pages.map(visible_text)


def page_text(html: Column | str) -> Column:
    return pandas_udf(_visible_texts, "string")(html)


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``html_col`` replaced by the visible text in ``text_col``
    (which also replaces a column of that name). Every row stays, repeated ones
    too; null and empty pages have an empty text."""
    rows = pages.withColumn(text_col, page_text(html_col))
    return rows.drop(html_col) if html_col != text_col else rows
