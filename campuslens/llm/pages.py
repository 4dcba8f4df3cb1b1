"""Render the visible text of web pages, laid out as a text browser would.

A page's elements are opened and closed as browsers do, with the end tags that
authors leave out implied by what follows.  Text is kept wherever it is visible;
blocks stand on their own lines, paragraphs and headings have a blank line
around them, list items get their mark, and table cells line up in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("head script style template noscript title datalist object iframe svg".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = SPACED | set(
    "html body div section article header footer nav main aside address form fieldset "
    "li dt dd tr td th thead tbody tfoot caption figcaption details summary option".split())
# What may stand in a head; anything else ends it, as authors may leave out its end tag.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
# Opening the tag on the left ends the open elements on the right, up to a boundary.
ENDED_BY = {"li": "li", "dt": "dt dd", "dd": "dt dd", "option": "option", "td": "td th",
            "th": "td th", "tr": "tr td th", "thead": "tr td th", "tbody": "thead tbody tr td th",
            "tfoot": "thead tbody tr td th", "body": "head"}
BOUNDARY = {"ul", "ol", "dl", "table", "select", "html"}
HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*(hidden|collapse)")
WIDEST_COLUMN = 40
DEEPEST = 50


class Box:
    """The content of a list item, a cell, a table or the page: texts and line breaks."""

    def __init__(self, kind: str, mark: str = ""):
        self.kind, self.mark = kind, mark
        self.parts: list[str | int] = []
        self.rows: list[list[str]] = []
        self.items = 0

    def text(self) -> str:
        """Join the parts; an integer asks for at least so many line breaks."""
        out: list[str] = []
        breaks, space = 0, False
        for part in self.parts:
            if isinstance(part, int):
                breaks = max(breaks, part)
                continue
            body = part[1:] if part[0] == "\0" else re.sub(r"[ \t\n\r\f]+", " ", part)
            if part[0] != "\0" and (breaks or space or not out):
                body = body.removeprefix(" ")
            if body:
                if out and breaks:
                    out[-1] = out[-1].rstrip(" ")
                    out.append("\n" * breaks)
                breaks, space = 0, body.endswith((" ", "\n"))
                out.append(body)
        return "".join(out).rstrip()


class Renderer(HTMLParser):
    """Builds the open elements of one page and writes text into the box around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.boxes = [Box("page")]
        self.open: list[tuple[str, bool, bool]] = []  # tag, has a box, hides its content
        self.hidden = self.kept_spaces = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag == "br" and not self.hidden:
            self.boxes[-1].parts.append("\0\n")
        if tag in BLOCKS and tag not in ("html", "body"):
            self._end({"p"}, BOUNDARY | {"td", "th", "li", "div"})
        if tag in ENDED_BY:
            self._end(set(ENDED_BY[tag].split()), BOUNDARY)
        if tag in BLOCKS and not self.hidden:
            self.boxes[-1].parts.append(self._gap(tag))
        if tag in VOID:
            return
        given = dict(attrs)
        hides = tag in UNSEEN or "hidden" in given or bool(
            HIDDEN_STYLE.search(given.get("style") or ""))
        boxed = tag in ("li", "td", "th", "table") and len(self.boxes) < DEEPEST
        if boxed:
            self.boxes.append(Box(tag, self._mark() if tag == "li" else ""))
        elif tag == "tr":
            self.boxes[-1].rows.append([])
        elif tag in ("ol", "ul"):
            self.boxes[-1].items = 0
        self.hidden += hides
        self.kept_spaces += tag == "pre"
        self.open.append((tag, boxed, hides))

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, {"table"} if tag not in ("table", "body", "html") else set())

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self._end_head()
        if not self.hidden and data:
            self.boxes[-1].parts.append("\0" + data if self.kept_spaces else data)

    def _end_head(self) -> None:
        while self.open and self.open[-1][0] == "head":
            self._close(*self.open.pop())

    def _gap(self, tag: str) -> int:
        nested_list = tag in ("ol", "ul") and self.boxes[-1].kind == "li"
        return 2 if tag in SPACED and not nested_list else 1

    def _mark(self) -> str:
        lists = [tag for tag, _, _ in self.open if tag in ("ol", "ul")]
        self.boxes[-1].items += 1
        return f"{self.boxes[-1].items}. " if lists and lists[-1] == "ol" else "- "

    def _end(self, tags: set[str], boundary: set[str]) -> None:
        """Close the outermost open element of these tags within the boundary."""
        found = None
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in tags:
                found = depth
            elif self.open[depth][0] in boundary:
                break
            if found is not None and len(tags) == 1:
                break
        while found is not None and len(self.open) > found:
            self._close(*self.open.pop())

    def _close(self, tag: str, boxed: bool, hides: bool) -> None:
        if boxed:
            box = self.boxes.pop()
            text, around = box.text(), self.boxes[-1]
            if tag == "li" and text:
                around.parts.append("\0" + box.mark + re.sub(r"\n(?=[^\n])", "\n  ", text))
            elif tag == "table":
                grid = aligned(box.rows)
                around.parts += ["\0" + part for part in (text, grid) if part][:1]
                if text and grid:
                    around.parts += [1, "\0" + grid]
            elif tag in ("td", "th") and around.kind != "table":
                around.parts += ["\0" + text] if text else []
            elif tag in ("td", "th") and not self.hidden:
                if not around.rows:
                    around.rows.append([])
                around.rows[-1].append(text)
        self.hidden -= hides
        self.kept_spaces -= tag == "pre"
        if tag in BLOCKS and not self.hidden:
            self.boxes[-1].parts.append(self._gap(tag))

    def render(self, html: str) -> str:
        """The visible text of a page; elements left open end with the page."""
        self.feed(html)
        self.close()
        while self.open:
            self._close(*self.open.pop())
        return self.boxes[0].text()


def aligned(rows: list[list[str]]) -> str:
    """Table rows as lines with their cells in columns, two blanks apart.

    A cell wider than ``WIDEST_COLUMN`` is written whole but widens no other.
    """
    rows = [[cell.replace("\n", " ") for cell in row] for row in rows if any(row)]
    widths: dict[int, int] = {}
    for row in rows:
        for column, cell in enumerate(row):
            if len(cell) <= WIDEST_COLUMN:
                widths[column] = max(widths.get(column, 0), len(cell))
    return "\n".join("  ".join(cell.ljust(widths.get(column, 0))
                               for column, cell in enumerate(row)).rstrip() for row in rows)


def visible_text(html: str | None) -> str:
    """The visible text of one page; null counts as empty."""
    return Renderer().render(html or "")


def extract_text(pages: DataFrame) -> DataFrame:
    """Each page's page_id, url and visible text.

    ``pages`` has page_id, url and html.  Null and empty pages give an empty
    text; plain text without tags is kept; repeated rows are rendered alike.
    """
    def render(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"],
                                "text": [visible_text(html) for html in part["html"]]})

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(
        render, "page_id long, url string, text string")
