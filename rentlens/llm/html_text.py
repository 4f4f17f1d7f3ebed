"""The visible text of HTML pages, laid out like the page.

Tags are read one by one onto a stack of open elements. Tags that HTML lets authors leave out are
implied. Text of elements that a browser does not show is left out; all other text stays, with
blocks on lines of their own, list items marked and indented, and table cells aligned in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import zip_longest

from pyspark.sql import DataFrame

from rentlens.llm.rows import map_texts

#: A quote opens a value only after an equals sign; elsewhere it is a character like any other.
TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
                 re.DOTALL)
#: Elements without content, elements whose content is no markup, and elements that are not shown.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = set("head script style title template noscript iframe noembed noframes datalist object audio video "
             "canvas".split())
IN_HEAD = set("base link meta noscript script style template title".split())
#: Elements on lines of their own; those in SPACED have a blank line around them.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = SPACED | set("address article aside body caption center dd details dialog div dt fieldset figcaption footer "
                      "form header hgroup hr html legend li main nav section summary tr".split())
#: Elements on lines of their own that may stand in a paragraph.
LINES = BLOCKS | {"option", "optgroup"}
#: For a start tag, the open elements that it ends, looked for up to the nearest of the limits.
CELLS, ROW_GROUPS = {"td", "th"}, {"thead", "tbody", "tfoot"}
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "option": ({"option"}, {"select"}), "tr": (CELLS | {"tr", "caption"}, {"table"})}
ENDS |= {tag: (CELLS | {"caption"}, {"table"}) for tag in CELLS}
ENDS |= {tag: (CELLS | ROW_GROUPS | {"tr", "caption"}, {"table"}) for tag in ROW_GROUPS}
P_LIMITS = {"table", "td", "th", "caption", "button"}
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
VISIBILITY = re.compile(r"visibility\s*:\s*(?:(hidden|collapse)|visible|initial)", re.IGNORECASE)
STYLE = re.compile(r"""(?:^|\s)style\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE)
QUOTED = re.compile(r"""=\s*(?:"[^"]*"|'[^']*')""")
HIDDEN_ATTRIBUTE = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.IGNORECASE)
SPANS = [re.compile(rf"{kind}span\s*=\s*[\"']?(\d{{1,4}})", re.IGNORECASE) for kind in ("col", "row")]
SPACES = re.compile(r"[ \t\n\f\r]+")


class _Flow:
    """Lines of text under construction: those of the page, or of one table cell."""

    def __init__(self):
        self.lines, self.line, self.gap, self.indent, self.marker = [], [], 0, "", ""

    def end_line(self, gap: int = 0, keep_empty: bool = False) -> None:
        text = "".join(self.line)
        if not keep_empty:
            text = SPACES.sub(" ", text).strip(" ")
        self.line = []
        if text or keep_empty:
            self.put([text])
        self.gap = max(self.gap, gap)

    def put(self, lines: list[str]) -> None:
        """Add finished lines after the blank line that is due, the first with the list marker that is due."""
        if self.lines and self.gap:
            self.lines.append("")
        self.gap = 0
        for line in lines:
            start = self.indent[:len(self.indent) - len(self.marker)] + self.marker
            self.lines.append((start + line).rstrip(" "))
            self.marker = ""


def _is_hidden(tag: str, attributes: str) -> bool:
    if tag in HIDDEN:
        return True
    style = STYLE.search(attributes)
    return bool(style and NOT_SHOWN.search(style[1]) or HIDDEN_ATTRIBUTE.search(QUOTED.sub("= ", attributes)))


class _Page:
    """The open elements, and the text so far."""

    def __init__(self):
        #: Each with whether it hides all it holds, and whether its own text is visible.
        self.open: list[tuple[str, bool, bool]] = []
        self.count, self.hidden = Counter(), 0
        self.flows, self.tables, self.lists = [_Flow()], [], []
        self.new_pre = False

    def text(self, text: str) -> None:
        if self.open and self.open[-1][0] == "head" and text.strip():
            self.end("head")
        if self.hidden or self.open and not self.open[-1][2]:
            return
        flow = self.flows[-1]
        if not self.count["pre"]:
            flow.line.append(unescape(text))
            return
        text = unescape(text)
        if self.new_pre:
            text = text.removeprefix("\n")
            self.new_pre = False
        first, *later = text.split("\n")
        flow.line.append(first)
        for line in later:
            flow.end_line(keep_empty=True)
            flow.line.append(line)

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS and self.count["p"]:
            self._end_open({"p"}, P_LIMITS)
        if tag in ENDS:
            self._end_open(*ENDS[tag])
        if self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.end("head")
        flow = self.flows[-1]
        if tag == "br" and not self.hidden:
            flow.end_line(keep_empty=bool(self.count["pre"]))
        if tag in LINES and not self.hidden:
            flow.end_line(tag in SPACED and not (tag in ("ul", "ol") and self.lists))
        if tag in VOID:
            return
        hidden, visible = _is_hidden(tag, attributes), not self.open or self.open[-1][2]
        style = STYLE.search(attributes)
        if style and (own := VISIBILITY.search(style[1])):
            visible = not own[1]
        self.open.append((tag, hidden, visible))
        self.count[tag] += 1
        self.hidden += hidden
        if tag == "pre":
            self.new_pre = True
        elif tag in ("ul", "ol"):
            self.lists.append([tag, 0])
        elif tag == "li":
            place = self.lists[-1] if self.lists else ["ul", 0]
            place[1] += 1
            flow.marker = f"{place[1]}. " if place[0] == "ol" else "- "
            flow.indent += " " * len(flow.marker)
        elif tag == "table":
            self.tables.append([])
        elif self.tables and tag == "tr":
            self.tables[-1].append([])
        elif self.tables and tag in CELLS:
            self.tables[-1] = self.tables[-1] or [[]]
            spans = [min(int(found[1]), 1000) if (found := span.search(attributes)) else 1 for span in SPANS]
            self.tables[-1][-1].append(spans)
            self.flows.append(_Flow())

    def end(self, tag: str) -> None:
        """End the innermost open element of this name; without one, the tag is ignored."""
        if not self.count[tag]:
            return
        place, above = len(self.open) - 1, set()
        while self.open[place][0] != tag:
            above.add(self.open[place][0])
            place -= 1
        if tag not in BLOCKS | CELLS and above & (BLOCKS | CELLS) and tag != "head":
            # An inline element that ends inside a later block leaves the block open.
            self.hidden -= self.open.pop(place)[1]
            self.count[tag] -= 1
            return
        if "table" in above and tag not in ("body", "html", "div") and tag not in BLOCKS:
            return
        while len(self.open) > place:
            self._close()

    def _end_open(self, names: set[str], limits: set[str]) -> None:
        """End the open elements of these names, and what they hold, up to the nearest limit."""
        found = None
        for place in range(len(self.open) - 1, -1, -1):
            name = self.open[place][0]
            if name in names:
                found = place
            elif name in limits:
                break
        while found is not None and len(self.open) > found:
            self._close()

    def _close(self) -> None:
        tag, hidden, _ = self.open.pop()
        self.count[tag] -= 1
        flow = self.flows[-1]
        if tag == "pre" and flow.line:
            flow.end_line(keep_empty=flow.line != [""])
        if tag in LINES or tag in CELLS:
            flow.end_line(tag in SPACED and not (tag in ("ul", "ol") and len(self.lists) > 1))
        if tag in ("ul", "ol"):
            self.lists.pop()
        elif tag == "li":
            numbered = self.lists and self.lists[-1][0] == "ol"
            width = len(f"{self.lists[-1][1]}. ") if numbered else 2
            flow.indent, flow.marker = flow.indent[:-width], ""
        elif tag in CELLS and len(self.flows) > 1:
            self.tables[-1][-1][-1].append(self.flows.pop().lines)
        elif tag == "table":
            lines = _aligned(self.tables.pop())
            if lines:
                self.flows[-1].put(lines)
            self.flows[-1].gap = 1
        self.hidden -= hidden

    def finish(self) -> str:
        while self.open:
            self._close()
        self.flows[0].end_line()
        return "\n".join(self.flows[0].lines)


def _aligned(rows: list[list[list]]) -> list[str]:
    """A table's lines: each column as wide as its widest cell, with two spaces between columns."""
    grid, taken = [], [set() for _ in rows]
    for place, row in enumerate(rows):
        cells, column = {}, 0
        for wide, high, lines in row:
            while column in taken[place]:
                column += 1
            cells[column] = lines
            # A cell that spans no rows spans all that are left.
            for below in taken[place + 1:place + high] if high else taken[place + 1:]:
                below.update(range(column, column + max(wide, 1)))
            column += max(wide, 1)
        grid.append([cells.get(i, []) for i in range(column)])
    widths = [max((len(line) for cell in column for line in cell or ()), default=0) for column in zip_longest(*grid)]
    lines = []
    for row in grid:
        for parts in zip_longest(*row, fillvalue=""):
            lines.append("  ".join(part.ljust(width) for part, width in zip(parts, widths)).rstrip())
    return lines


def visible_text(html: str) -> str:
    """The text that a page shows."""
    page, at = _Page(), 0
    while found := TAG.search(html, at):
        if found.start() > at:
            page.text(html[at:found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if tag and found[1]:
            page.end(tag)
        elif tag:
            page.start(tag, found[3])
            if tag in RAW:
                closing = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
                end = closing.start() if closing else len(html)
                page.text(html[at:end])
                at = end
    if at < len(html):
        page.text(html[at:])
    return page.finish()


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """The visible text of every page: its id, the columns in keep, and text.

    Pages without visible text, NULL ones included, give an empty text. Of broken markup, all text
    outside of tags and hidden elements is shown. Row by row, without a shuffle.
    """
    def run(batch: Iterable[str]) -> Iterator[tuple]:
        for html in batch:
            yield (visible_text(html),)

    return map_texts(pages, run, "text string", id_col, html_col, keep)
