"""Render a page's element tree as lines of plain text."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count, repeat

from mailwake.llm.html_text.styles import SelectorMatchState, StyleResolver
from mailwake.llm.html_text.tree import HEADING_TAGS, ROW_GROUP_TAGS, Element, Page

_LIST_TAGS = frozenset(("menu", "ol", "ul"))
# Block tags surrounded by blank lines, and the line prefixes for indented blocks.
_MARGIN_TAGS = (
    HEADING_TAGS
    | _LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_INDENTS = {"blockquote": "  ", "dd": "  "}
_COLUMN_GAP = 2
# Longer cell lines are written in full but do not widen the column. The rest of the row wraps to the next line.
_MAX_ALIGNED_WIDTH = 80
# Maximum depth of indents or nested tables. Beyond it, indentation stops increasing and cells are stacked
# vertically. Visibility is unaffected.
_MAX_HORIZONTAL_NESTING = 40
_MAX_COLSPAN = 1000

_MULTI_SPACE_RE = re.compile("  +")
_INTEGER_RE = re.compile(r"\s*(-?[0-9]{1,9})")


def render(page: Page) -> str:
    """Render a page as plain text. Nested layout generators run on an explicit stack to avoid the recursion limit."""
    buffer = _LineBuffer()
    stack = [
        _Layout(StyleResolver(page.style_sheets)).add_content(
            page.root.children, buffer, _InheritedStyle()
        )
    ]
    while stack:
        if child_task := next(stack[-1], None):
            stack.append(child_task)
        else:
            stack.pop()
    return "\n".join(buffer.finish())


@dataclass(frozen=True, slots=True)
class _InheritedStyle:
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    tables: int = 0
    matched: SelectorMatchState = SelectorMatchState()


class _LineBuffer:
    """Accumulates output lines. Adjacent block breaks collapse; breaks and list markers are deferred until text follows."""

    def __init__(self) -> None:
        self.finished: list[str] = []
        self.line: list[str] = []
        self.blank_line_due = False
        self.margins: list[str] = []

    def add_flowing(self, text: str) -> None:
        text = _MULTI_SPACE_RE.sub(
            " ", text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
        )
        self._add(
            text if self.line and not self.line[-1].endswith(" ") else text.lstrip(" ")
        )

    def add_verbatim(self, text: str) -> None:
        *complete_lines, remainder = text.split("\n")
        for line in complete_lines:
            self._add(line)
            self.break_line()
        self._add(remainder)

    def indent(self, margin: str) -> int:
        """Add a left margin for subsequent lines and return the previous indent depth."""
        previous_depth = len(self.margins)
        if margin:
            self.margins[min(previous_depth, _MAX_HORIZONTAL_NESTING) :] = [margin]
        return previous_depth

    def break_line(self) -> None:
        self.finished.append("".join(self.line).replace("\xa0", " ").rstrip(" "))
        self.line = []

    def break_block(self, spaced: bool) -> None:
        if self.line:
            self.break_line()
        self.blank_line_due |= spaced

    def finish(self) -> list[str]:
        self.break_block(spaced=False)
        text = "\n".join(self.finished).strip("\n")
        return text.split("\n") if text else []

    def _add(self, text: str) -> None:
        if text and not self.line:
            if self.blank_line_due and self.finished and self.finished[-1]:
                self.finished.append("")
            self.blank_line_due = False
            self.line, self.margins = self.margins, [
                " " * len(margin) for margin in self.margins
            ]
        if text:
            self.line.append(text)


@dataclass(slots=True)
class _Cell:
    lines: list[str]
    column: int
    span: int
    to_the_right: bool


type _Work = Iterator[_Work]


class _Layout:
    def __init__(self, styles: StyleResolver):
        self.styles = styles

    def add_content(
        self,
        nodes: list[Element | str],
        out: _LineBuffer,
        inherited: _InheritedStyle,
        markers: Iterator[str] = repeat("* "),
    ) -> _Work:
        for node in nodes:
            if isinstance(node, Element):
                yield from self._add_element(node, out, inherited, markers)
            elif inherited.visible:
                (out.add_verbatim if inherited.preformatted else out.add_flowing)(node)

    def _add_element(
        self,
        element: Element,
        out: _LineBuffer,
        inherited: _InheritedStyle,
        markers: Iterator[str],
    ) -> _Work:
        tag, (style, inherited) = element.tag, self._styled(element, inherited)
        display = style.get("display", "inline")
        if display == "none":
            return
        if tag == "br":
            out.break_line()
            return
        if display.startswith(("inline", "contents")) and tag != "table":
            padding = "" if display in ("inline", "contents") and tag != "li" else " "
            yield self.add_content(
                [padding, *element.children, padding], out, inherited, markers
            )
            return
        spaced = tag in _MARGIN_TAGS and not (tag in _LIST_TAGS and inherited.in_list)
        out.break_block(spaced)
        previous_depth = out.indent(
            next(markers) if tag == "li" else _INDENTS.get(tag, "")
        )
        if tag == "table":
            yield self._add_table(
                element, out, replace(inherited, tables=inherited.tables + 1)
            )
        elif tag in _LIST_TAGS:
            yield self.add_content(
                element.children,
                out,
                replace(inherited, in_list=True),
                _list_markers(element),
            )
        else:
            yield self.add_content(_visible_children(element), out, inherited, markers)
        del out.margins[previous_depth:]
        out.break_block(spaced)

    def _add_table(
        self, table: Element, out: _LineBuffer, inherited: _InheritedStyle
    ) -> _Work:
        groups, other_nodes, rows = [], [], []
        for child in table.children:
            (
                groups
                if isinstance(child, Element) and child.tag in ROW_GROUP_TAGS
                else other_nodes
            ).append(child)
        yield self.add_content(other_nodes, out, inherited)
        out.break_block(spaced=False)
        groups.sort(key=lambda group: ("thead", "tbody", "tfoot").index(group.tag))
        for group, _, group_inherited in self._shown(groups, inherited):
            if inherited.tables > _MAX_HORIZONTAL_NESTING:
                yield self._add_cells_as_blocks(group, out, group_inherited)
            else:
                yield self._add_rows(group, rows, group_inherited)
        for line in _align_table_rows(rows):
            out.add_verbatim(line + "\n")

    def _add_rows(
        self, group: Element, rows: list[list[_Cell]], inherited: _InheritedStyle
    ) -> _Work:
        """Render each row's cells, skipping columns occupied by a rowspan from an earlier row."""
        rowspans: dict[int, tuple[int, int]] = {}
        for row_index, (row, _, row_inherited) in enumerate(
            self._shown(group.children, inherited)
        ):
            cells, column = [], 0
            for cell, style, cell_inherited in self._shown(row.children, row_inherited):
                while (spanning_cell := rowspans.get(column)) and spanning_cell[
                    0
                ] > row_index:
                    column += spanning_cell[1]
                colspan = min(
                    max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_COLSPAN
                )
                rowspans[column] = (
                    row_index
                    + (_parse_int_attribute(cell, "rowspan", 1) or len(group.children)),
                    colspan,
                )
                yield self.add_content(
                    cell.children, cell_buffer := _LineBuffer(), cell_inherited
                )
                if lines := cell_buffer.finish():
                    cells.append(
                        _Cell(
                            lines, column, colspan, style.get("text-align") == "right"
                        )
                    )
                column += colspan
            rows.append(cells)

    def _add_cells_as_blocks(
        self, group: Element, out: _LineBuffer, inherited: _InheritedStyle
    ) -> _Work:
        for row, _, row_inherited in self._shown(group.children, inherited):
            for cell, _, cell_inherited in self._shown(row.children, row_inherited):
                yield self.add_content(cell.children, out, cell_inherited)
                out.break_block(spaced=False)

    def _shown(
        self, elements: list[Element], inherited: _InheritedStyle
    ) -> Iterator[tuple[Element, dict, _InheritedStyle]]:
        for element in elements:
            style, child_inherited = self._styled(element, inherited)
            if style.get("display") != "none":
                yield element, style, child_inherited

    def _styled(
        self, element: Element, inherited: _InheritedStyle
    ) -> tuple[dict[str, str], _InheritedStyle]:
        """Return an element's computed style and the style its children inherit."""
        style, match_state = self.styles.of(element, inherited.matched)
        if match_state is not inherited.matched:
            inherited = replace(inherited, matched=match_state)
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            inherited = replace(inherited, visible=style["visibility"] == "visible")
        if "white-space" in style:
            inherited = replace(
                inherited,
                preformatted=style["white-space"].startswith(("pre", "break")),
            )
        return style, inherited


def _align_table_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield aligned table lines. Each column starts just after the widest cell that ends before it."""
    cells_by_end_column = defaultdict(list)
    for cell in (cell for row in rows for cell in row):
        cells_by_end_column[cell.column + cell.span].append(cell)
        cells_by_end_column.setdefault(cell.column, [])
    column_starts, offset = {}, 0
    for column in sorted(cells_by_end_column):
        for cell in cells_by_end_column[column]:
            offset = max(
                offset,
                column_starts[cell.column]
                + min(max(map(_display_width, cell.lines)), _MAX_ALIGNED_WIDTH)
                + _COLUMN_GAP,
            )
        column_starts[column] = offset
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        lines = [[] for _ in range(height)]
        line_widths = [0] * height
        for cell in row:
            for line_index, text in enumerate(cell.lines):
                start = column_starts[cell.column]
                width = _display_width(text)
                if cell.to_the_right:
                    start = max(
                        start,
                        column_starts[cell.column + cell.span] - _COLUMN_GAP - width,
                    )
                if lines[line_index] and start - line_widths[line_index] < _COLUMN_GAP:
                    lines[line_index].append("\n")
                    line_widths[line_index] = 0
                lines[line_index] += (" " * (start - line_widths[line_index]), text)
                line_widths[line_index] = start + width
        yield from map("".join, lines)


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _visible_children(element: Element) -> list[Element | str]:
    """Return the children to render. A closed <details> shows only its summary, and <pre> drops a leading newline."""
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        return [
            child
            for child in children
            if isinstance(child, Element) and child.tag == "summary"
        ][:1]
    if element.tag in ("pre", "textarea") and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _list_markers(element: Element) -> Iterator[str]:
    return (
        (f"{number}. " for number in count(_parse_int_attribute(element, "start", 1)))
        if element.tag == "ol"
        else repeat("* ")
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_RE.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
