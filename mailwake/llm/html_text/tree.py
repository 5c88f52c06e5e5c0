"""Parse real-world HTML into an element tree, inferring optional tags that were omitted."""

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

# Void elements have no content, raw text elements are not parsed as markup, and block elements start a new line.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li main menu nav ol p pre section summary table ul xmp""".split()
)
CELL_TAGS = frozenset(("td", "th"))
ROW_GROUP_TAGS = frozenset(("tbody", "tfoot", "thead"))

_TABLE_CONTAINER_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | {"caption", "tr"}
_STRUCTURAL_TAGS = BLOCK_TAGS | _TABLE_PART_TAGS
# Scope boundaries: a tag inside one of these elements cannot close an element outside it.
_SCOPE_TAGS = CELL_TAGS | {"caption", "object", "table", "template"}
_LIST_ITEM_SCOPE_TAGS = _SCOPE_TAGS | BLOCK_TAGS - {"address", "div", "p"}
# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LIST_ITEM_SCOPE_TAGS),
    "a": ({"a"}, _STRUCTURAL_TAGS),
    "option": ({"option"}, {"select", "datalist"}),
    "table": ({"table"}, _SCOPE_TAGS),
    "tr": ({"tr", "caption"}, {"table", "template"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, {"table", "template"})),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption"},
        (ROW_GROUP_TAGS | {"caption"}, {"table", "template"}),
    ),
}

_MARKUP_RE = re.compile(
    r"""<(?: (?P<slash>/?) (?P<tag>[A-Za-z][^\s/>]*+) (?P<attributes>(?:=\s*+"[^"]*+" | =\s*+'[^']*+' | [^>])*+) >?
           | !--(?:-?> | .*?(?:--!?>|\Z))
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_END_RE_BY_TAG = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.ASCII | re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_OVERLONG_CHAR_REF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


@dataclass
class Page:
    root: Element
    title: str | None = None
    style_sheets: list[str] = field(default_factory=list)


def parse(source: str) -> Page:
    source = (
        source.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP_RE.search(source, pos):
        builder.add_text(source[pos : markup.start()])
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["slash"]:
            builder.end(tag)
        elif tag in RAW_TEXT_TAGS and not builder.is_self_closed(markup["attributes"]):
            end_tag = _RAW_TEXT_END_RE_BY_TAG[tag].search(source, pos)
            builder.add_raw(
                tag, markup["attributes"], source[pos : end_tag and end_tag.start()]
            )
            pos = end_tag.end() if end_tag else len(source)
        elif tag:
            builder.start(tag, markup["attributes"])
    builder.add_text(source[pos:])
    return builder.page


class _TreeBuilder:
    def __init__(self) -> None:
        self.page = Page(Element("#page"))
        # Stack of open elements. None marks an element closed before its descendants; the top is never None.
        self.open: list[Element | None] = [self.page.root]
        # Stack positions of the open elements by tag, so lookup time does not depend on nesting depth.
        self.depths: dict[str, list[int]] = defaultdict(list)

    def start(self, tag: str, attributes: str) -> None:
        # Head content is invisible wherever it appears, so these wrapper tags need no nodes in the tree.
        if tag in ("html", "head", "body", "colgroup"):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPE_TAGS)
        if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
            self._close_from(len(self.open) - 1)
        if tag in _TABLE_PART_TAGS and not self._make_place_in_table(tag):
            self.add_text(" ")
            return
        self._insert(Element(tag, _parse_attributes(attributes)))
        if tag in VOID_TAGS or self.is_self_closed(attributes):
            self._close_from(len(self.open) - 1)

    def end(self, tag: str) -> None:
        if tag == "table" or tag in _TABLE_PART_TAGS:
            self._close((tag,), ("table", "template"))
        elif tag == "template":
            self._close((tag,), ())
        elif tag in BLOCK_TAGS or tag in (
            "audio",
            "button",
            "canvas",
            "object",
            "select",
            "svg",
            "video",
        ):
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else (tag,), _SCOPE_TAGS
                )
                and tag == "p"
            ):
                self._attach(Element(tag))
        elif tag == "br":
            self._attach(Element(tag))
        elif not self._close((tag,), _STRUCTURAL_TAGS) and self._find(
            (tag,), _SCOPE_TAGS
        ):
            # Misnested tags, e.g. <b><p></b>: close the inline element but keep the inner block open.
            self.open[self.depths[tag].pop()] = None

    def add_text(self, text: str) -> None:
        if text and not (self.open[-1].tag in _TABLE_CONTAINER_TAGS and text.isspace()):
            self._attach(_decode_char_refs(text))

    def add_raw(self, tag: str, attributes: str, content: str) -> None:
        if tag == "style" and _parse_attributes(attributes).get("media", "all") in (
            "all",
            "screen",
            "",
        ):
            self.page.style_sheets.append(content)
        elif (
            tag == "title" and self.page.title is None and not self._find(("svg",), ())
        ):
            self.page.title = " ".join(_decode_char_refs(content).split())
        elif tag in ("textarea", "xmp"):
            self._attach(
                Element(
                    tag,
                    _parse_attributes(attributes),
                    [content if tag == "xmp" else _decode_char_refs(content)],
                )
            )

    def is_self_closed(self, attributes: str) -> bool:
        """Return whether the tag is self-closing. A trailing slash only has this effect in SVG and MathML."""
        return attributes.endswith("/") and bool(self._find(("svg", "math"), ()))

    def _make_place_in_table(self, tag: str) -> bool:
        """Open any implied row group and row that ``tag`` requires. Return False if no table is open."""
        if not (depth := self._find(_TABLE_CONTAINER_TAGS, ("template",))):
            return False
        self._close_from(depth + 1)
        if self.open[-1].tag == "table" and (tag == "tr" or tag in CELL_TAGS):
            self._insert(Element("tbody"))
        if self.open[-1].tag in ROW_GROUP_TAGS and tag in CELL_TAGS:
            self._insert(Element("tr"))
        return True

    def _insert(self, element: Element) -> None:
        self._attach(element, in_frame=element.tag in _TABLE_PART_TAGS)
        self.depths[element.tag].append(len(self.open))
        self.open.append(element)

    def _attach(self, child: Element | str, in_frame: bool = False) -> None:
        """Append a child node. Table content outside any cell attaches to the table and renders before the rows."""
        is_misplaced = self.open[-1].tag in _TABLE_CONTAINER_TAGS and not in_frame
        self.open[self._find(("table",), ()) if is_misplaced else -1].children.append(
            child
        )

    def _find(self, tags: Collection[str], boundary_tags: Collection[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none is in scope."""
        if self.open[-1].tag in tags:
            return len(self.open) - 1
        depth = self._innermost(tags)
        return depth if depth and depth >= self._innermost(boundary_tags) else 0

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self.depths.get(tag))), default=0
        )

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> bool:
        if depth := self._find(tags, boundary_tags):
            self._close_from(depth)
        return bool(depth)

    def _close_from(self, depth: int) -> None:
        while len(self.open) > depth or self.open[-1] is None:
            if element := self.open.pop():
                self.depths[element.tag].pop()


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse attributes into a dict, keeping the first value of any duplicate attribute."""
    return (
        {
            name.lower(): "".join(values)
            for name, *values in reversed(_ATTRIBUTE_RE.findall(source))
        }
        if source
        else {}
    )


def _decode_char_refs(text: str) -> str:
    """Decode character references, first truncating long numeric ones to stay within Python's int digit limit."""
    return unescape(_OVERLONG_CHAR_REF_RE.sub(r"&#\1", text)) if "&" in text else text
