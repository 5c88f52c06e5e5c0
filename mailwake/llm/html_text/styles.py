"""Resolve each element's style from tag defaults, the page's CSS rules and its own attributes."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import attrgetter

from mailwake.llm.html_text.tree import BLOCK_TAGS, Element

# Elements that browsers never render as text, and elements that preserve whitespace.
_HIDDEN_TAGS = "audio canvas datalist desc metadata object rp template video".split()
_PREFORMATTED_TAGS = "pre textarea xmp".split()

_DEFAULT_STYLES = {
    **{tag: {"display": "block"} for tag in (*BLOCK_TAGS, "caption", "option")},
    **{tag: {"display": "block", "white-space": "pre"} for tag in _PREFORMATTED_TAGS},
    **{tag: {"display": "none"} for tag in _HIDDEN_TAGS},
}
_COMMENT_RE = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION_RE = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align)\s*+:\s*+([a-z-]+)"
)
_COMPOUND_SELECTOR_RE = re.compile(r"(\*|[A-Za-z][\w-]*+)?((?:[.#][\w-]++)*+)")
_CLASS_OR_ID_RE = re.compile(r"[.#][\w-]+")
# <html> and <body> are ancestors of every element, but are omitted from the parsed tree.
_ROOT_SELECTOR_PREFIX_RE = re.compile(r"\A(?:(?:html|body)\s++(?!>))++")


@dataclass(frozen=True, slots=True, eq=False)
class _Step:
    """A compound selector: the ``names`` an element must have, and the step its parent or an ancestor must match.

    Only a selector's last step has ``declarations``. Higher ``rank`` (specificity, then source order) takes precedence.
    """

    names: frozenset[str]
    previous: "_Step | None"
    of_parent: bool
    declarations: dict[str, str]
    rank: tuple[int, ...]


@dataclass(frozen=True, slots=True)
class SelectorMatchState:
    """The selector steps matched by an element's parent, and those matched by any of its ancestors."""

    by_parent: frozenset[_Step] = frozenset()
    by_ancestors: frozenset[_Step] = frozenset()


class StyleResolver:
    """Resolves styles using tag, class and id selectors, with descendant and child combinators.

    Unsupported selectors are ignored, so they never hide content. Match state is propagated down the tree, so the cost
    per element is independent of its depth.
    """

    def __init__(self, style_sheets: Iterable[str]):
        self.steps: dict[str, list[_Step]] = defaultdict(list)
        for rule_index, (selectors, body) in enumerate(
            rule for sheet in style_sheets for rule in _iter_top_level_rules(sheet)
        ):
            if declarations := _parse_declarations(body):
                for step in (
                    step
                    for selector in selectors.split(",")
                    for step in _parse_selector(selector, declarations, rule_index)
                ):
                    self.steps[min(step.names, default="*")].append(step)

    def of(
        self, element: Element, match_state: SelectorMatchState
    ) -> tuple[dict[str, str], SelectorMatchState]:
        """Return an element's computed style and the selector match state for its children."""
        tag, attributes = element.tag, element.attributes
        style = dict(_DEFAULT_STYLES.get(tag, ()))
        if "hidden" in attributes or tag == "dialog" and "open" not in attributes:
            style["display"] = "none"
        if "align" in attributes:
            style["text-align"] = attributes["align"].lower()
        if self.steps and (
            (matched_steps := self._matching(element, match_state))
            or match_state.by_parent
        ):
            for step in sorted(matched_steps, key=attrgetter("rank")):
                style |= step.declarations
            match_state = SelectorMatchState(
                matched_steps, match_state.by_ancestors | matched_steps
            )
        return (
            style | _parse_declarations(attributes["style"])
            if "style" in attributes
            else style
        ), match_state

    def _matching(
        self, element: Element, match_state: SelectorMatchState
    ) -> frozenset[_Step]:
        classes = (f".{name}" for name in element.attributes.get("class", "").split())
        names = {"*", element.tag, f"#{element.attributes.get('id', '')}", *classes}
        return frozenset(
            step
            for name in names & self.steps.keys()
            for step in self.steps[name]
            if step.names <= names
            and (
                step.previous is None
                or step.previous
                in (
                    match_state.by_parent
                    if step.of_parent
                    else match_state.by_ancestors
                )
            )
        )


def _parse_selector(
    selector: str, declarations: dict[str, str], rule_index: int
) -> list[_Step]:
    """Parse a selector into steps from left to right. Return an empty list if any part is unsupported."""
    parts = re.findall(
        r"(>?)\s*+([^\s>]++)", _ROOT_SELECTOR_PREFIX_RE.sub("", selector.strip())
    )
    steps, rank = [], (0, 0, 0, rule_index)
    for combinator, text in parts:
        if not (compound := _COMPOUND_SELECTOR_RE.fullmatch(text)):
            return []
        tags = {(compound[1] or "*").lower()} - {"*"}
        rank = (
            rank[0] + text.count("#"),
            rank[1] + text.count("."),
            rank[2] + len(tags),
            rule_index,
        )
        names = frozenset((*tags, *_CLASS_OR_ID_RE.findall(compound[2])))
        is_last = len(steps) == len(parts) - 1
        previous = steps[-1] if steps else None
        steps.append(
            _Step(
                names, previous, bool(combinator), declarations if is_last else {}, rank
            )
        )
    return steps


def _iter_top_level_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and body of each top-level rule. Nested rules, such as those in media queries, are skipped."""
    tokens = re.split(r"([{}])", _COMMENT_RE.sub("", sheet))
    depth, selectors = 0, ""
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{" and depth == 0:
            selectors = text.rpartition(";")[2]
        elif brace == "}" and depth == 1:
            yield selectors, text
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)


def _parse_declarations(body: str) -> dict[str, str]:
    return dict(_DECLARATION_RE.findall(body.lower()))
