"""Regex matching of base spans, which are PII by format alone, and of looser candidates for the classifier to score."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "birth_date", "address", "person")

# Cue words that directly precede a name. They are often capitalised too, but are not part of the name.
NAME_CUES = frozenset(
    """bonjour cher chère client colleague contact customer dear employee estimada estimado hallo hello hi liebe lieber
    name named patient regards signed sincerely thanks""".split()
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]+", "", value)


def is_ip_address(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def is_card_number(value: str) -> bool:
    """Return whether the value has 12 to 19 digits and passes the Luhn check."""
    digits = extract_digits(value)
    terms = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(terms) % 10 == 0


def is_phone_number(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


class _SpanFinder(NamedTuple):
    """A span pattern that only runs on texts matching the much cheaper ``trigger`` prefilter."""

    kind: str
    trigger: re.Pattern
    pattern: re.Pattern | regex.Pattern
    accepts: Callable[[str], bool] = bool


_AT, _DIGIT, _CAPITAL, _MASKED_AT = map(
    re.compile, ("@", "[0-9]", "[A-ZÀ-Þ]", r"[\[({](?:at|AT)[\])}]")
)
_NAME_PATTERN = r"[A-ZÀ-Þ][a-zß-ÿ]{1,20}+(?:-[A-ZÀ-Þ][a-zß-ÿ]{1,20}+)?"
# English month names, in full or abbreviated to three letters, and an optional ordinal suffix for the day.
_MONTH_PATTERN = (
    r"(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?|Sep(?:tember)?|Oct(?:ober)?"
    r"|Nov(?:ember)?|Dec(?:ember)?)\.?"
)
_ORDINAL_PATTERN = r"(?:st|nd|rd|th)?"
_TITLE_SUFFIX_PATTERN = r"(?:(?<=[MD])r|(?<=M)r?s|(?<=P)rof)\."

# (*SKIP) and the lookbehind do not affect the matches. They avoid quadratic time on long runs of letters or digits.
_BASE_FINDERS = (
    _SpanFinder(
        "email",
        _AT,
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    ),
    _SpanFinder(
        "ip",
        _DIGIT,
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        is_ip_address,
    ),
    _SpanFinder(
        "card", _DIGIT, re.compile(r"[0-9](?:[\x20-]?[0-9])++"), is_card_number
    ),
    _SpanFinder(
        "phone", _DIGIT, re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), is_phone_number
    ),
)

# Each pattern matches its first character before the lookbehind, which is much faster than searching for a boundary.
_LOOSE_PATTERNS = {
    "email": r"(?i)[\w.+-](?<![\w.+-].)[\w.+-]{0,63}+ ?[\[({]at[\])}] ?[\w-]++(?:(?:\.| ?[\[({]dot[\])}] ?)[\w-]++)+",
    "ip": r"[0-9](?<![\w.].)[0-9]{0,2}(?:\.[0-9]{1,3}){3}(?!\.?\w)",
    "card": r"[0-9](?<![\w.-].)[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}(?!\w)",
    "phone": r"[+(0-9](?<![\w.-].)(?:[0-9]{1,3} \(?)?[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ .-][0-9]{3,4}(?!\w)",
    "iban": r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
    "national_id": r"[0-9](?<![\w-].)[0-9]{2}(-?)[0-9]{2}\1[0-9]{4}(?![\w-])",
    "birth_date": r"[0-9](?<![\w./-].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?([./])[0-9]{1,2}\1[0-9]{4})(?!\w)",
    "address": rf"[0-9](?<![\w.-].)[0-9]{{0,4}}(?: {_NAME_PATTERN}){{2,4}}(?!\w)",
    "person": rf"[A-ZÀ-Þ](?<![\w-].)(?:[a-zß-ÿ]{{1,20}}+|{_TITLE_SUFFIX_PATTERN})(?: (?:[A-Z]\. )?{_NAME_PATTERN}){{1,3}}(?!\w)",
}
_SPELLED_DATE_PATTERNS = (
    rf"[0-9](?<!\w.)[0-9]?{_ORDINAL_PATTERN}\.? (?:of )?{_MONTH_PATTERN},? [0-9]{{4}}(?!\w)",
    rf"{_MONTH_PATTERN} [0-9]{{1,2}}{_ORDINAL_PATTERN},? [0-9]{{4}}(?!\w)",
)
_LOOSE_FINDERS = tuple(
    _SpanFinder(
        kind,
        {"email": _MASKED_AT, "person": _CAPITAL}.get(kind, _DIGIT),
        re.compile(pattern),
    )
    for kind, pattern in (
        *_LOOSE_PATTERNS.items(),
        *(("birth_date", pattern) for pattern in _SPELLED_DATE_PATTERNS),
    )
)


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return a text's base spans and its other candidates. Each pattern's matches are leftmost and non-overlapping."""
    matched_triggers = {
        trigger
        for trigger in (_AT, _DIGIT, _CAPITAL, _MASKED_AT)
        if trigger.search(text)
    }

    def iter_spans(finders: tuple[_SpanFinder, ...]) -> Iterator[Span]:
        for kind, trigger, pattern, is_valid in finders:
            if trigger in matched_triggers:
                yield from (
                    Span(kind, *match.span())
                    for match in pattern.finditer(text)
                    if is_valid(match[0])
                )

    base_spans = list(iter_spans(_BASE_FINDERS))
    return base_spans, sorted(
        {
            _strip_name_cues(text, span) for span in iter_spans(_LOOSE_FINDERS)
        }.difference(base_spans)
    )


def _strip_name_cues(text: str, span: Span) -> Span:
    first_word, _, rest = text[span.start : span.end].partition(" ")
    if span.kind == "person" and rest and first_word.lower() in NAME_CUES:
        return _strip_name_cues(text, span._replace(start=span.end - len(rest)))
    return span
