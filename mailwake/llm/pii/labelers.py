"""Noisy labeling functions that vote on whether a candidate span is PII, based on format, gazetteers and context."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from mailwake.llm.pii.spans import (
    KINDS,
    NAME_CUES,
    Span,
    is_card_number,
    is_ip_address,
    is_phone_number,
)

YES, ABSTAIN, NO = 1, 0, -1
_CONTEXT_CHARS = 40
_LETTERS_RE = re.compile(r"[^\W\d_]+")

# Common given names and surnames in English, French, German and Spanish.
_FIRST_NAMES = frozenset(
    """alice andreas andrew anna antonio barbara carlos carmen catherine charles daniel david elizabeth emily emma
    francisco hans isabel isabelle james jane javier jean jennifer jessica john josé joseph juan julia jürgen klaus
    laura linda lucía manuel maria maría marie mary michael michel monika nathalie nicolas olivia patricia paul peter
    philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
    anderson becker bernard brown davis dubois durand fernández fischer garcía garcia gonzález johnson jones lópez
    martin martínez meyer miller moreau müller pérez rodríguez sánchez schmidt schneider smith taylor wagner weber
    williams wilson""".split()
)
# Street types, and other words that mark a capitalised phrase as a place, organisation, product or generic addressee.
_STREET_WORDS = frozenset(
    "avenue ave boulevard blvd calle court drive lane place rd road rue square street straße way".split()
)
_NON_PERSON_WORDS = _STREET_WORDS | frozenset(
    """airport bank church city college company corporation county foundation hospital inc institute island lake
    licence license ltd museum park press public river saint san school states university
    all customer everyone friend friends madam number service services sir support team us world""".split()
)
# Cue words that precede each kind of PII, and negative cues that precede non-personal numbers.
_CUES_BY_KIND = {
    "email": frozenset("contact courriel correo email mail reach write".split()),
    "ip": frozenset("address client host ip login".split()),
    "card": frozenset(
        "amex card carte credit debit kreditkarte mastercard tarjeta visa".split()
    ),
    "phone": frozenset(
        "call cell fax mobile phone tel telefon teléfono telephone téléphone".split()
    ),
    "iban": frozenset("account compte cuenta iban konto transfer".split()),
    "national_id": frozenset("passport security ssn taxpayer".split()),
    "birth_date": frozenset(
        "birth birthday born dob geboren nacida nacido né née".split()
    ),
    "address": frozenset(
        "address adresse deliver dirección live lives resides ship wohnt".split()
    ),
    "person": NAME_CUES,
}
_NEGATIVE_CUES = frozenset(
    "build invoice isbn order part published release released serial sku tracking updated version".split()
)

# High-precision patterns.
_STRICT_PATTERNS = {
    "email": re.compile(r".*[A-Za-z]{2}"),
    "card": re.compile(r"(?:4|5[1-5]|2[2-7]|3[47]|6011|65).*"),
    "phone": re.compile(r"\+.*|\([0-9]{2,4}\).*|[2-9][0-9]{2}-[0-9]{3}-[0-9]{4}"),
    "national_id": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    "person": re.compile(r"(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Madame|Monsieur|Señora?)\b.*"),
}


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


_VALIDATORS = {
    "ip": is_ip_address,
    "card": is_card_number,
    "phone": is_phone_number,
    "iban": _is_iban,
}


@dataclass(frozen=True)
class Gazetteers:
    """Lowercase word lists for person names, streets and non-person names. They are serialised to every task."""

    names: frozenset[str] = _FIRST_NAMES
    streets: frozenset[str] = _STREET_WORDS
    impersonal: frozenset[str] = _NON_PERSON_WORDS


@dataclass
class Document:
    text: str
    gazetteers: Gazetteers

    @cached_property
    def words(self) -> frozenset[str]:
        return frozenset(self.text.split())


class Candidate:
    """A candidate span with the text and preceding context that the labelers use."""

    def __init__(self, document: Document, span: Span):
        self.document, self.kind = document, span.kind
        self.value = document.text[span.start : span.end]
        self.before = document.text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
        self.words = _LETTERS_RE.findall(self.value.lower())
        self.words_before = _LETTERS_RE.findall(self.before.lower())[-4:]


def strict_form(candidate: Candidate) -> int:
    pattern = _STRICT_PATTERNS.get(candidate.kind)
    if pattern and pattern.fullmatch(candidate.value):
        return YES
    return NO if candidate.kind in ("email", "card", "phone") else ABSTAIN


def checksum(candidate: Candidate) -> int:
    if candidate.kind not in _VALIDATORS:
        return ABSTAIN
    return YES if _VALIDATORS[candidate.kind](candidate.value) else NO


def gazetteer(candidate: Candidate) -> int:
    """Vote on addresses and names by gazetteer lookup. Abstain on unlisted names, since no name list is complete."""
    gazetteers = candidate.document.gazetteers
    if candidate.kind == "address":
        return NO if gazetteers.streets.isdisjoint(candidate.words) else YES
    return (
        YES
        if candidate.kind == "person"
        and not gazetteers.names.isdisjoint(candidate.words)
        else ABSTAIN
    )


def impersonal_gazetteer(candidate: Candidate) -> int:
    is_listed = not candidate.document.gazetteers.impersonal.isdisjoint(candidate.words)
    return NO if candidate.kind == "person" and is_listed else ABSTAIN


def introduction(candidate: Candidate) -> int:
    """Vote for a name that directly follows a greeting or role, and against one with no supporting evidence."""
    if candidate.kind != "person":
        return ABSTAIN
    preceding = [word for word in candidate.words_before[-2:] if word != "is"][-1:]
    if not NAME_CUES.isdisjoint(preceding) and not candidate.before.rstrip().endswith(
        (".", "!", "?")
    ):
        return impersonal_gazetteer(candidate) or YES
    return ABSTAIN if YES in (strict_form(candidate), gazetteer(candidate)) else NO


def cue_before(candidate: Candidate) -> int:
    """Vote for a span with a cue word. Dates and bare nine-digit numbers are so common that they get NO without one."""
    if not _CUES_BY_KIND[candidate.kind].isdisjoint(
        candidate.words_before + candidate.words[:1]
    ):
        return YES
    requires_cue = candidate.kind == "birth_date" or (
        candidate.kind == "national_id" and candidate.value.isdigit()
    )
    return NO if requires_cue else ABSTAIN


def counter_cue_before(candidate: Candidate) -> int:
    return (
        NO
        if candidate.kind != "person"
        and not _NEGATIVE_CUES.isdisjoint(candidate.words_before[-2:])
        else ABSTAIN
    )


def ordinary_words(candidate: Candidate) -> int:
    """Vote against a name if it repeats a word or at least half its words also appear in lowercase in the document."""
    if candidate.kind != "person":
        return ABSTAIN
    unique_words = set(candidate.words)
    has_duplicates = len(unique_words) < len(candidate.words)
    seen_in_lowercase = unique_words & candidate.document.words
    return (
        NO
        if has_duplicates or 2 * len(seen_in_lowercase) >= len(unique_words)
        else ABSTAIN
    )


LABELERS = (
    strict_form,
    checksum,
    gazetteer,
    impersonal_gazetteer,
    introduction,
    cue_before,
    counter_cue_before,
    ordinary_words,
)

# Binary features that no labeler votes on. The classifier learns their weights from the votes on other spans.
CONTEXT_FEATURES = (
    lambda candidate: candidate.before.rstrip().endswith(":"),
    lambda candidate: candidate.before.rstrip(" ")[-1:] in ".!?\n",
    lambda candidate: " " in candidate.value,
    lambda candidate: len(candidate.value) > 16,
)


def extract_evidence(
    text: str, spans: Sequence[Span], gazetteers: Gazetteers
) -> Iterator[tuple[int, ...]]:
    """Yield one tuple per span: its kind index, each labeler's vote, and its context features."""
    document = Document(text, gazetteers)
    for span in spans:
        candidate = Candidate(document, span)
        yield KINDS.index(span.kind), *(
            int(feature_fn(candidate)) for feature_fn in (*LABELERS, *CONTEXT_FEATURES)
        )
