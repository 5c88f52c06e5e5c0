"""Tests for PII span detection, weak supervision and redaction. All names and numbers are synthetic."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from mailwake.llm import pii
from mailwake.llm.pii.spans import find_spans
from mailwake.llm.pii.weak_supervision import estimate_reliabilities
from mailwake.llm.queries import personal_data_findings, read_table
from tests.builders import values
from tests.llm.corpus import (
    make_documents,
    random_text,
    collect_records,
    table,
    add_conflicting_columns,
)


def reference_spans(text: str) -> list[tuple]:
    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda _, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda _, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], [int(digit) for digit in re.findall("[0-9]", match[0])])
    ]


def test_base_spans_match_reference_regexes():
    rng, seen_kinds = Random(1), set()
    fragments = [
        "1",
        "25",
        "0",
        "4111",
        "300",
        ".",
        ".",
        "7.",
        "-",
        " ",
        "+",
        "(",
        "@",
        "a",
        "x.y",
        "_",
        "é",
        "٣",
    ]
    for text in (
        "".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(20_000)
    ):
        assert find_spans(text)[0] == reference_spans(text), text
        seen_kinds |= {span[0] for span in reference_spans(text)}
    assert seen_kinds == set(pii.BASE_KINDS)


def test_expectation_maximisation_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(2)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    classes = rng.choice([-1, 1], (40_000, 1))
    votes = (
        classes
        * np.where(rng.random((40_000, 4)) < true_reliabilities, 1, -1)
        * (rng.random((40_000, 4)) < 0.6)
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(true_reliabilities, abs=0.02)


def make_labelled_sentences(seed: int, count: int) -> list[tuple[str, str | None]]:
    """Generate (sentence, PII value or None) pairs. None of the sentences matches a base pattern."""
    rng, sentences = Random(seed), []
    for _ in range(count):
        known_name = (
            f"{rng.choice(['Maria', 'John', 'Pierre'])} {random_text(rng, 1).title()}"
        )
        date = f"{rng.randint(1, 28)}.03.19{rng.randint(50, 99)}"
        number = str(rng.randrange(10**8, 10**9))
        template, value, is_pii = rng.choice(
            [
                ("dear {}, thank you", known_name, True),
                ("we met {} there", known_name, True),
                ("we asked {} about it", f"Dr. {random_text(rng, 1).title()}", True),
                ("she was born on {} at home", date, True),
                ("call {} today", f"(555) 555-{number[:4]}", True),
                ("his SSN is {} now", f"123-45-{number[:4]}", True),
                (
                    "she lives at {} now",
                    f"{number[:2]} {random_text(rng, 1).title()} Street",
                    True,
                ),
                (
                    "write to {} soon",
                    f"{random_text(rng, 1)} [at] shop [dot] example",
                    True,
                ),
                ("it was released {} at last", date, False),
                ("your order {} is late", number, False),
                ("we saw the {} today", f"{random_text(rng, 1).title()} Museum", False),
                ("a film called {} is on", random_text(rng, 2).title(), False),
            ]
        )
        sentences.append(
            (
                f"{random_text(rng, 8)} {template.format(value)}.",
                value if is_pii else None,
            )
        )
    return sentences


def test_classifier_is_accurate_on_held_out_sentences(spark):
    classifier = pii.train_classifier(
        make_documents(spark, [text for text, _ in make_labelled_sentences(3, 2000)])
    )
    held_out = make_labelled_sentences(4, 500)
    rows = collect_records(
        pii.find_personal_data(
            make_documents(spark, [text for text, _ in held_out]), classifier
        ),
        "doc_id",
    )
    detected = [
        [row["text"][span["start"] : span["end"]] for span in row["personal_data"]]
        for row in rows
    ]
    assert (
        np.mean(
            [
                spans == ([value] if value else [])
                for spans, (_, value) in zip(detected, held_out)
            ]
        )
        >= 0.97
    )
    assert len(set(classifier.reliabilities.values())) > 3


def test_classifier_generalises_to_unseen_names_and_textual_dates(
    spark, large_sample_folder
):
    rng, cases = Random(5), []
    name_templates = (
        "Dear {}, thank you",
        "the patient {} was seen",
        "my name is {}",
        "Kind regards,\n{}",
        "Customer {} rang",
    )
    for _ in range(30):
        name, day, year = (
            random_text(rng, 2).title(),
            rng.randint(4, 20),
            rng.randint(1950, 1999),
        )
        dates = (f"{day} March {year}", f"Oct. {day}th, {year}")
        cases += [(template.format(name), [name]) for template in name_templates]
        cases += [(f"she was born on {date} at home", [date]) for date in dates]
        cases += [
            (f"the customer saw {name} twice", []),
            (f"it rained on {dates[0]}", []),
            ("Dear Support Team", []),
        ]
    classifier = pii.train_classifier(
        read_table(spark, large_sample_folder, "documents")
    )
    rows = collect_records(
        pii.find_personal_data(
            make_documents(spark, [text for text, _ in cases]), classifier
        ),
        "doc_id",
    )
    detected = {
        (row["doc_id"], row["text"][span["start"] : span["end"]])
        for row in rows
        for span in row["personal_data"]
    }
    expected = {
        (doc_id, value)
        for doc_id, (_, pii_values) in enumerate(cases)
        for value in pii_values
    }
    assert len(detected & expected) >= 0.95 * max(len(detected), len(expected))


def test_custom_gazetteers_detect_names_without_context_cues(spark):
    docs_df = make_documents(spark, ["we met Priya Raman there"])
    for gazetteers, expected in (
        (pii.Gazetteers(), "Priya Raman"),
        (pii.Gazetteers(frozenset(["priya"])), "<PERSON>"),
    ):
        assert values(
            pii.redact(docs_df, pii.train_classifier(docs_df, gazetteers)), "text"
        ) == [f"we met {expected} there"]


def test_sample_report_counts_and_digests_match_reference_spans(spark, sample_folder):
    texts = dict(
        values(read_table(spark, sample_folder, "documents"), "doc_id", "text")
    )
    rows = collect_records(personal_data_findings(spark, sample_folder), "doc_id")
    assert [row["doc_id"] for row in rows] == list(texts)
    for row in rows:
        spans = sorted(reference_spans(texts[row["doc_id"]]), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in pii.BASE_KINDS
        )


def test_no_false_positives_on_clean_sample_documents(spark, large_sample_folder):
    docs_df = read_table(spark, large_sample_folder, "documents")
    findings_df = pii.find_personal_data(
        docs_df.filter("text NOT RLIKE '[0-9]{3}|@|[0-9][.][0-9]+[.][0-9]'"),
        pii.train_classifier(docs_df),
    )
    assert findings_df.filter("size(personal_data) > 0").isEmpty()


def test_redacts_edge_case_rows_and_overlapping_spans(spark):
    long_text = "a" * 500_000 + " @ " + "1" * 500_000
    cases = [
        (None, "😀 x@shop.example, 192.0.2.1", "😀 <EMAIL>, <IP>"),
        (1, None, None),
        *[(2, "", "")] * 2,
        (3, "4111111111111111@shop.example!", "<EMAIL>!"),
        (4, "192.0.2.17 4111111111111111", "<IP> <CARD>"),
        (5, f"{long_text} x@shop.example", f"{long_text} <EMAIL>"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, "doc_id long, text string, wanted string", cases),
        "personal_data",
        "count",
    )
    classifier = pii.train_classifier(docs_df)
    redacted_df = pii.redact(docs_df, classifier)
    assert redacted_df.columns == docs_df.columns and values(
        redacted_df, "doc_id", "text"
    ) == values(docs_df, "doc_id", "wanted")
    findings = collect_records(pii.find_personal_data(docs_df, classifier), "doc_id")
    assert [
        (span["kind"], span["start"], span["end"])
        for span in findings[4]["personal_data"]
    ] == [
        ("email", 0, 29),
        ("card", 0, 16),
    ]


def test_classifier_trained_on_empty_input_still_redacts(spark):
    classifier = pii.train_classifier(make_documents(spark, []))
    assert pii.redact(make_documents(spark, []), classifier).isEmpty()
    assert values(
        pii.redact(make_documents(spark, ["signed John Smith"]), classifier), "text"
    ) == ["signed <PERSON>"]
