"""Tests comparing the trigram-indexed secret scan with a full regex scan. All credentials are fake."""

import re
from hashlib import sha256
from random import Random

import pytest

from mailwake.llm import queries, trigram_index
from mailwake.llm.secret_scan import BASE_RULES, RULES, SecretRule, find_secrets
from mailwake.llm.trigram_index import MATCH_ALL, AllOf, AnyOf, regex_to_query
from tests.builders import values
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    make_documents,
    collect_records,
    table,
    add_conflicting_columns,
)


def collect_secret_spans(df) -> list[list[tuple]]:
    return [
        [tuple(span.values()) for span in row["secrets"]]
        for row in collect_records(df.drop("text"), "doc_id")
    ]


def holds(query: trigram_index.Query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(term, text) for term in query.terms
    )


def random_pattern(rng: Random, depth: int = 0) -> str:
    def random_atom() -> str:
        if depth < 2 and rng.random() < 0.2:
            alternatives = "|".join(
                random_pattern(rng, depth + 1) for _ in range(rng.randint(1, 3))
            )
            return f"({alternatives}){rng.choice(['', '', '?', '{2}'])}"
        quantifier = rng.choice(
            ["", "", "", "", "?", "*", "+", "{2}", "{4}", "{1,2}", "{3,}", "+?"]
        )
        return (
            rng.choice(
                [
                    "a",
                    "b",
                    "c",
                    "A",
                    "ab",
                    "[ab]",
                    "[a-c]",
                    "[^a]",
                    ".",
                    "(?=a)a",
                    r"\bc",
                ]
            )
            + quantifier
        )

    return "".join(random_atom() for _ in range(rng.randint(1, 4)))


def test_trigram_query_has_no_false_negatives():
    rng, selective_count = Random(1), 0
    texts = ["".join(rng.choices("aaabbcA ", k=rng.randrange(14))) for _ in range(300)]
    for pattern in (rng.choice(["", "(?i)"]) + random_pattern(rng) for _ in range(600)):
        query = regex_to_query(pattern)
        selective_count += query != MATCH_ALL
        assert all(
            holds(query, match[0])
            for text in texts
            if (match := re.search(pattern, text))
        ), pattern
    assert selective_count > 200


def test_queries_are_as_selective_as_patterns_allow():
    assert regex_to_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    assert regex_to_query("ab[cd]x?") == AnyOf(frozenset({"abc", "abd"}))
    assert [
        rule.kind for rule in RULES if regex_to_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    ["ab", "abc|d", "(abc)*", r"abc\p{L}", "abc[a-z&&[^b]]", "äöü", r"ab\vcd"],
)
def test_falls_back_to_full_scan_without_a_required_trigram(pattern):
    assert regex_to_query(pattern) == MATCH_ALL


def test_base_spans_match_full_regex_scan(spark):
    rng = Random(2)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "İ",
        "AKIA",
        "ABCDEF",
        "0123abcd" * 2,
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)
    ] + ["token: token: abcdefghij"]
    reference_rules = [
        (BASE_RULES[0].pattern, 2, 8),
        ("AKIA[A-Z0-9]+", 0, 16),
        ("[0-9a-f]+", 0, 32),
    ]

    def reference_spans(text: str) -> list[tuple]:
        spans = [
            (rule.kind, *match.span())
            for rule, (pattern, group, min_length) in zip(BASE_RULES, reference_rules)
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        return sorted(spans, key=lambda span: span[1])

    findings_df = find_secrets(make_documents(spark, texts))
    assert collect_secret_spans(findings_df) == list(map(reference_spans, texts))
    assert {span[0] for text in texts for span in reference_spans(text)} == {
        "assign",
        "access",
        "hex",
    }
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(findings_df))


def test_each_additional_rule_detects_its_secret_format(spark):
    samples = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nxxxx\n-----END TEST PRIVATE KEY-----",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 10,
        "google_key": "AIza" + "x" * 35,
        "stripe_key": "sk_live_" + "x" * 16,
        "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "bearer": "Bearer " + "x" * 24,
        "url_password": "://nobody:xxx@",
    }
    findings_df = find_secrets(
        make_documents(spark, [f"« {sample} »" for sample in samples.values()])
    )
    assert collect_secret_spans(findings_df) == [
        [(kind, 2, 2 + len(sample))] for kind, sample in samples.items()
    ]


def test_persisted_index_supports_new_rules_and_limits_scan_to_candidates(
    spark, tmp_path
):
    texts = ["nothing here"] * 200
    texts[3], texts[63], texts[130] = "PIN-1234", "a pin and in-laws", "pin-77"
    index = trigram_index.build_index(make_documents(spark, texts), f"{tmp_path}/index")
    rule = SecretRule("pin", "(?i)pin-[0-9]+")
    blocks_df = trigram_index.search(
        index, [regex_to_query("pin-"), regex_to_query(rule.pattern)]
    )
    assert values(blocks_df) == [(0, [8 - 2**63, 8]), (2, [4, 4])]
    assert "In(trigram" in get_physical_plan(blocks_df)
    spans_per_doc = collect_secret_spans(
        find_secrets(make_documents(spark, ["pin-1"] * 200), [rule], index)
    )
    assert [doc_id for doc_id, spans in enumerate(spans_per_doc) if spans] == [3, 130]


def test_handles_edge_case_rows(spark):
    secret = "secret=xxxxxxxx "
    rows = [
        (None, secret),
        (-1, None),
        (2, ""),
        (3, secret),
        (3, secret),
        (4, "😀 " * 32_766 + secret),
        (5, secret * 50_000),
    ]
    docs_df = add_conflicting_columns(
        table(spark, "doc_id long, text string", rows),
        "secrets",
        "block",
        "candidates",
        "bit",
    )
    *other_doc_spans, last_doc_spans = collect_secret_spans(
        findings_df := find_secrets(docs_df)
    )
    single_span = [("assign", 0, 15)]
    assert other_doc_spans == [
        single_span,
        [],
        [],
        single_span,
        single_span,
        [("assign", 65_532, 65_547)],
    ]
    assert last_doc_spans == [
        ("assign", start, start + 15) for start in range(0, 800_000, 16)
    ]
    assert findings_df.columns == docs_df.columns
    assert collect_secret_spans(
        find_secrets(make_documents(spark, ["0" * 32]), BASE_RULES[2:])
    ) == [[("hex", 0, 32)]]
    assert find_secrets(make_documents(spark, [])).isEmpty()


def test_sample_report_digests_match_base_spans(spark, sample_folder):
    texts = dict(
        values(queries.read_table(spark, sample_folder, "documents"), "doc_id", "text")
    )
    rows = collect_records(queries.secret_findings(spark, sample_folder), "doc_id")
    assert [row["doc_id"] for row in rows] == list(texts)
    for row in rows:
        matches = (
            (rule, match)
            for rule in BASE_RULES
            for match in re.finditer(rule.pattern, texts[row["doc_id"]])
        )
        spans = [
            (rule.kind, *match.span())
            for rule, match in matches
            if len(match[rule.group]) >= rule.min_chars
        ]
        serialized_spans = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
