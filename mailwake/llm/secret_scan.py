"""Detect credentials in documents using only built-in Spark expressions.

A trigram index selects the candidate documents for each rule, and the rule's regex runs only on those. A rule with
no required trigrams, such as one matching any long hexadecimal number, runs on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from mailwake.llm.support.steps import let, materialize_lookup_table, sanitize_text
from mailwake.llm.trigram_index import (
    MATCH_ALL,
    Query,
    doc_bitmask,
    doc_block_id,
    build_index,
    regex_to_query,
    search,
)
from mailwake.scratch import frees_scratch


@dataclass(frozen=True)
class SecretRule:
    """A detection rule based on a Java regex, which must not match the empty string.

    A match is reported only if its capture ``group`` has at least ``min_chars`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Documented formats of some widely used keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{11,31}-----)?",
    ),
    SecretRule(
        "github_token", r"gh[opsur]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}"
    ),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)bearer [A-Za-z0-9._~+/=-]{24,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s:/@]{3,}+@"),
)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every match in the full ``text``.

    Offsets are zero-based code points, with exclusive ends. Matches of one rule are leftmost and non-overlapping;
    the array is sorted by start and then by rule. Pass a prebuilt ``index`` of these documents to try new rules without
    rebuilding it. Null or empty text yields no secrets. All rows are preserved, for any integer ``doc_id``, and an
    existing ``secrets`` column is replaced.
    """
    queries = {
        rule: query
        for rule in rules
        if (query := regex_to_query(rule.pattern)) != MATCH_ALL
    }
    query_list = list(queries.values())
    candidate_blocks = (
        _search_with_temp_index(documents, query_list)
        if index is None
        else search(index, query_list)
    )
    block_col = f"_{uuid4().hex}"
    masks_col = f"_{uuid4().hex}"
    candidate_blocks = materialize_lookup_table(
        candidate_blocks.toDF(block_col, masks_col), row_bytes=8 * len(queries) + 32
    )

    def match_rule(rule_index: int, rule: SecretRule, text: Column) -> Column:
        if rule not in queries:
            return _match_spans(text, rule_index, rule)
        is_candidate = (
            col(masks_col)[list(queries).index(rule)].bitwiseAND(
                doc_bitmask(col("doc_id"))
            )
            != 0
        )
        return when(is_candidate, _match_spans(text, rule_index, rule)).otherwise(
            array()
        )

    def label_span(span: Column) -> Column:
        kind = get(lit([rule.kind for rule in rules]), span["rule"])
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = let(
        sanitize_text("text"),
        lambda text: concat(*(match_rule(*entry, text) for entry in enumerate(rules))),
    )
    return (
        documents.join(
            candidate_blocks, doc_block_id(col("doc_id")) == col(block_col), "left"
        )
        .withColumn("secrets", transform(sort_array(spans), label_span))
        .drop(block_col, masks_col)
    )


def secret_spans(text: Column, rules: Sequence[SecretRule] = RULES) -> Column:
    """Return the ``start`` and ``end`` of every match, unsorted. Use for one-off scans that do not justify an index."""
    return let(
        text,
        lambda bound_text: concat(
            *(_match_spans(bound_text, *entry) for entry in enumerate(rules))
        ),
    )


@frees_scratch
def _search_with_temp_index(
    documents: DataFrame, queries: Sequence[Query]
) -> DataFrame:
    return search(build_index(documents), queries)


def _match_spans(text: Column, rule_index: int, rule: SecretRule) -> Column:
    """Return the spans that match one rule.

    Spark does not expose match offsets, so they are computed as prefix sums of the match and gap lengths.
    """
    pattern = lit(rule.pattern)

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )

        def build_span(end: Column, match: Column) -> Column:
            return struct(
                (end - length(match)).alias("start"),
                lit(rule_index).alias("rule"),
                end.alias("end"),
            )

        def null_if_too_short(span: Column, capture: Column) -> Column:
            return when(length(capture) >= rule.min_chars, span)

        captures = (
            regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        return F.filter(
            zip_with(zip_with(ends, matches, build_span), captures, null_if_too_short),
            isnotnull,
        )

    return let(
        regexp_extract_all(text, pattern, 0),
        lambda matches: when(size(matches) > 0, compute_spans(matches)).otherwise(
            array()
        ),
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, which stays fast for texts with many matches."""

    def add_shifted(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda total, i: total + coalesce(get(acc, i - stride), lit(0))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values)).cast("int")), values, add_shifted
        )

    return let(numbers, scan)
