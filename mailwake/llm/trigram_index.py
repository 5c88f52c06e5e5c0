"""An inverted index of character trigrams, and translation of regular expressions into Boolean queries against it.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Queries may return false positives but never
false negatives. Only lowercased ASCII trigrams are indexed.

Posting lists are stored as 64-bit bitmasks, one per block of consecutive document ids. This spreads the list of a
frequent trigram over many rows and lets lists be intersected 64 documents at a time.
"""

import operator
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    shiftright,
    struct,
    try_element_at,
)

from mailwake.llm.support.steps import store, sanitize_text

_TRIGRAM_PATTERN = r"(?=([\x00-\x7F]{3}))"
# Split text into chunks that overlap by two characters, so a long text's trigrams are never all in memory at once.
_CHUNK_PATTERN = r"(?s)(?=(.{3,65538}+)).{1,65536}+"
# Syntax interpreted differently by Java, which executes the patterns, and Python, which analyses them.
_AMBIGUOUS_SYNTAX_RE = re.compile(r"&&|\\v|\(\?[a-z]*[ux]|(?<!\\)\[(?:[^\]\\]|\\.)*\[")
# Enumerating more alternatives than this makes the query larger for little gain in selectivity.
_MAX_EXACT_STRINGS = 24


@dataclass(frozen=True)
class AllOf:
    terms: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    terms: frozenset["Query"]


Query = AllOf | AnyOf | str
MATCH_ALL = AllOf(frozenset())


def build_index(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Index ``text`` and store the postings as ``trigram``, ``block`` and ``members``, sorted for data skipping."""
    chunks = regexp_extract_all(lower(sanitize_text("text")), lit(_CHUNK_PATTERN), 1)
    trigrams = array_distinct(regexp_extract_all("stretch", lit(_TRIGRAM_PATTERN), 1))
    bitmap_cols = doc_block_id(col("doc_id")).alias("block"), doc_bitmask(
        col("doc_id")
    ).alias("bit")
    postings = (
        documents.select(*bitmap_cols, explode(chunks).alias("stretch"))
        .select("block", "bit", explode(trigrams).alias("trigram"))
        .groupBy("trigram", "block")
        .agg(bit_or("bit").alias("members"))
    )
    return store(postings.sortWithinPartitions("trigram", "block"), path)


def search(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` that contains a candidate, with ``candidates`` holding one document bitmask per query.

    Only postings for the queries' trigrams are read. ``queries`` must not contain ``MATCH_ALL``.
    """

    def to_bitmask(query: Query) -> Column:
        if isinstance(query, str):
            return coalesce(try_element_at("postings", lit(query)), lit(0))
        bitwise_op = "bitwiseAND" if isinstance(query, AllOf) else "bitwiseOR"
        return reduce(
            lambda left, right: getattr(left, bitwise_op)(right),
            map(to_bitmask, query.terms),
        )

    return (
        index.filter(
            col("trigram").isin(sorted(set().union(*map(trigrams_in, queries))))
        )
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "members"))).alias(
                "postings"
            )
        )
        .select(
            "block",
            array(*map(to_bitmask, queries)).cast("array<long>").alias("candidates"),
        )
        .filter(exists("candidates", lambda mask: mask != 0))
    )


def doc_block_id(doc_id: Column) -> Column:
    """Return the block for a document id. Documents with the same id, or a null id, become candidates together."""
    return shiftright(coalesce(doc_id.cast("long"), lit(0)), 6)


def doc_bitmask(doc_id: Column) -> Column:
    bit_index = coalesce(doc_id.cast("long"), lit(0)).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def regex_to_query(pattern: str) -> Query:
    """Return a trigram query that any text matching ``pattern`` satisfies, or ``MATCH_ALL`` if none can be derived."""
    if _AMBIGUOUS_SYNTAX_RE.search(pattern):
        return MATCH_ALL
    try:
        return _to_trigram_query(_analyze_sequence(_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


# Analysis result for a subpattern: the exact set of strings it matches or, as a fallback, a trigram query.
_RegexInfo = set[str] | Query


def _analyze_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    """Concatenate the exact strings of adjacent nodes for as long as possible, since trigrams span node boundaries."""
    conjuncts, exact_strings = [], {""}
    for info in (info for node in nodes for info in _analyze_node(*node)):
        if not isinstance(info, set):
            conjuncts += [_to_trigram_query(exact_strings), info]
            exact_strings = {""}
            continue
        for suffix_slice in (slice(-2, None), slice(0)):
            if len(exact_strings) * len(info) > _MAX_EXACT_STRINGS:
                conjuncts.append(_to_trigram_query(exact_strings))
                exact_strings = {text[suffix_slice] for text in exact_strings}
        exact_strings = {left + right for left in exact_strings for right in info}
    return (
        _all_of([*conjuncts, _to_trigram_query(exact_strings)])
        if conjuncts
        else exact_strings
    )


def _analyze_node(opcode: object, value: object) -> list[_RegexInfo]:
    match opcode:
        case syntax.LITERAL:
            return [_analyze_char_class([(opcode, value)])]
        case syntax.IN:
            return [_analyze_char_class(value)]
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return []
        case syntax.SUBPATTERN:
            return [info for node in value[-1] for info in _analyze_node(*node)]
        case syntax.BRANCH:
            return [
                _merge_alternatives([_analyze_sequence(branch) for branch in value[1]])
            ]
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if (min_repeats, max_repeats) == (0, 1):
                return [_merge_alternatives([{""}, _analyze_sequence(body)])]
            required = [_analyze_sequence(body)] * min(min_repeats, 3)
            return (
                required
                if max_repeats == len(required)
                else [*required, MATCH_ALL, *required]
            )
    return [MATCH_ALL]


def _analyze_char_class(items: list[tuple]) -> _RegexInfo:
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in items):
        return MATCH_ALL
    ranges = [
        value if opcode is syntax.RANGE else (value, value) for opcode, value in items
    ]
    if max(last for _, last in ranges) > 0x7F:
        return MATCH_ALL
    return _merge_alternatives(
        [
            {chr(code).lower() for code in range(first, last + 1)}
            for first, last in ranges
        ]
    )


def _merge_alternatives(alternatives: list[_RegexInfo]) -> _RegexInfo:
    if all(isinstance(alternative, set) for alternative in alternatives):
        if (
            len(exact_strings := reduce(operator.or_, alternatives))
            <= _MAX_EXACT_STRINGS
        ):
            return exact_strings
    return _any_of(map(_to_trigram_query, alternatives))


def _to_trigram_query(known: _RegexInfo) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in known
    )


def _conjuncts(query: Query) -> frozenset[Query]:
    return query.terms if isinstance(query, AllOf) else frozenset([query])


def _all_of(queries: Iterable[Query]) -> Query:
    terms = frozenset().union(*map(_conjuncts, queries))
    return next(iter(terms)) if len(terms) == 1 else AllOf(terms)


def _any_of(queries: Iterable[Query]) -> Query:
    """Combine queries with OR, dropping redundant ones by the absorption law: ``A OR (A AND B) = A``."""
    disjuncts = set(queries)
    terms = frozenset(
        term
        for term in disjuncts
        if not any(_conjuncts(other) < _conjuncts(term) for other in disjuncts)
    )
    return next(iter(terms)) if len(terms) == 1 else AnyOf(terms)
