"""Test phrase mining and collocation scoring against a pure-Python reference implementation."""

import re
from collections import Counter
from random import Random

import pytest

from mailwake.llm import collocations
from mailwake.llm.collocations import (
    MiningConfig,
    select_top_collocations,
    frequent_phrases,
    score_collocations,
)
from mailwake.llm.support import sieve
from tests.builders import values
from tests.llm.corpus import random_text, table, add_conflicting_columns

SCHEMA = "doc_id long, text string, lang string"
PHRASES_SCHEMA = "lang string, phrase string, count long, lang_words long"


def reference_counts(rows: list[tuple]) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            spans = (
                (start, length)
                for length in range(1, 5)
                for start in range(len(words) - length + 1)
            )
            counts.update(
                ("und" if lang is None else lang, *words[start : start + n])
                for start, n in spans
            )
    return counts


def reference_ranking(counts: Counter, min_count: int, limit: int) -> list[tuple]:
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= min_count
    }
    scored_by_lang = {}
    for (lang, *words), count in candidates.items():
        phrase = " ".join(words)
        superphrase_counts = (
            n
            for (other_lang, *other_words), n in candidates.items()
            if other_lang == lang
            and len(other_words) > len(words)
            and f" {phrase} " in f" {' '.join(other_words)} "
        )
        if all(100 * n < 80 * count for n in superphrase_counts):
            split_counts = [
                (counts[lang, *words[:split]], counts[lang, *words[split:]])
                for split in range(1, len(words))
            ]
            left, right = min(
                split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
            )
            scored_by_lang.setdefault(lang, []).append(
                (phrase, count, left, right, 2_000_000 * count // (left + right))
            )
    return [
        (lang, rank, *row)
        for lang, rows in sorted(scored_by_lang.items())
        for rank, row in enumerate(
            sorted(rows, key=lambda row: (-row[4], -row[1], row[0].encode()))[:limit], 1
        )
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    random = Random(3)
    fragments = [
        "a",
        "A",
        "b",
        "c",
        "É",
        "é",
        "x\xa0y",
        "\U0001f600",
        "ｚ",
        "New York",
        "as well as",
        "in the long run",
    ]
    separators = [" "] * 12 + ["\t", "  ", *".,;:!?\n\x0b\x0c\r"]

    def make_text() -> str:
        return "".join(
            random.choice(fragments) + random.choice(separators)
            for _ in range(random.randint(1, 60))
        )

    regular_rows = [
        (doc_id, make_text(), random.choice(["en", "de", None, "und", ""]))
        for doc_id in range(300)
    ]
    edge_case_rows = [
        (None, None, "en"),
        (None, "", None),
        (7, " . ", "xx"),
        (8, "la " * 30_000, "fr"),
        (9, "once only", "it"),
    ]
    return [*regular_rows, *edge_case_rows, *[regular_rows[0]] * 12]


@pytest.mark.parametrize(
    "shards, filter_words", [(1, sieve.MAX_WORDS), (3, sieve.MAX_WORDS), (7, 2)]
)
def test_frequent_phrases_match_reference_for_any_shard_count(
    spark, rows, monkeypatch, shards, filter_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", filter_words)
    counts = reference_counts(rows)
    words_per_lang = Counter()
    for (lang, *words), count in counts.items():
        words_per_lang[lang] += count * (len(words) == 1)
    expected = [
        (lang, " ".join(words), n, words_per_lang[lang])
        for (lang, *words), n in counts.items()
        if n >= 6
    ]
    docs_df = add_conflicting_columns(
        table(spark, SCHEMA, rows), "key", "count", "phrase", "lang_hash"
    )
    assert values(
        frequent_phrases(docs_df, MiningConfig(min_count=6, shards=shards))
    ) == sorted(expected)


def test_ranking_matches_reference(spark, rows):
    scored_df = score_collocations(
        frequent_phrases(table(spark, SCHEMA, rows), MiningConfig(min_count=8))
    )
    for limit in (5, 10_000):
        top_df = select_top_collocations(scored_df, limit)
        actual = values(
            top_df,
            "lang",
            "rank",
            "phrase",
            "count",
            "left_count",
            "right_count",
            "score",
        )
        assert actual == reference_ranking(reference_counts(rows), 8, limit)


def test_finds_phrase_spread_across_shards_and_prunes_rare_candidates(
    spark, monkeypatch
):
    random, candidate_counts = Random(4), []

    def spy_build_sieve(keys_df, column):
        candidate_counts.append(keys_df.distinct().count())
        return sieve.build_sieve(keys_df, column)

    monkeypatch.setattr(collocations, "build_sieve", spy_build_sieve)
    texts = [
        f"{random_text(random, 50)}. {'just enough' if doc_id < 30 else 'one short'}"
        for doc_id in range(59)
    ]
    phrases_df = frequent_phrases(
        table(
            spark, SCHEMA, ((doc_id, text, "en") for doc_id, text in enumerate(texts))
        )
    )
    assert values(phrases_df, "phrase", "count") == [
        ("enough", 30),
        ("just", 30),
        ("just enough", 30),
    ]
    assert candidate_counts == [2]


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 3 * 10**18
    counts = {
        "a b c": large_count,
        "a b": 2 * large_count + 1,
        "b c": 2 * large_count,
        "a": 3 * large_count,
        "b": 3 * large_count,
        "c": 3 * large_count,
    }
    scored_df = score_collocations(
        table(spark, PHRASES_SCHEMA, (("en", *entry, 0) for entry in counts.items()))
    )
    assert values(scored_df, "phrase", "left_count", "right_count", "score") == [
        ("a b", 3 * large_count, 3 * large_count, 666_666),
        ("a b c", 2 * large_count + 1, 3 * large_count, 399_999),
        ("b c", 3 * large_count, 3 * large_count, 666_666),
    ]
    counts["a"] += 7
    scored_df = score_collocations(
        table(spark, PHRASES_SCHEMA, (("en", *entry, 0) for entry in counts.items()))
    )
    assert values(scored_df.filter("phrase = 'a b c'"), "left_count", "score") == [
        (3 * large_count + 7, 399_999)
    ]


def test_dropped_phrase_still_subsumes_its_subphrases(spark):
    counts = {
        "a b c d": 64,
        "a b c": 80,
        "b c d": 81,
        "a b": 100,
        "b c": 102,
        "c d": 200,
        **dict.fromkeys("abcd", 200),
    }
    scored_df = score_collocations(
        table(spark, PHRASES_SCHEMA, (("en", *entry, 800) for entry in counts.items()))
    )
    assert values(scored_df, "phrase") == ["a b c d", "b c", "b c d", "c d"]


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "...", "en")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert select_top_collocations(
        score_collocations(frequent_phrases(table(spark, SCHEMA, rows)))
    ).isEmpty()


def test_rejects_invalid_config():
    for invalid_kwargs in ({"min_count": 0}, {"max_words": 1}, {"shards": 0}):
        with pytest.raises(ValueError):
            MiningConfig(**invalid_kwargs)
