"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from mailwake.llm.jaccard import (
    Scheme,
    join,
    keep_one_per_class,
    near_duplicate_classes,
    similar_pairs,
)
from tests.builders import values
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    random_text,
    table,
    add_conflicting_columns,
)


def reference_shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    texts: list[str | None], scheme: Scheme
) -> list[tuple[int, int, int, int]]:
    shingle_sets = [reference_shingles(text, scheme.width) for text in texts]
    pairs = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    return [
        pair for pair in pairs if pair[2] and 100 * pair[2] >= scheme.percent * pair[3]
    ]


def make_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate star- and chain-shaped near-duplicate clusters, pages sharing a template, and very short texts."""
    random = Random(seed)
    texts = [
        None,
        "",
        "a",
        "A",
        "a b",
        "a b a",
        "a b c d e",
        "a b c d e f",
        "x " * 9,
        "x " * 5,
    ]
    for length in (12, 30, 66, 130, 260):
        base_text = chain_text = random_text(random, length)
        texts += [
            apply_random_edits(random, base_text, random.randrange(1 + length // 30))
            for _ in range(30)
        ]
        texts += [
            chain_text := apply_random_edits(random, chain_text, 1) for _ in range(25)
        ]
    template = random_text(random, 120)
    texts += [
        f"{template} {random_text(random, random.randrange(5, 40))}" for _ in range(40)
    ]
    random.shuffle(texts)
    return texts


SETTINGS = [
    (Scheme(), join.BLOCK_TOKENS),
    (Scheme(class_limits=(2, 12)), 600),
    (Scheme(2, 50, (4,)), 2000),
]


@pytest.mark.parametrize("scheme, block_tokens", SETTINGS)
def test_clusters_match_brute_force_connected_components(spark, scheme, block_tokens):
    texts = make_near_duplicate_texts(block_tokens)
    labels = list(range(len(texts)))
    for left, right, *_ in brute_force_similar_pairs(texts, scheme):
        merged = {labels[left], labels[right]}
        labels = [min(merged) if label in merged else label for label in labels]
    clusters_df = near_duplicate_classes(
        make_documents(spark, texts), scheme, block_tokens
    )
    assert values(clusters_df, "doc_id", "n_shingles", "component_id") == [
        (doc_id, len(reference_shingles(text, scheme.width)), labels[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def test_similar_pairs_match_brute_force_on_distinct_shingle_sets(spark):
    texts = make_near_duplicate_texts(5)
    scheme = Scheme(class_limits=(3, 20))
    shingle_sets = [reference_shingles(text, 5) for text in texts]
    representative_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    pairs_df, members_df = similar_pairs(
        make_documents(spark, texts), scheme, block_tokens=900
    )
    assert values(members_df, "doc_id", "representative_id") == list(
        enumerate(representative_ids)
    )
    assert values(pairs_df) == [
        pair
        for pair in brute_force_similar_pairs(texts, scheme)
        if {pair[0], pair[1]} <= set(representative_ids)
    ]


@pytest.mark.parametrize("percent", [30, 80, 95, 100])
def test_sets_at_similarity_threshold_always_share_a_signature(percent):
    random = Random(percent)
    scheme = Scheme(percent=percent, class_limits=(3, 6))
    for _ in range(1500):
        common = [
            random.getrandbits(64)
            for _ in range(random.choice([1, 2, 3, 4, 7, 8, 15, 29, 60, 120]))
        ]
        extra = [
            random.getrandbits(64)
            for _ in range(len(common) * 100 // percent - len(common))
        ]
        split = random.randint(0, len(extra) // 2)
        min_frequency = random.choice([2, 5, 8])
        frequency = {
            token: random.randint(
                min_frequency, 9 if token in common else min_frequency
            )
            for token in common + extra
        }

        def compute_signatures(tokens: list[int]) -> tuple[np.ndarray, np.ndarray]:
            counts, sorted_tokens = zip(
                *sorted((frequency[token], token) for token in tokens)
            )
            return scheme.signatures(
                np.array(sorted_tokens, np.uint64), np.array(counts), len(tokens)
            )

        assert np.isin(
            compute_signatures(common + extra[:split])[0],
            np.concatenate(compute_signatures(common + extra[split:])),
        ).any()


def test_frequent_tokens_are_indexed_only_in_combinations():
    tokens = np.sort(
        np.random.default_rng(0).integers(1 << 63, size=200, dtype=np.uint64)
    )
    rare_signatures, frequent_signatures = (
        np.concatenate(Scheme().signatures(tokens, np.full(200, count), 200))
        for count in (2, 100)
    )
    assert sorted(rare_signatures) == list(tokens[:41])
    assert (
        len(frequent_signatures) >= 41
        and not np.isin(frequent_signatures, tokens).any()
    )


def test_large_near_duplicate_cluster_requires_no_tiles(spark, monkeypatch):
    random = Random(1)
    tile_counts = []
    original_open_tiles = join._open_tiles
    base_text = random_text(random, 200)

    def spy_open_tiles(df):
        tile_counts.append((tiles_df := original_open_tiles(df)).count())
        return tiles_df

    monkeypatch.setattr(join, "_open_tiles", spy_open_tiles)
    clusters_df = near_duplicate_classes(
        make_documents(
            spark, [apply_random_edits(random, base_text, 1) for _ in range(3000)]
        ),
        block_tokens=5000,
    )
    assert Counter(values(clusters_df, "component_id")) == {
        0: 3000
    } and tile_counts == [0]


def test_handles_edge_case_rows_and_pair_at_exact_threshold(spark):
    long_text = random_text(Random(2), 150_000)
    rows = [
        (None, "a b"),
        (-3, "a b c d e f g h"),
        (2, "A b\tc d e f g h i"),
        (4, None),
        (5, " "),
        (6, "x"),
        (6, "x"),
    ]
    rows += [
        (7, "x"),
        (7, "one two three four five six"),
        (8, long_text),
        (9, long_text + " more"),
    ]
    edge_case_df = add_conflicting_columns(
        table(spark, "doc_id long, text string", rows),
        "component_id",
        "size",
        "tokens",
        "text_hash",
    )
    assert values(
        near_duplicate_classes(edge_case_df), "doc_id", "n_shingles", "component_id"
    ) == [
        *[(-3, 4, -3), (2, 5, -3), (4, 0, 4), (5, 0, 5), (6, 1, 6), (7, 2, 7)],
        *[(8, 149_996, 8), (9, 149_997, 8)],
    ]
    deduplicated_df = keep_one_per_class(edge_case_df)
    assert deduplicated_df.columns == edge_case_df.columns and values(
        deduplicated_df, "doc_id"
    ) == [None, -3, 4, 5, 6, 7, 8]
    assert values(deduplicated_df.filter("doc_id = 7"), "text") == [
        "one two three four five six"
    ]


def test_duplicate_id_is_kept_once_if_cluster_representative_and_dropped_otherwise(
    spark,
):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (3, "c"),
        (4, "c"),
        (4, "C"),
        (None, "c"),
        (None, "c"),
    ]
    deduplicated_df = keep_one_per_class(table(spark, "doc_id long, text string", rows))
    assert Counter(map(tuple, deduplicated_df.collect())) == {
        (1, "a b"): 1,
        (3, "c"): 1,
        (None, "c"): 2,
    }


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(make_documents(spark, [])).isEmpty()
