"""Test local alignment against a full-matrix Smith-Waterman reference, and leak detection on synthetic documents."""

from random import Random

import pyarrow as pa

from mailwake.llm import alignment, decontamination
from mailwake.llm.decontamination import MatchConfig, find_leaks, remove_contaminated
from tests.builders import values
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    random_text,
    collect_records,
    table,
    add_conflicting_columns,
)


def make_benchmark(spark, items):
    return table(spark, "item_id long, text string", enumerate(items))


def full_matrix_score(item: list[str], passage: list[str]) -> int:
    matrix = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for row, item_word in enumerate(item, 1):
        for column, passage_word in enumerate(passage, 1):
            match_score = (
                2
                if item_word == passage_word
                else 1 if item_word[:5] == passage_word[:5] else -1
            )
            candidate_scores = (
                matrix[row - 1][column - 1] + match_score,
                matrix[row - 1][column] - 1,
                matrix[row][column - 1] - 1,
            )
            matrix[row][column] = max(0, *candidate_scores)
    return max(map(max, matrix))


def test_alignment_matches_full_matrix_reference():
    random = Random(1)
    vocabulary = ["a", "b", "c", "walking", "walkin", "walki"]
    for _ in range(500):
        item, passage = (
            random.choices(vocabulary, k=random.randrange(size)) for size in (9, 20)
        )
        result = alignment.align(item, passage) or alignment.Alignment(0, 0, 0)
        assert (
            result.score
            == full_matrix_score(item, passage)
            == full_matrix_score(item, passage[result.start : result.end])
        )


def test_batch_scores_match_full_matrix_reference():
    random = Random(6)
    vocabulary = [
        "a",
        "b",
        "c",
        "walking",
        "walkin",
        "walki",
        "ñañañas",
        "ñañañe",
        "ñañas",
    ]
    items, passages = (
        [random.choices(vocabulary, k=random.randrange(size)) for _ in range(500)]
        for size in (9, 20)
    )
    text_arrays = (
        pa.array(map(" ".join, word_lists), pa.string())
        for word_lists in (items, passages)
    )
    assert alignment.compute_alignment_scores(*text_arrays).tolist() == list(
        map(full_matrix_score, items, passages)
    )


def test_leaks_match_brute_force_alignment(spark):
    random = Random(2)
    items = [
        f"which of the following {random_text(random, random.randrange(20, 40))}"
        for _ in range(12)
    ]
    texts = [
        f"{random_text(random, 9)} which of the following {random_text(random, 9)}"
        for _ in range(60)
    ]
    texts += [
        f"{random_text(random, 100 * (n % 3))} {apply_random_edits(random, items[n % 12], n // 2)} {random_text(random, 9)}"
        for n in range(48)
    ]
    scores = [
        (doc_id, item_id, full_matrix_score(item.split(), text.split()))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = [
        entry for entry in scores if entry[2] >= min(len(items[entry[1]].split()), 40)
    ]
    assert 24 < len(expected) < 48
    assert (
        values(
            find_leaks(make_documents(spark, texts), make_benchmark(spark, items)),
            "doc_id",
            "item_id",
            "score",
        )
        == expected
    )


def test_finds_edited_copy_present_in_a_third_of_documents(spark):
    random = Random(3)
    item = random_text(random, 40)
    edited_copy = " ".join(
        "changed" if position % 4 == 3 else word
        for position, word in enumerate(item.split())
    )
    texts = [
        f"{random_text(random, 5)} {edited_copy * (doc_id % 3 == 0)} {random_text(random, 5)}"
        for doc_id in range(900)
    ]
    assert values(
        find_leaks(make_documents(spark, texts), make_benchmark(spark, [item])),
        "doc_id",
    ) == list(range(0, 900, 3))


def test_finds_independently_edited_copies_regardless_of_count(spark):
    # The items are synthetic and their copies are deliberately corrupted. The second pattern leaves one seed intact.
    random = Random(7)
    items = []
    texts = []
    expected = []
    for replaced_positions in (range(3, 40, 4), range(3, 40, 3)):
        for num_copies in (9, 10, 300):
            item = random_text(random, 40).split()
            for _ in range(num_copies):
                edited_copy = [
                    random_text(random, 1) if position in replaced_positions else word
                    for position, word in enumerate(item)
                ]
                text = " ".join(
                    [random_text(random, 5), *edited_copy, random_text(random, 5)]
                )
                expected.append(
                    (len(texts), len(items), full_matrix_score(item, text.split()))
                )
                texts.append(text)
            items.append(" ".join(item))
    docs_df = make_documents(spark, [*texts, random_text(random, 50)])
    benchmark_df = make_benchmark(spark, items)
    assert (
        values(find_leaks(docs_df, benchmark_df), "doc_id", "item_id", "score")
        == expected
    )
    assert values(remove_contaminated(docs_df, benchmark_df), "doc_id") == [len(texts)]


def test_finds_frequent_excerpt_of_long_item(spark):
    random = Random(8)
    item = random_text(random, 59)
    excerpts = [" ".join(item.split()[start : start + 20]) for start in range(6)]
    texts = [
        f"{random_text(random, 5)} {excerpts[doc_id % 6]} {random_text(random, 5)}"
        for doc_id in range(120)
    ]
    phrases = [" ".join(item.split()[start : start + 3]) for start in range(23)]
    texts += [
        f"{random_text(random, 5)} {phrase} {random_text(random, 5)}"
        for phrase in phrases * 11
    ]
    assert values(
        find_leaks(make_documents(spark, texts), make_benchmark(spark, [item])),
        "doc_id",
    ) == list(range(120))


def test_common_phrase_alone_produces_no_candidate(spark):
    random = Random(4)
    lenient_config = MatchConfig(min_words=3, enough_words=3)
    unique_text = random_text(random, 20)
    texts = [" ".join(unique_text.split()[:3])] + [
        f"{random_text(random, 3)} on the whole {random_text(random, 3)}"
        for _ in range(50)
    ]
    assert values(
        find_leaks(
            make_documents(spark, texts),
            make_benchmark(spark, [f"on the whole {unique_text}"]),
            lenient_config,
        ),
        "doc_id",
    ) == [0]


def test_shared_template_avoids_join_explosion_and_finds_copy_without_other_seeds(
    spark, monkeypatch
):
    def spy_candidates(*args):
        pair_counts.append(original_candidates(*args).count())
        return original_candidates(*args)

    random = Random(9)
    original_candidates = decontamination._candidates
    pair_counts = []
    monkeypatch.setattr(decontamination, "_candidates", spy_candidates)
    unique_suffixes = (
        " ".join(f"{item_id}{letter}" for letter in "abcdefghijkl")
        for item_id in range(2000)
    )
    items = [f"which of the following is {suffix}" for suffix in unique_suffixes]
    texts = [
        f"{random_text(random, 9)} which of the following is {random_text(random, 9)}"
        for _ in range(400)
    ]
    edited_copy = " ".join(
        "changed" if position > 4 and position % 3 == 2 else word
        for position, word in enumerate(items[7].split())
    )
    leaks_df = find_leaks(
        make_documents(spark, [*texts, edited_copy]), make_benchmark(spark, items)
    )
    assert values(leaks_df, "doc_id", "item_id", "score") == [
        (400, 7, full_matrix_score(items[7].split(), edited_copy.split()))
    ]
    assert pair_counts == [1]


def test_finds_very_long_and_short_items_together(spark):
    random = Random(10)
    long_item = " of the same ".join(random_text(random, 17) for _ in range(100))
    short_item = random_text(random, 12)
    texts = [
        " of the same ".join(random_text(random, 30) for _ in range(10))
        for _ in range(200)
    ]
    texts += [
        f"{random_text(random, 9000)} {long_item} {short_item}",
        " ".join(long_item.split()[900:930]),
    ]
    leaks_df = find_leaks(
        make_documents(spark, texts), make_benchmark(spark, [long_item, short_item])
    )
    expected = [(200, 0, 9000, 2 * 1997), (200, 1, 10_997, 24), (201, 0, 0, 60)]
    assert values(leaks_df, "doc_id", "item_id", "start_word", "score") == expected


def test_handles_edge_case_rows(spark):
    random = Random(5)
    item = "What is the boiling point of Water, in degrees?"
    reformatted_item = "“WHAT is the boiling-point of\nwater in degrees”"
    long_text = (
        f"{random_text(random, 200_000)} {item} {random_text(random, 500)} {item}"
    )
    rows = [
        (None, item),
        (1, reformatted_item),
        (1, reformatted_item),
        (2, None),
        (3, ""),
        (4, long_text),
        (5, "yes no"),
        (6, "前文水的沸点是多少度后文"),
    ]
    edge_case_df = add_conflicting_columns(
        table(spark, "doc_id long, text string", rows),
        "item_id",
        "score",
        "words",
        "seeds",
    )
    benchmark_df = add_conflicting_columns(
        make_benchmark(spark, [item, None, "", "yes no", "水的沸点是多少度"]),
        "length",
        "seeds",
        "item",
    )
    leaks = collect_records(
        find_leaks(edge_case_df, benchmark_df.union(benchmark_df)), "doc_id"
    )
    assert [
        (leak["doc_id"], leak["item_id"], leak["start_word"], leak["end_word"])
        for leak in leaks
    ] == [
        *[(None, 0, 0, 9), (1, 0, 0, 9)],
        *[(4, 0, 200_000, 200_009), (6, 4, 2, 10)],
    ]
    assert (leaks[1]["similarity"], leaks[1]["copy"]) == (
        1,
        "what is the boiling point of water in degrees",
    )
    clean_df = remove_contaminated(edge_case_df, benchmark_df)
    assert clean_df.columns == edge_case_df.columns and values(clean_df, "doc_id") == [
        2,
        3,
        5,
    ]


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    assert find_leaks(
        make_documents(spark, []), make_benchmark(spark, ["a b c d"])
    ).isEmpty()
    assert find_leaks(
        make_documents(spark, ["a b c d"]), make_benchmark(spark, [])
    ).isEmpty()
