"""Test the document-term matrix against word counts, and the audit against running every filter permutation."""

import re
from collections import Counter
from itertools import pairwise, permutations
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from mailwake.llm.filter_audit import FILTERS, audit_filter_orders, standard_failures
from mailwake.llm.term_matrix import build_matrix
from mailwake.session import settings
from tests.builders import values
from tests.comparing import track_input_rows_per_task
from tests.llm.corpus import make_documents, random_text, table, add_conflicting_columns

SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
METRIC_COLUMNS = (
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "toxic_lost",
)


def words_of(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def reference_failures(rows: list[tuple]) -> list[set[str]]:
    def get_failed_filters(doc_id: int | None, text: str) -> set[str]:
        words = words_of(text)
        duplicate_ids = (
            other_id
            for other_id, other_text, _ in rows
            if (other_text or "") == text and None not in (other_id, doc_id)
        )
        failure_flags = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": re.search("[#$%&*|]", text),
            "E": any(other_id < doc_id for other_id in duplicate_ids),
        }
        return {name for name, failed in failure_flags.items() if failed}

    return [get_failed_filters(doc_id, text or "") for doc_id, text, _ in rows]


def reference_audit(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    docs = [
        (source or "", doc_id, failed)
        for (doc_id, _, source), failed in zip(rows, reference_failures(rows))
    ]
    steps, shapley = [], Counter()
    for partition in {partition for partition, _, _ in docs}:
        partition_docs = [
            (doc_id, failed) for source, doc_id, failed in docs if source == partition
        ]
        for order in permutations(FILTERS):
            remaining = partition_docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                redundant = sum(name in failed for _, failed in partition_docs) - len(
                    removed
                )
                unique_fails = sum(failed == {name} for _, failed in partition_docs)
                removed_by_label = (
                    sum(doc_id in labeled_ids for doc_id in removed)
                    for labeled_ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (
                        partition,
                        "".join(order),
                        step,
                        name,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique_fails,
                        *removed_by_label,
                    )
                )
                shapley[partition, name] += len(removed)
    return sorted((*row, shapley[row[0], row[3]]) for row in steps)


def test_matrix_stores_all_word_counts_with_shared_dictionary(spark, tmp_path):
    random = Random(1)
    texts = [random_text(random, random.randrange(80)) for _ in range(200)]
    texts += [
        None,
        "",
        " \t\n",
        "a A a\x0ba\x0cé\xa0é\r\x00",
        random_text(random, 200_000),
        texts[3],
    ]
    docs_df = add_conflicting_columns(
        make_documents(spark, texts), "label", "shard", "term"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        matrix = build_matrix(docs_df, col("doc_id"), shard_bytes=2000).save(
            f"{tmp_path}/matrix"
        )
    terms = sorted({word for text in texts for word in words_of(text)}, key=str.encode)
    assert values(matrix.dictionary, "term_id", "term") == list(enumerate(terms))
    shards = matrix.shards.toArrow().to_pylist()
    stored_counts = {}
    for shard in shards:
        for doc_id, (start, end) in zip(
            shard["labels"], pairwise(shard["indptr"]), strict=True
        ):
            term_ids = shard["indices"][start:end]
            assert term_ids == sorted(set(term_ids))
            stored_counts[doc_id] = {
                terms[term_id]: n
                for term_id, n in zip(term_ids, shard["counts"][start:end])
            }
    assert (
        stored_counts
        == {doc_id: Counter(words_of(text)) for doc_id, text in enumerate(texts)}
        and len(shards) > 8
    )
    totals = [
        (doc_id, len(words), len(set(words)))
        for doc_id, words in enumerate(map(words_of, texts))
    ]
    assert values(matrix.row_totals()) == totals


def test_per_shard_term_ids_are_not_materialized_and_reread(spark):
    docs_df = make_documents(spark, [" ".join(f"w{i}" for i in range(1000))] * 40)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ), track_input_rows_per_task(spark) as rows_read:
        totals = values(
            build_matrix(docs_df, col("doc_id"), shard_bytes=1).row_totals()
        )
    assert totals == [(doc_id, 1000, 1000) for doc_id in range(40)]
    assert sum(rows_read) < 40 * 1000 / 2


def test_filter_threshold_boundaries(spark):
    def make_text(num_distinct: int, num_words: int) -> str:
        return " ".join(f"w{i % num_distinct}" for i in range(num_words))

    expected_by_text = {
        make_text(199, 199): "A",
        make_text(200, 200): "",
        make_text(100, 200): "",
        make_text(100, 201): "B",
        "QQ" + "\U0001f600" * 98: "A",
        "QQ" + "É" * 97: "AC",
        **{f"a{symbol}": "AD" for symbol in "#$%&*|"},
        "a<^>": "A",
    }
    failures_df = standard_failures(
        make_documents(spark, [*expected_by_text, "a|"]).withColumn(
            "source", lit("web")
        )
    )
    actual = [
        "".join(name for name in FILTERS if row[name])
        for row in failures_df.orderBy("doc_id").collect()
    ]
    assert actual == [*expected_by_text.values(), "ADE"]


def test_audit_matches_reference_for_all_filter_permutations(spark):
    random = Random(2)

    def make_text() -> str:
        body = " ".join(
            [random_text(random, random.choice([20, 70, 210]))] * random.choice([1, 3])
        )
        return (body.title() if random.random() < 0.3 else body) + random.choice(
            ["", "", " #"]
        )

    texts = [make_text() for _ in range(90)]
    rows = [
        (doc_id, random.choice(texts), random.choice(["web", "mail", "", None]))
        for doc_id in range(150)
    ]
    rows += [
        (200, None, "lone"),
        (201, "", "web"),
        (None, texts[0], "web"),
        (202, random_text(random, 99_999), "web"),
    ]
    rows += rows[:5]
    labels = [
        (random.randrange(150), random.choice([0, 1, None]), random.randrange(2))
        for _ in range(150)
    ]
    docs_df = add_conflicting_columns(
        table(spark, SCHEMA, rows), "A", "digest", "part", "quality", "label"
    )
    labels_df = add_conflicting_columns(
        table(spark, LABELS_SCHEMA, [*labels, (None, 1, 1)]), "source", "good", "failed"
    )
    audit_df = audit_filter_orders(
        add_conflicting_columns(standard_failures(docs_df), "part", "step", "toxic"),
        labels_df,
    )
    assert values(
        audit_df, "part", "filter_order", "step", "filter", *METRIC_COLUMNS, "shapley"
    ) == reference_audit(rows, labels)


def test_audit_supports_custom_filters(spark):
    rows = [(1, "web", True, True), (2, "web", True, None), (3, "web", False, False)]
    failures_df = table(
        spark, "doc_id long, source string, spam boolean, old boolean", rows
    )
    labels_df = table(spark, LABELS_SCHEMA, [])
    audit_df = audit_filter_orders(failures_df, labels_df, ["spam", "old"])
    assert values(audit_df, "filter_order", "step", "removed", "kept", "shapley") == [
        ("old,spam", 1, 1, 2, 1),
        ("old,spam", 2, 1, 1, 3),
        ("spam,old", 1, 2, 1, 3),
        ("spam,old", 2, 0, 1, 1),
    ]
    with pytest.raises(ValueError):
        audit_filter_orders(failures_df, labels_df, ["spam", "spam"])


@pytest.mark.parametrize("rows, expected", [([], 0), ([(1, None, None)], 600)])
def test_audit_handles_input_without_words(spark, rows, expected):
    assert (
        audit_filter_orders(
            standard_failures(table(spark, SCHEMA, rows)),
            table(spark, LABELS_SCHEMA, []),
        ).count()
        == expected
    )
