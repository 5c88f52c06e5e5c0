"""Tests for quality metrics, the binomial CDF, and the false rejection guarantee on unseen documents."""

import re
from collections import Counter
from fractions import Fraction
from math import comb
from random import Random

import pytest
from pyspark.sql.functions import avg, col

from mailwake.llm import quality
from mailwake.llm.queries import quality_verdicts, read_table
from tests.builders import values
from tests.comparing import get_physical_plan
from tests.llm.corpus import random_text, table, add_conflicting_columns

DOCUMENTS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"


def reference_metrics(text: str) -> tuple[int, ...]:
    words = re.findall(quality.WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(quality.WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_without_python_udfs_or_shuffles(spark):
    rng = Random(1)
    fragments, weights = ["a ", "b ", "\n", "#😀 ", "\r\n", "\xa0", "\x0b", "<|>"], [
        40,
        12,
        6,
        1,
        1,
        1,
        1,
        1,
    ]
    texts = [
        "".join(rng.choices(fragments, weights, k=length)) for length in range(150)
    ] + ["a " * 8, "a " * 9]
    metrics_df = quality.compute_quality_metrics(
        table(spark, DOCUMENTS, ((n, text, "en") for n, text in enumerate(texts)))
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert values(metrics_df, *columns) == [
        (doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(metrics_df))


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (1, 20), (3, 21), (7, 300), (21, 400), (4200, 90_000)]
    cdf_df = table(spark, "k long, n long", cases).withColumn(
        "p", quality.binomial_cdf(col("k"), col("n"), 0.05)
    )

    def reference_cdf(successes: int, trials: int) -> float:
        weighted_sum = sum(
            comb(trials, k) * 19 ** (successes - k)
            for k in range(max(successes - 400, 0), successes + 1)
        )
        return float(Fraction(weighted_sum * 19 ** (trials - successes), 20**trials))

    assert values(cdf_df) == [
        (*case, pytest.approx(reference_cdf(*case), rel=1e-8)) for case in cases
    ]


def test_false_rejection_bound_holds_across_all_strata_with_overlapping_classes(spark):
    """The signal of good documents is uniform on [0, 2], so tolerance t has a true false rejection rate of 1 - t / 2."""
    rng = Random(2)
    policy = quality.QualityPolicy(
        max_false_rejection=0.2, rules=[quality.QualityRule("noise", "noise", 1.0)]
    )
    rows = [
        (
            n,
            str(n % 40),
            n,
            False,
            rng.uniform(0, 2) if n < 12_000 else rng.uniform(1, 2),
        )
        for n in range(48_000)
    ]
    metrics_df = table(
        spark,
        "doc_id long, stratum string, content long, base_failed boolean, noise double",
        rows,
    )
    labels_df = metrics_df.select(
        "doc_id", (col("doc_id") < 12_000).cast("int").alias("quality")
    )
    cutoffs = values(
        quality.calibrate_cutoffs(metrics_df, labels_df, policy), "tolerance", "p_value"
    )
    true_rates = [1 - tolerance / 2 for tolerance, _ in cutoffs]
    assert len(cutoffs) == 40 and max(true_rates) <= 0.2 and sum(true_rates) / 40 > 0.05
    assert max(p_value for _, p_value in cutoffs) <= 0.05 / 40


def test_calibration_requires_enough_distinct_labelled_documents(spark):
    rng = Random(3)
    good_rows = [
        (random_text(rng, 30), lang)
        for lang, count in (("en", 80), ("fr", 79))
        for _ in range(count)
    ]
    good_rows += [(random_text(rng, 30), None)] * 500
    bad_rows = [
        (random_text(rng, 30).replace(" ", "### "), lang) for lang in ("en", "fr", None)
    ]
    docs_df = table(
        spark,
        DOCUMENTS,
        ((doc_id, *row) for doc_id, row in enumerate(bad_rows + good_rows)),
    )
    labels_df = table(spark, LABELS, ((i + 3, 1) for i in range(len(good_rows))))
    rejected_df = quality.evaluate_quality(docs_df, labels_df).where("NOT kept")
    assert values(rejected_df, "doc_id", "rejected_by") == [(0, "symbols_per_word")]


def test_verdicts_agree_with_held_out_labels(spark, large_sample_folder):
    docs_df, labels_df = (
        read_table(spark, large_sample_folder, name) for name in ("documents", "labels")
    )
    verdicts_df = quality.evaluate_quality(
        docs_df, labels_df.where("doc_id % 3 > 0")
    ).where("NOT base_failed")
    held_out_df = verdicts_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
    (_, bad_pass_rate), (_, good_pass_rate) = values(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int")))
    )
    assert good_pass_rate >= 0.98 and bad_pass_rate <= 0.05


def test_query_plan_has_no_python_udfs(spark, sample_folder):
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(quality_verdicts(spark, sample_folder))
    )


def test_handles_edge_case_rows_and_base_rule_boundaries(spark):
    rng = Random(4)
    valid_text = random_text(rng, 20)
    repeated = random_text(rng, 9)
    rows = [
        (None, valid_text, None),
        (None, None, "en"),
        (1, "", "en"),
        (2, valid_text, "en"),
        (2, valid_text, "en"),
        (2, "short", "en"),
    ]
    rows += [
        (3, random_text(rng, 19), "en"),
        (4, random_text(rng, 200_000), "en"),
        (5, "again " * 200_000, "en"),
    ]
    rows += [
        (6, f"{repeated} {random_text(rng, 42)} {repeated}", "en"),
        (7, f"{repeated} {random_text(rng, 41)} {repeated}", "en"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, DOCUMENTS, rows), "kept", "content", "stratum", "words", "n_words"
    )
    labels_df = add_conflicting_columns(
        table(spark, LABELS, [(None, 1), (2, None), (2, 1), (2, 0), (4, 7)]),
        "content",
        "count",
    )
    filtered_df = quality.filter_by_quality(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns and values(filtered_df, "doc_id") == [
        None,
        2,
        2,
        4,
        6,
    ]


def test_handles_empty_tables(spark):
    assert quality.evaluate_quality(
        table(spark, DOCUMENTS, []), table(spark, LABELS, [(1, 1)])
    ).isEmpty()
    single_doc_df = table(spark, DOCUMENTS, [(1, random_text(Random(5), 20), "en")])
    assert values(
        quality.evaluate_quality(single_doc_df, table(spark, LABELS, [])),
        "kept",
        "tolerance",
    ) == [(True, None)]
