"""Audit what each filter in a cleaning pipeline removes, for every possible filter order.

An earlier filter is credited with documents that later filters would also have removed. A document's outcome under any
order depends only on the set of filters it fails, so the corpus is scanned once and aggregated to one count per set of
failed filters.
"""

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    regexp_count,
    sha2,
    struct,
    unhex,
    when,
)

from mailwake.llm.support.steps import store, sanitize_text
from mailwake.llm.term_matrix import build_matrix
from mailwake.operators.joins import lookup
from mailwake.scratch import frees_scratch
from mailwake.session import nested_literal

# The five standard filters: too short, repetitive, excessive uppercase, markup, and duplicate of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
MARKUP_PATTERN = "[#$%&*|]"

# Seven filters already produce 5,040 permutations.
MAX_FILTERS = 7


@frees_scratch
def standard_failures(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and ``source``, with a failure flag for each filter from ``A`` to ``E``.

    ``A`` and ``B`` are computed from the document-term matrix. ``E`` fails a document if one with a smaller id has the
    same text, even if that one is itself filtered out. Null text is treated as empty, and texts are never truncated.
    Identical rows are preserved and not flagged as duplicates of each other, and a null id is neither smaller nor
    larger than any other. Other columns are ignored, and empty input produces empty output.
    """
    text = sanitize_text("text")
    label = struct(
        "doc_id",
        "source",
        unhex(sha2(text, 256)).alias("digest"),
        _exceeds_percent(
            regexp_count(text, lit("[A-Z]")), MAX_CAPITALS_PERCENT, length(text)
        ).alias("C"),
        text.rlike(MARKUP_PATTERN).alias("D"),
    )
    totals = build_matrix(docs, label).row_totals()
    word_count = col("row_sum")
    is_repetitive = _exceeds_percent(
        word_count - col("nonzeros"), 100 - MIN_DISTINCT_PERCENT, word_count
    )
    flags = store(
        totals.select(
            "label.*", (word_count < MIN_WORDS).alias("A"), is_repetitive.alias("B")
        )
    )
    digest_stats = flags.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    is_duplicate = coalesce(col("doc_id") > col("first_id"), lit(False))
    with_first_id = lookup(flags, digest_stats.filter("copies > 1"), "digest", "left")
    return with_first_id.withColumn("E", is_duplicate).select(
        "doc_id", "source", *FILTERS
    )


def audit_filter_orders(
    failures: DataFrame, labels: DataFrame, filters: Sequence[str] = FILTERS
) -> DataFrame:
    """Return one row of metrics per ``part`` (source), ``filter_order`` and ``step``, including all-zero rows.

    ``failures`` has ``doc_id``, ``source`` and a Boolean column for each filter. Each output row names the ``filter``
    applied at that step and has these document counts:

    - ``kept`` after this step, and ``removed`` by it;
    - ``redundant``: fail this filter, but were removed earlier;
    - ``unique_fails``: fail only this filter;
    - ``good_lost`` and ``toxic_lost``: removed at this step and labelled ``quality`` 1 or ``toxic`` 1, respectively;
    - ``shapley``: removed by this filter, summed over all orders. Divide by the number of orders for the Shapley value.

    A null source maps to the part ``''``, and a null flag counts as a pass. Duplicate rows are each counted. A document
    has a label if any row of ``labels`` assigns it to that id; null ids are unlabelled. Other columns are ignored, and
    empty input produces empty output.
    """
    if not 0 < len(set(filters)) == len(filters) <= MAX_FILTERS:
        raise ValueError(f"name from 1 to {MAX_FILTERS} different filters")
    doc_labels = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    failure_mask = sum(
        when(col(name), 1 << index).otherwise(0) for index, name in enumerate(filters)
    )
    mask_counts = (
        failures.select(
            "doc_id",
            coalesce("source", lit("")).alias("part"),
            failure_mask.alias("failed"),
        )
        .join(doc_labels, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(
            F.count("*").alias("docs"),
            count_if("good").alias("good"),
            count_if("toxic").alias("toxic"),
        )
    )
    fails_current, fails_earlier = (
        col("failed").bitwiseAND(col(name)) != 0 for name in ("own", "earlier")
    )

    def sum_if(condition: Column, count_col: str = "docs") -> Column:
        return F.sum(when(condition, col(count_col)).otherwise(0))

    steps = mask_counts.select("*", inline(_enumerate_filter_steps(filters))).groupBy(
        "part", "filter_order", "step", "filter"
    )
    metrics = steps.agg(
        sum_if(~fails_current & ~fails_earlier).alias("kept"),
        sum_if(fails_current & ~fails_earlier).alias("removed"),
        sum_if(fails_current & fails_earlier).alias("redundant"),
        sum_if(col("failed") == col("own")).alias("unique_fails"),
        sum_if(fails_current & ~fails_earlier, "good").alias("good_lost"),
        sum_if(fails_current & ~fails_earlier, "toxic").alias("toxic_lost"),
    )
    return metrics.withColumn(
        "shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))
    )


def _exceeds_percent(count: Column, percent: int, total: Column) -> Column:
    return count.cast("long") * 100 > total.cast("long") * percent


def _enumerate_filter_steps(filters: Sequence[str]) -> Column:
    """Build an array of every step in every order, with bitmasks for its ``own`` filter and the ``earlier`` ones."""
    bits = {name: 1 << index for index, name in enumerate(filters)}
    separator = "" if all(len(name) == 1 for name in filters) else ","
    steps = [
        {
            "filter_order": separator.join(order),
            "step": index + 1,
            "filter": name,
            "own": bits[name],
            "earlier": sum(map(bits.get, order[:index])),
        }
        for order in permutations(filters)
        for index, name in enumerate(order)
    ]
    return nested_literal(
        steps,
        "array<struct<filter_order: string, step: int, filter: string, own: int, earlier: int>>",
    )
