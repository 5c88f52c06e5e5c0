"""Two corpus passes: one aggregates labeler votes, the other detects or redacts PII spans. Neither shuffles the text."""

from collections import Counter
from functools import partial
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode_outer, lit, make_valid_utf8

from mailwake.llm.pii.labelers import Gazetteers, extract_evidence
from mailwake.llm.pii.spans import KINDS, find_spans
from mailwake.llm.pii.weak_supervision import EVIDENCE_WIDTH, SpanClassifier
from mailwake.llm.support.steps import sanitize_text
from mailwake.llm.support.tasks import map_batches, with_batch_columns

DEFAULT_THRESHOLD = 0.6

_FINDINGS_SCHEMA = "personal_data array<struct<kind: string, start: long, end: long, is_base: boolean, probability: double>>"
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "is_base": pa.bool_(),
        "probability": pa.float64(),
    }
)


def train_classifier(
    documents: DataFrame, gazetteers: Gazetteers = Gazetteers()
) -> SpanClassifier:
    """Train a span classifier on the labeler votes for all candidate spans in the full ``text`` of each document.

    If there are no candidates, all labelers are weighted equally. Null and empty texts have no spans, duplicate rows
    are counted each time, and other columns are not read.
    """
    texts = documents.select(sanitize_text("text").alias("text"))
    batch_counts = map_batches(
        texts,
        partial(_count_evidence_patterns, gazetteers),
        "evidence array<byte>, count long",
    )
    pattern_counts = (
        batch_counts.groupBy("evidence").agg(F.sum("count").alias("count")).toArrow()
    )
    evidence = (
        pattern_counts["evidence"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, EVIDENCE_WIDTH)
    )
    sort_order = np.lexsort(evidence.T)
    return SpanClassifier.fit(
        evidence[sort_order], pattern_counts["count"].to_numpy()[sort_order], gazetteers
    )


def find_personal_data(
    documents: DataFrame,
    classifier: SpanClassifier,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add a ``personal_data`` column with the PII spans in the full ``text``, sorted by start offset and then by kind.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and the classifier's
    ``probability``. Base spans (``is_base``) are always included. Any other span is included if it meets the threshold
    and is not fully covered by base or higher-probability spans. Null and empty texts have no spans. All rows are
    kept, and an existing ``personal_data`` column is replaced.
    """

    def detect_batch(texts: pa.Array) -> pa.RecordBatch:
        findings = map(partial(_detect_in_text, classifier, threshold), texts.tolist())
        return pa.record_batch(
            {"personal_data": pa.array(list(findings), pa.list_(_FINDING_ARROW_TYPE))}
        )

    return with_batch_columns(
        documents, detect_batch, _FINDINGS_SCHEMA, sanitize_text("text")
    )


def redact(
    documents: DataFrame,
    classifier: SpanClassifier,
    threshold: float = DEFAULT_THRESHOLD,
    secrets: Column | None = None,
) -> DataFrame:
    """Replace the spans that :func:`find_personal_data` detects in ``text`` with tags such as ``<EMAIL>``.

    ``secrets`` is an array of additional spans, each with a ``start`` and an ``end``, to replace with ``<SECRET>``.
    Overlapping spans are merged and use the first span's tag. Null texts stay null, and other columns are unchanged.
    """

    def redact_text(text: str, secret_spans: list[dict]) -> str:
        spans = [
            *_detect_in_text(classifier, threshold, text),
            *(("secret", span["start"], span["end"]) for span in secret_spans),
        ]
        parts, offset = [], 0
        for kind, start, end, *_ in sorted(spans, key=itemgetter(1)):
            if start >= offset:
                parts += (text[offset:start], f"<{kind.upper()}>")
            offset = max(offset, end)
        return "".join((*parts, text[offset:]))

    def redact_batch(texts: pa.Array, secret_spans: pa.Array) -> pa.RecordBatch:
        redacted = [
            text and redact_text(text, spans or [])
            for text, spans in zip(texts.tolist(), secret_spans.tolist())
        ]
        return pa.record_batch({"text": pa.array(redacted, pa.string())})

    # Spark cannot plan a Python UDF whose argument has nested lambdas, so use a generator to turn it into a column first.
    temp_col = f"_{uuid4().hex}"
    with_secrets = documents.withColumn(temp_col, explode_outer(array(lit(secrets))))
    return with_batch_columns(
        with_secrets,
        redact_batch,
        "text string",
        make_valid_utf8("text"),
        col(temp_col),
    ).drop(temp_col)


def _count_evidence_patterns(
    gazetteers: Gazetteers, batch: pa.RecordBatch
) -> pa.RecordBatch:
    pattern_counts = Counter()
    for text in batch["text"].tolist():
        base_spans, loose_spans = find_spans(text)
        pattern_counts.update(
            extract_evidence(text, base_spans + loose_spans, gazetteers)
        )
    counts = pa.array(pattern_counts.values(), pa.int64())
    return pa.record_batch(
        {
            "evidence": pa.array(list(pattern_counts), pa.list_(pa.int8())),
            "count": counts,
        }
    )


def _detect_in_text(
    classifier: SpanClassifier, threshold: float, text: str
) -> list[tuple]:
    base_spans, loose_spans = find_spans(text)
    if not (spans := base_spans + loose_spans):
        return []
    probs = classifier.probabilities(
        np.array(list(extract_evidence(text, spans, classifier.gazetteers)))
    ).tolist()
    scored_spans = [
        (*span, index < len(base_spans), prob)
        for index, (span, prob) in enumerate(zip(spans, probs))
    ]
    covered, findings = np.zeros(len(text), bool), []
    for kind, start, end, is_base, prob in sorted(
        scored_spans, key=lambda finding: finding[3:], reverse=True
    ):
        if is_base or prob >= threshold and not covered[start:end].all():
            covered[start:end] = True
            findings.append((kind, start, end, is_base, prob))
    return sorted(
        findings, key=lambda finding: (finding[1], KINDS.index(finding[0]), finding[2])
    )
