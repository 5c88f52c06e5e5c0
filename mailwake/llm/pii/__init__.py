"""PII detection and redaction using fixed patterns and a span classifier trained on the corpus by weak supervision."""

from mailwake.llm.pii.detection import find_personal_data, redact, train_classifier
from mailwake.llm.pii.labelers import Gazetteers
from mailwake.llm.pii.spans import BASE_KINDS
from mailwake.llm.pii.weak_supervision import SpanClassifier

__all__ = [
    "BASE_KINDS",
    "Gazetteers",
    "SpanClassifier",
    "find_personal_data",
    "redact",
    "train_classifier",
]
