"""Exact Jaccard similarity join on word shingles, using prefix filtering with token combinations."""

from mailwake.llm.jaccard.join import (
    keep_one_per_class,
    near_duplicate_classes,
    similar_pairs,
)
from mailwake.llm.jaccard.signatures import Scheme

__all__ = ["Scheme", "keep_one_per_class", "near_duplicate_classes", "similar_pairs"]
