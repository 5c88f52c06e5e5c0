"""Smith-Waterman local alignment of two word sequences in linear space."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Scores for an exact word match, a stem match, a mismatch, and a gap (insertion or deletion).
MATCH, SAME_STEM, MISMATCH, GAP = 2, 1, -1, -1
STEM_CHARS = 5


class Alignment(NamedTuple):
    """The best alignment score and its span in the passage; ``end`` is exclusive."""

    score: int
    start: int
    end: int


def align(
    item: Sequence[str], passage: Sequence[str], min_score: int = 1
) -> Alignment | None:
    """Return the best local alignment, or None if below ``min_score``. Ties go to the earliest, shortest span."""
    vocab: dict[str, int] = {}
    item_ids, passage_ids = (
        np.array(
            [
                [
                    vocab.setdefault(term, len(vocab))
                    for term in (word, word[:STEM_CHARS])
                ]
                for word in words
            ]
        )
        for words in (item, passage)
    )
    score, item_end, end = (
        _find_best_cell(item_ids, passage_ids) if item and passage else (0, 0, 0)
    )
    if score < max(min_score, 1):
        return None
    _, _, length = _find_best_cell(item_ids[:item_end][::-1], passage_ids[:end][::-1])
    return Alignment(score, end - length, end)


def compute_alignment_scores(
    items: pa.Array, passages: pa.Array, min_score: np.ndarray | int = 1
) -> np.ndarray:
    """Return the best local alignment score for each pair of texts. Words must be separated by single spaces.

    Pairs that share too few stems to reach ``min_score`` are pruned and score 0. Pairs with similar matrix shapes are
    scored in one vectorized batch, which is much faster than calling :func:`align` on each.
    """
    texts = pc.split_pattern(pa.concat_arrays([items, passages]), " ")
    encoded = texts.flatten().dictionary_encode()
    words = encoded.indices.to_numpy()
    stems = (
        pc.utf8_slice_codeunits(encoded.dictionary, 0, STEM_CHARS)
        .dictionary_encode()
        .indices.to_numpy()[words]
    )
    offsets = texts.offsets.to_numpy()
    (item_starts, passage_starts), (heights, widths) = offsets[:-1].reshape(
        2, -1
    ), np.diff(offsets).reshape(2, -1)
    pair_ids = np.repeat(np.tile(np.arange(len(items)), 2), np.diff(offsets))
    item_keys, passage_keys = np.split(pair_ids << 32 | stems, [offsets[len(items)]])
    shared_counts = np.bincount(
        item_keys[np.isin(item_keys, passage_keys)] >> 32, minlength=len(items)
    )
    is_candidate = (MATCH * shared_counts >= min_score) & (
        pc.binary_length(items).to_numpy() > 0
    )
    width_buckets = np.frexp(widths)[1]
    scores = np.zeros(len(items), np.int64)
    for height, width_bucket in set(
        zip(heights[is_candidate], width_buckets[is_candidate])
    ):
        pairs = np.flatnonzero(
            is_candidate & (heights == height) & (width_buckets == width_bucket)
        )
        columns = np.arange(widths[pairs].max())[:, None]
        padded_words, padded_stems = (
            np.where(
                columns < widths[pairs],
                ids.take(passage_starts[pairs] + columns, mode="clip"),
                -1,
            )
            for ids in (words, stems)
        )
        gap_offsets = (-GAP * columns).astype(np.int32)
        row, best = np.zeros((2, len(columns) + 1, len(pairs)), np.int32)
        for positions in item_starts[pairs] + np.arange(height)[:, None]:
            diagonal = row[:-1] + MISMATCH
            diagonal += (padded_stems == stems[positions]) * np.int8(
                SAME_STEM - MISMATCH
            )
            diagonal += (padded_words == words[positions]) * np.int8(MATCH - SAME_STEM)
            from_above = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
            row[1:] = np.maximum.accumulate(from_above + gap_offsets) - gap_offsets
            np.maximum(best, row, out=best)
        scores[pairs] = best.max(axis=0)
    return scores


def _find_best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the highest score in the scoring matrix, with its row and column.

    Each row is vectorized: with a linear gap penalty, horizontal gaps reduce to a cumulative maximum once each column
    is offset by its accumulated penalty.
    """
    words, stems = passage.T
    gap_offsets = -GAP * np.arange(1, len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_index, (word, stem) in enumerate(item.tolist(), start=1):
        match_scores = np.where(
            words == word, MATCH, np.where(stems == stem, SAME_STEM, MISMATCH)
        )
        from_above = np.maximum(np.maximum(row[:-1] + match_scores, row[1:] + GAP), 0)
        row[1:] = np.maximum.accumulate(from_above + gap_offsets) - gap_offsets
        if row[column := int(row.argmax())] > best[0]:
            best = (int(row[column]), row_index, column)
    return best
