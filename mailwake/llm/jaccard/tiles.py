"""Verify the candidate pairs in a *tile* (a pair of blocks of sets) within a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from mailwake.llm.jaccard.signatures import Scheme
from mailwake.llm.support.arrays import lengths_to_offsets, concat_ranges, segment_sums

LINK_SCHEMA = "left_id long, right_id long, intersection_size long, union_size long"


def verify_tiles(
    scheme: Scheme, spanning: bool, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the similar pairs between each row's ``left`` and ``right`` sets, or within ``left`` if ``right`` is null.

    Sets with the same ``label`` are already connected and are not compared. With ``spanning``, each match merges two
    labels, so the output is a spanning forest with fewer pairs than the tile has sets.
    """
    link_arrays = [
        links
        for left, right in zip(tiles["left"], tiles["right"])
        for links in _find_similar_pairs(scheme, spanning, left.values, right.values)
    ]
    names = [field.split()[0] for field in LINK_SCHEMA.split(",")]
    return pa.record_batch(
        list(np.hstack([np.empty((len(names), 0), np.int64), *link_arrays])), names
    )


def _find_similar_pairs(
    scheme: Scheme, spanning: bool, left: pa.StructArray, right: pa.StructArray | None
) -> Iterator[np.ndarray]:
    sets = left if right is None else pa.concat_arrays([left, right])
    ids, sizes, labels, n_short = (
        sets.field(name).to_numpy().copy()
        for name in ("doc_id", "size", "label", "n_short")
    )
    tokens = _DenseIdLists(sets.field("tokens"))
    signatures = _DenseIdLists(sets.field("signatures"))
    for i in range(len(left)):
        candidates = np.arange(i + 1 if right is None else len(left), len(sets))
        max_overlap = np.minimum(tokens.lengths[i], tokens.lengths[candidates])
        candidates = candidates[
            (labels[candidates] != labels[i])
            & scheme.is_similar(max_overlap, sizes[i], sizes[candidates])
        ]
        if not len(candidates):
            continue
        larger = candidates[sizes[candidates] >= sizes[i]]
        smaller = candidates[sizes[candidates] < sizes[i]]
        candidates = np.concatenate(
            [
                larger[
                    signatures.in_common(
                        i, n_short[i], larger, signatures.lengths[larger]
                    )
                    > 0
                ],
                smaller[
                    signatures.in_common(
                        i, signatures.lengths[i], smaller, n_short[smaller]
                    )
                    > 0
                ],
            ]
        )
        overlap = tokens.in_common(
            i, tokens.lengths[i], candidates, tokens.lengths[candidates]
        )
        matches = np.flatnonzero(
            scheme.is_similar(overlap, sizes[i], sizes[candidates])
        )
        if spanning:
            merged_labels, first_indices = np.unique(
                labels[candidates[matches]], return_index=True
            )
            labels[np.isin(labels, merged_labels)] = labels[i]
            matches = matches[first_indices]
        candidates = candidates[matches]
        overlap = overlap[matches]
        pair_ids = np.minimum(ids[i], ids[candidates]), np.maximum(
            ids[i], ids[candidates]
        )
        yield np.stack([*pair_ids, overlap, sizes[i] + sizes[candidates] - overlap])


class _DenseIdLists:
    """Lists of hashes, dictionary-encoded as dense ids so that a membership test is one boolean array lookup."""

    def __init__(self, lists: pa.ListArray):
        distinct, self.codes = np.unique(
            lists.flatten().to_numpy(), return_inverse=True
        )
        self.lengths = lists.value_lengths().to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.lengths)
        self.flags = np.zeros(len(distinct), bool)

    def in_common(
        self, index: int, length: int, other_indices: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Count the overlap of list ``index``'s first ``length`` entries with each other list's first ``lengths``."""
        query_codes = self.codes[self.starts[index] :][:length]
        self.flags[query_codes] = True
        counts = segment_sums(
            self.flags[self.codes[concat_ranges(self.starts[other_indices], lengths)]],
            lengths_to_offsets(lengths),
        )
        self.flags[query_codes] = False
        return counts
