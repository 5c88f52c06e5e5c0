"""Prefix signatures made of single tokens where tokens are rare, and of combinations where they are frequent.

The method is that of Wang and others, "Local Similarity Search for Unstructured Text" (2016). A set's tokens are
ordered from rare to frequent. Tokens of class ``k`` are dealt into groups by hash, and any ``k`` of one group make a
signature. To spoil all signatures of a group of ``n``, a partner must lack ``n - k + 1`` of them. The prefix is
extended until that adds up to more tokens than a similar set can lack, so similar sets always share a signature.
"""

from dataclasses import dataclass

import numpy as np

from mailwake.llm.support.arrays import concat_ranges, run_starts


@dataclass(frozen=True)
class Scheme:
    """Sets of ``width``-word shingles link when their intersection is at least ``percent`` of their union.

    A token in more sets than the first ``k`` of ``class_limits`` is of class ``k + 1``. The limits affect speed only.
    """

    width: int = 5
    percent: int = 80
    class_limits: tuple[int, ...] = (32, 8192)

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def is_similar(self, intersection, size, other_size):
        """The test for a link, on numbers, arrays or columns."""
        return 100 * intersection >= self.percent * (size + other_size - intersection)

    def signatures(
        self, tokens: np.ndarray, frequencies: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The *short* prefix's signatures, which meet any partner at least as large, and the rest of the long one's.

        ``tokens`` are those of the set's ``size`` that other sets have too, in the order that all sets share.
        """
        smallest_partner = -(-self.percent * size // 100)
        overlap_with_larger = -(-2 * self.percent * size // (100 + self.percent))
        short, long = [], []
        # Groups grow in number with the set, to stay small. Two sets meet at the level of the smaller.
        for level in range(smallest_partner.bit_length() - 1, size.bit_length()):
            classes, order, earlier = self._grouped(tokens, frequencies, 1 << level)
            covers = np.empty(len(tokens), bool)
            covers[order] = earlier >= classes[order] - 1
            cover_before = size - len(tokens) + np.cumsum(covers) - covers
            chosen = cover_before[order] <= size - smallest_partner
            prefix = order[chosen]
            sums, lasts = _hash_token_combinations(
                tokens[prefix], classes[prefix], earlier[chosen]
            )
            long.append(sums)
            short = sums[cover_before[prefix[lasts]] <= size - overlap_with_larger]
        return short, np.setdiff1d(np.concatenate(long), short)

    def _grouped(
        self, tokens: np.ndarray, frequencies: np.ndarray, level_size: int
    ) -> tuple[np.ndarray, ...]:
        """Each token's class, the order that brings groups together, and how many of its group precede each there."""
        overlap = -(-self.percent * level_size // 100)
        lost_per_group = sum(range(len(self.class_limits) + 1))
        group_count = min(
            max((level_size - overlap) // 2, 1), (overlap - 1) // max(lost_per_group, 1)
        )
        classes = 1 + np.searchsorted(
            self.class_limits if group_count else (), frequencies
        )
        groups = classes * group_count + (tokens % np.uint64(max(group_count, 1))).view(
            np.int64
        )
        order = np.argsort(groups, kind="stable")
        starts = run_starts(groups[order])
        return (
            classes,
            order,
            concat_ranges(np.zeros_like(starts), np.diff(starts, append=len(tokens))),
        )


def _hash_token_combinations(
    tokens: np.ndarray, classes: np.ndarray, earlier: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The sum of every combination within a group, and the position of its last token."""
    lasts = cursor = np.arange(len(tokens))
    sums = tokens
    for taken in range(1, classes.max(initial=1)):
        growing = classes[lasts] > taken
        choices = np.where(growing, earlier[cursor], 1)
        cursor = concat_ranges(np.where(growing, cursor - choices, cursor), choices)
        sums = np.repeat(sums, choices) + tokens[cursor] * np.repeat(growing, choices)
        lasts = np.repeat(lasts, choices)
    return sums, lasts
