"""A Bloom filter, built with Spark and probed with NumPy, for prefiltering a scan before a join.

It is capped at ``MAX_WORDS`` 64-bit words, so it can always be broadcast. More keys only raise the false positive rate.
"""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

MAX_WORDS = 1 << 21
_WORDS_PER_KEY = 16
_PROBE_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 32


def build_sieve(df: DataFrame, column: str) -> Broadcast:
    """Build and broadcast a Bloom filter over a column of well-mixed 64-bit hashes."""
    num_words = min(df.count() * _WORDS_PER_KEY + 1, MAX_WORDS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
        for shift in _PROBE_SHIFTS
    )
    nonzero_words = (
        df.groupBy(shiftrightunsigned(column, _WORD_SHIFT) % num_words)
        .agg(bit_or(expr(mask_expr)))
        .toArrow()
    )
    words = np.zeros(num_words, np.uint64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy().view(np.uint64)
    return df.sparkSession.sparkContext.broadcast(words)


def may_contain(bloom_filter: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    words = bloom_filter.value[
        ((hashes >> _WORD_SHIFT) % np.uint64(len(bloom_filter.value))).view(np.int64)
    ]
    candidates = np.flatnonzero(words)
    for shift in _PROBE_SHIFTS:
        candidates = candidates[
            (words[candidates] >> ((hashes[candidates] >> shift) & 63)) & 1 == 1
        ]
    return candidates
