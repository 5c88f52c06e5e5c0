"""NumPy utilities for batches of texts whose words are represented as 64-bit hashes."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants: the increment and the (shift, multiplier) pair for each mixing round.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_ROUNDS = (
    (30, np.uint64(0xBF58476D1CE4E5B9)),
    (27, np.uint64(0x94D049BB133111EB)),
)

_LEADING_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """Flattened word hashes for a batch of texts. Text ``i`` corresponds to ``hashes[offsets[i]:offsets[i + 1]]``."""

    texts: pa.Array
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize non-null texts on ASCII whitespace (space, tab, LF, VT, FF and CR) and hash each word."""
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " " * 8)
        _, byte_offsets, data_buffer = padded.buffers()
        byte_offsets = np.frombuffer(byte_offsets, np.int32, len(texts) + 1)
        data = np.frombuffer(data_buffer, np.uint8, byte_offsets[-1])
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            texts,
            _hash_bytes(data, starts, ends - starts),
            np.searchsorted(starts, byte_offsets),
        )

    @property
    def spellings(self) -> pa.Array:
        tokens = pc.ascii_split_whitespace(self.texts).flatten()
        return tokens.filter(pc.not_equal(tokens, ""))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start index of every ``width``-word n-gram that does not cross a text boundary."""
        starts = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return hash_columns(sliding_windows(self.hashes, width))[starts], starts


def hash_columns(columns: Sequence[np.ndarray] | np.ndarray) -> np.ndarray:
    """Combine equal-length unsigned columns into one well-mixed hash per row. Column order matters."""
    result = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        result += column
        result += _SPLITMIX_INCREMENT
        for shift, multiplier in _SPLITMIX_ROUNDS:
            result ^= result >> shift
            result *= multiplier
        result ^= result >> 31
    return result


def stable_argsort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort unsigned keys, and the sorted keys.

    Sorting values is several times faster than an argsort, so each index is packed into the low bits of its key.
    A second sort fixes the rare keys that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed_keys = keys << min(64 - int(keys.max(initial=0)).bit_length(), 63)
    packed_keys &= ~index_mask
    packed_keys |= np.arange(len(keys), dtype=np.uint64)
    packed_keys.sort()
    order = (packed_keys & index_mask).view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        correction = np.argsort(sorted_keys, kind="stable")
        return order[correction], sorted_keys[correction]
    return order, sorted_keys


def unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique unsigned keys, and the index of each input key in that array."""
    order, sorted_keys = stable_argsort(keys)
    starts = run_starts(sorted_keys)
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.repeat(
        np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(keys))
    )
    return sorted_keys[starts], inverse


def sliding_windows(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return all sliding windows of size ``width``, as one column per position in the window."""
    num_windows = max(len(values) - width + 1, 0)
    return [values[offset : offset + num_windows] for offset in range(width)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer array. Unsigned sums wrap on overflow, and empty segments sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate((np.zeros(1, prefix_sums.dtype), prefix_sums))[offsets]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _hash_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks. ``data`` needs at least seven bytes of padding after the last range."""
    chunks = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return hash_columns(
            [
                remaining.view(np.uint64),
                chunks[positions] & _LEADING_BYTE_MASKS.take(remaining, mode="clip"),
            ]
        )

    hashes = hash_chunks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_indices] - 1) // 8
    chunk_offsets = 8 * concat_ranges(np.ones_like(long_indices), extra_chunk_counts)
    range_indices = np.repeat(long_indices, extra_chunk_counts)
    hashes[long_indices] += segment_sums(
        hash_chunks(
            starts[range_indices] + chunk_offsets,
            lengths[range_indices] - chunk_offsets,
        ),
        lengths_to_offsets(extra_chunk_counts),
    )
    return hashes
