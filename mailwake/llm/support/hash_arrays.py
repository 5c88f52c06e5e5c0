"""A read-only map from 64-bit hashes to a few integers, stored as sorted arrays that workers memory-map.

The high 32 bits of a hash select a shard and a small bucket within it. Only the low 32 bits are stored, sorted within
each bucket, alongside a dictionary code for the entry's values. Each entry takes five to seven bytes, a lookup touches
three pages, and the false positive rate is about 1 in 250 million. An ``exact`` map stores full hashes instead.
"""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from mailwake.llm.support.arrays import (
    to_list_array,
    unique_with_inverse,
    hash_columns,
    lengths_to_offsets,
    run_starts,
    stable_argsort,
)
from mailwake.llm.support.packed import hash_to_partition
from mailwake.llm.support.tasks import is_mounted, open_file, publish_file

_ENTRIES_PER_BUCKET = 16
# The OS limits memory mappings per process. Shards beyond this cache size are remapped on each access.
_MAX_KEPT_MAPPED = 8192


@dataclass(frozen=True)
class HashArrays:
    """A sharded hash map stored in ``path``. The directory name must be unique among the application's maps."""

    path: str
    shards: int
    fields: int
    exact: bool = False
    is_distributed: bool = False
    _mapped: dict[int, tuple[np.ndarray, ...]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def for_lookups(self, spark: SparkSession) -> "HashArrays":
        """Make the completed map available to workers. Unless its storage is mounted, each executor fetches it once."""
        if is_mounted(self.path):
            return self
        spark.sparkContext.addFile(self.path, recursive=True)
        return replace(self, is_distributed=True)

    def write_shard(self, shard: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Write all of a shard's keys from within a task. ``keys`` must be unique; ``values`` has one row per field."""
        bucket_count = len(keys) // _ENTRIES_PER_BUCKET + 1
        buckets = self._bucket_of(keys, bucket_count)
        fingerprints = keys if self.exact else keys.astype(np.uint32)
        order, _ = stable_argsort(
            keys if self.exact else (buckets << 32 | fingerprints).view(np.uint64)
        )
        unique_value_hashes, codes = unique_with_inverse(hash_columns(values))
        index_by_code = np.empty(len(unique_value_hashes), np.int64)
        index_by_code[codes] = np.arange(len(keys))
        arrays = {
            "bucket_starts": lengths_to_offsets(
                np.bincount(buckets, minlength=bucket_count)
            ).astype(np.int32),
            "tails": fingerprints[order],
            "codes": codes.astype(np.min_scalar_type(len(unique_value_hashes)))[order],
            "values": values[:, index_by_code]
            .ravel()
            .astype(np.min_scalar_type(values.max(initial=0))),
        }
        batch = pa.record_batch(
            {
                name: to_list_array(array, np.array([0, len(array)]))
                for name, array in arrays.items()
            }
        )
        with publish_file(self._file(shard)) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write(batch)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the values for each key, with one row per field. Missing keys return zeros."""
        unique_keys, inverse = unique_with_inverse(keys)
        shard_ids = hash_to_partition(unique_keys, self.shards)
        starts = run_starts(shard_ids).tolist()
        result = np.zeros((self.fields, len(unique_keys)), np.uint64)
        for start, end in zip(starts, [*starts[1:], len(unique_keys)]):
            result[:, start:end] = self._search(
                shard_ids[start], unique_keys[start:end]
            )
        return result.take(inverse, axis=1)

    def tally(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct values, with one row per field, and the number of keys that map to each."""
        _, _, codes, values = self._open(shard)
        return values, np.bincount(codes, minlength=values.shape[1])

    def _search(self, shard: int, keys: np.ndarray) -> np.ndarray | int:
        """Look up keys in one shard with a vectorized binary search of their buckets."""
        bucket_starts, fingerprints, codes, values = self._open(shard)
        if not len(fingerprints):
            return 0
        buckets = self._bucket_of(keys, len(bucket_starts) - 1)
        targets = keys.astype(fingerprints.dtype)
        low = bucket_starts[buckets].astype(np.int64)
        high = bucket_starts[buckets + 1].astype(np.int64) - 1
        for exponent in reversed(range(int((high - low).max()).bit_length())):
            probe = low + (1 << exponent)
            low += (
                (probe <= high) & (fingerprints.take(probe, mode="clip") <= targets)
            ) * (1 << exponent)
        is_match = (low <= high) & (fingerprints.take(low, mode="clip") == targets)
        return values.take(codes.take(low, mode="clip"), axis=1) * is_match

    def _bucket_of(self, keys: np.ndarray, bucket_count: int) -> np.ndarray:
        return hash_to_partition(
            ((keys >> 32) * np.uint64(self.shards)) << 32, bucket_count
        )

    def _open(self, shard: int) -> tuple[np.ndarray, ...]:
        if shard in self._mapped:
            return self._mapped[shard]
        with open_file(self._file(shard), mapped=True) as file:
            *arrays, values = (
                column.values.to_numpy()
                for column in pa.ipc.open_file(file).get_batch(0).columns
            )
        shard_arrays = *arrays, values.reshape(self.fields, -1)
        if is_mounted(self._file(shard)) and len(self._mapped) < _MAX_KEPT_MAPPED:
            self._mapped[shard] = shard_arrays
        return shard_arrays

    def _file(self, shard: int) -> str:
        directory = (
            SparkFiles.get(self.path.rpartition("/")[2])
            if self.is_distributed
            else self.path
        )
        return f"{directory}/shard-{shard:06}.arrow"
