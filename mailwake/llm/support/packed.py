"""Shuffle one small record per word of a corpus without the overhead of one Spark row per word.

Records are unsigned integers in an array with one row per field. Each task sorts its records by target partition and
sends one compressed block to each, about a third of the size of the same records as Spark rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mailwake.llm.support.arrays import run_starts, stable_argsort
from mailwake.session import ship_library

BLOCK_SCHEMA = "part long, block binary"
RECORDS_PER_PARTITION = 800_000


def estimate_num_partitions(spark: SparkSession, num_records: int) -> int:
    """Return enough partitions for each to fit in worker memory, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, -(-num_records // RECORDS_PER_PARTITION)
    )


def hash_to_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map each hash to one of ``num_partitions`` equal-width hash ranges."""
    return (((hashes >> 32) * np.uint64(num_partitions)) >> 32).view(np.int64)


@dataclass(frozen=True)
class Exchange:
    """A multi-stage shuffle that range-partitions records by the hash ``route(records)``.

    A task writes to at most ``fan_out`` destinations, so blocks stay large regardless of the partition count. Records
    reach their partition in about ``log(parts, fan_out)`` hops. Routing depends only on the record and its source
    partition, so it is deterministic across task retries.
    """

    fields: int
    parts: int
    route: Callable[[np.ndarray], np.ndarray]
    fan_out: int = 512

    def send(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack records into rows of ``BLOCK_SCHEMA``. Must be called within a task."""
        return self._hop(
            records, self._spans()[0], spread=TaskContext.get().partitionId()
        )

    def receive(
        self,
        blocks: DataFrame,
        reduce_fn: Callable[[int, np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle the blocks and call ``reduce_fn`` with the id and records of every partition, even empty ones."""
        ship_library(blocks.sparkSession)
        for span in self._spans()[1:]:
            blocks = self._by_part(
                blocks,
                lambda partition_id, records, span=span: self._hop(
                    records, span, partition_id
                ),
                BLOCK_SCHEMA,
            )
        placeholder_blocks = blocks.sparkSession.range(self.parts).select(
            "id", lit(b"")
        )
        return self._by_part(blocks.union(placeholder_blocks), reduce_fn, schema)

    def _spans(self) -> list[int]:
        """Return, for each hop, the number of adjacent partitions a record may be in after that hop."""
        spans = [1]
        while spans[0] * self.fan_out < self.parts:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _hop(self, records: np.ndarray, span: int, spread: int) -> pa.RecordBatch:
        group_ids = hash_to_partition(self.route(records), self.parts) // span
        order, _ = stable_argsort(records[0])
        order = order[
            np.argsort(
                (group_ids % self.fan_out).astype(np.uint16)[order], kind="stable"
            )
        ]
        group_ids = group_ids[order]
        starts = run_starts(group_ids)
        compressor = zstandard.ZstdCompressor(level=1)
        blocks = [
            _pack(block, compressor)
            for block in np.split(records.take(order, axis=1), starts, axis=1)[1:]
        ]
        return pa.record_batch(
            {
                "part": group_ids[starts] * span + spread % span,
                "block": pa.array(blocks, pa.binary()),
            }
        )

    def _by_part(
        self,
        blocks: DataFrame,
        reduce_fn: Callable[[int, np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        def unpack_records(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            decompressor = zstandard.ZstdDecompressor()
            chunks = [
                _unpack(block, decompressor)
                for batch in batches
                for block in batch["block"].tolist()
                if block
            ]
            return np.hstack([np.empty((self.fields, 0), np.uint64), *chunks])

        def reduce_partition(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield reduce_fn(key[0].as_py(), unpack_records(batches))

        return blocks.groupBy("part").applyInArrow(reduce_partition, schema)


def _pack(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Serialize records as the field count, each field's byte width, and separately compressed byte planes.

    The first field is delta-encoded.
    """
    records = np.array(records, "<u8", order="C")
    records[0, 1:] = np.diff(records[0])
    widths = [
        max(1, (max_value.bit_length() + 7) // 8)
        for max_value in records.max(axis=1).tolist()
    ]
    stream = compressor.compressobj(size=sum(widths) * records.shape[1])
    chunks = [bytes([len(widths), *widths])]
    for field, width in zip(records.view(np.uint8), widths):
        for byte_index in range(width):
            chunks += (
                stream.compress(field[byte_index::8].copy()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            )
    return b"".join((*chunks, stream.flush()))


def _unpack(block: bytes, decompressor: zstandard.ZstdDecompressor) -> np.ndarray:
    widths = block[1 : 1 + block[0]]
    payload = block[1 + block[0] :]
    byte_planes = np.frombuffer(decompressor.decompress(payload), np.uint8).reshape(
        sum(widths), -1
    )
    records = np.zeros((len(widths), byte_planes.shape[1]), "<u8")
    targets = (
        field[byte_index::8]
        for field, width in zip(records.view(np.uint8), widths)
        for byte_index in range(width)
    )
    for target, source in zip(targets, byte_planes):
        target[:] = source
    np.cumsum(records[0], out=records[0])
    return records
