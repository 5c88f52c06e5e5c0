"""A sparse document-term matrix, stored as a corpus-wide dictionary and row shards in CSR format.

The dictionary is a table and is never broadcast. Each shard is first built with a local vocabulary, and only its
distinct terms are joined to the dictionary to get global ids, so frequent terms do not skew the shuffle. Local
vocabularies use the dictionary's sort order, so sorting the joined ids gives the local-to-global id mapping.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, StructType

from mailwake.llm.support.arrays import to_list_array
from mailwake.llm.support.steps import store, sanitize_text
from mailwake.operators.ordering import with_global_row_number
from mailwake.scratch import frees_scratch
from mailwake.session import settings, ship_library

# Target input text size per shard. A worker needs about ten times as much memory to build it.
SHARD_BYTES = 16 << 20

_SHARD_SCHEMA = "indptr array<int>, counts array<int>, indices array<long>"
# Spark only passes counts and indices between Python tasks, which is far cheaper as packed 32-bit integers.
_LOCAL_SHARD_SCHEMA = (
    "indptr array<int>, counts binary, indices binary, terms array<string>"
)

# Each shard is a multi-megabyte row, so configure Parquet to buffer and read only one or two rows at a time.
_WIDE_ROW_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class TermMatrix:
    """Term frequencies per document.

    ``dictionary`` maps each ``term`` to a zero-based column index ``term_id``, assigned in UTF-8 order. Each row of
    ``shards`` is a CSR block: the matrix row labelled ``labels[i]`` has the values ``counts[indptr[i]:indptr[i + 1]]``,
    and the same slice of ``indices`` holds their column indices in ascending order.
    """

    dictionary: DataFrame
    shards: DataFrame

    def save(self, path: str) -> "TermMatrix":
        """Write both tables to the new directory ``path`` and return a matrix backed by the written files."""
        dictionary = store(self.dictionary, f"{path}/dictionary")
        with settings(self.shards.sparkSession, _WIDE_ROW_SETTINGS):
            return TermMatrix(dictionary, store(self.shards, f"{path}/shards"))

    def row_totals(self) -> DataFrame:
        """Return each matrix row's ``label``, ``row_sum`` (token count) and ``nonzeros`` (distinct term count)."""

        def compute_row_totals(label: Column, row_index: Column) -> Column:
            start = get("indptr", row_index)
            end = get("indptr", row_index + 1)
            values = F.slice("counts", start + 1, end - start)
            row_sum = aggregate(
                values, lit(0).cast("long"), lambda total, value: total + value
            )
            return struct(
                label.alias("label"),
                row_sum.alias("row_sum"),
                (end - start).alias("nonzeros"),
            )

        return self.shards.select(inline(transform("labels", compute_row_totals)))


def build_matrix(
    docs: DataFrame, label: Column, shard_bytes: int = SHARD_BYTES
) -> TermMatrix:
    """Build a term matrix from the ``text`` column, with one matrix row per input row, tagged with ``label``.

    Tokenization splits on ASCII whitespace and preserves case. Null or empty text produces an all-zero row, and text
    longer than ``shard_bytes`` produces an oversized shard. Duplicate rows are kept, and other columns are ignored
    unless ``label`` references them. Empty input produces an empty dictionary and no shards.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(label.alias("label"), sanitize_text("text").alias("text"))
    local_schema = StructType.fromDDL(_LOCAL_SHARD_SCHEMA).add(
        "labels", ArrayType(texts.schema["label"].dataType)
    )
    local_shards = texts.mapInArrow(
        partial(_iter_local_shards, shard_bytes), local_schema
    )
    with settings(spark, _WIDE_ROW_SETTINGS):
        local_shards = store(
            local_shards.withColumn("shard", monotonically_increasing_id())
        )
    shard_terms = local_shards.select("shard", explode("terms").alias("term"))
    dictionary = _build_vocabulary(shard_terms)
    term_ids = shard_terms.join(dictionary, "term").select(
        col("shard").alias("used_by"), "term_id"
    )
    cogrouped = (
        local_shards.drop("terms").groupBy("shard").cogroup(term_ids.groupBy("used_by"))
    )
    shards = cogrouped.applyInArrow(
        _remap_term_ids,
        StructType.fromDDL(_SHARD_SCHEMA).add(local_shards.schema["labels"]),
    )
    return TermMatrix(dictionary, shards)


@frees_scratch
def _build_vocabulary(used: DataFrame) -> DataFrame:
    return with_global_row_number(
        store(used.select("term").distinct()), ["term"], "term_id"
    )


def _iter_local_shards(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(batch.nbytes for batch in buffered) >= shard_bytes:
            yield _build_local_shard(pa.concat_batches(buffered))
            buffered.clear()
    if buffered:
        yield _build_local_shard(pa.concat_batches(buffered))


def _build_local_shard(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Build a shard whose ``indices`` refer to its local vocabulary ``terms``, sorted in UTF-8 order."""
    token_lists = pc.ascii_split_whitespace(texts["text"])
    tokens = token_lists.flatten().dictionary_encode()
    sort_order = pc.sort_indices(tokens.dictionary)
    sort_order = sort_order.filter(
        pc.not_equal(tokens.dictionary, "").take(sort_order)
    ).to_numpy()
    # The empty token is not a term. It keeps id -1, so its packed (row, term) keys are negative and dropped below.
    local_ids = np.full(len(tokens.dictionary), -1, np.int32)
    local_ids[sort_order] = np.arange(len(sort_order))
    cell_keys = np.repeat(
        np.arange(len(texts)) << 32, token_lists.value_lengths().to_numpy()
    )
    cell_keys |= local_ids.take(tokens.indices.to_numpy())
    cell_keys, counts = np.unique(cell_keys, return_counts=True)
    first_valid = np.searchsorted(cell_keys, 0)
    cell_keys = cell_keys[first_valid:]
    counts = counts[first_valid:]
    return _to_single_row_batch(
        indptr=np.searchsorted(cell_keys, np.arange(len(texts) + 1) << 32).astype(
            np.int32
        ),
        counts=counts.astype(np.int32).tobytes(),
        indices=cell_keys.astype(np.int32).tobytes(),
        terms=tokens.dictionary.take(sort_order),
        labels=texts["label"],
    )


def _remap_term_ids(shard: pa.Table, ids: pa.Table) -> pa.Table:
    """Map a shard's local term ids to global ids. The mapping is monotonic, so each row's indices stay sorted."""
    indptr, labels = (
        shard[name].combine_chunks().flatten() for name in ("indptr", "labels")
    )
    counts, indices = (
        np.frombuffer(shard[name][0].as_buffer(), np.int32)
        for name in ("counts", "indices")
    )
    global_ids = np.sort(ids["term_id"].to_numpy()).take(indices)
    return pa.Table.from_batches(
        [
            _to_single_row_batch(
                indptr=indptr, counts=counts, indices=global_ids, labels=labels
            )
        ]
    )


def _to_single_row_batch(**columns: np.ndarray | pa.Array | bytes) -> pa.RecordBatch:
    def to_column(values: np.ndarray | pa.Array | bytes) -> pa.Array:
        return (
            pa.array([values])
            if isinstance(values, bytes)
            else to_list_array(values, np.array([0, len(values)]))
        )

    return pa.record_batch(
        {name: to_column(values) for name, values in columns.items()}
    )
