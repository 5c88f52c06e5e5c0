"""Convert texts to sets of shingle hashes and find the shingles that occur in more than one set."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mailwake.llm.support.arrays import (
    Words,
    to_list_array,
    hash_columns,
    lengths_to_offsets,
    run_starts,
    stable_argsort,
    segment_sums,
)
from mailwake.llm.support.packed import BLOCK_SCHEMA, Exchange, estimate_num_partitions
from mailwake.llm.support.steps import sanitize_text
from mailwake.llm.support.tasks import map_batches, with_batch_columns

# Occurrence type of a posting's token within its batch: the only occurrence, the first of several, or a later one.
_ALONE, _FIRST, _FURTHER = 0, 1, 2


def add_fingerprints(documents: DataFrame, width: int) -> DataFrame:
    """Add each text's shingle set size, ``n_shingles``, and a 128-bit ``fingerprint`` of the set."""
    return with_batch_columns(
        documents,
        partial(_compute_fingerprints, width),
        "n_shingles long, fingerprint binary",
        sanitize_text("text"),
    )


def find_shared_shingles(
    documents: DataFrame, width: int, shingle_count: int
) -> DataFrame:
    """Return the ``tokens`` of each ``doc_id`` that also occur in another row, omitting documents that have none.

    ``shingle_count`` is the sum of all set sizes and determines the number of shuffle partitions. To avoid skew, only
    one posting per token and batch is sent to that token's partition.
    """
    num_partitions = estimate_num_partitions(documents.sparkSession, shingle_count)
    by_token = Exchange(3, num_partitions, _posting_partition_key)
    by_document = Exchange(
        2, num_partitions, lambda postings: hash_columns(postings[:1])
    )

    def send_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, offsets = build_shingle_sets(batch["text"], width)
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy().view(np.uint64), np.diff(offsets)
        )
        order, tokens = stable_argsort(tokens)
        return by_token.send(
            np.stack([tokens, doc_ids[order], _classify_occurrences(tokens)])
        )

    def send_shared(_: int, postings: np.ndarray) -> pa.RecordBatch:
        tokens, doc_ids, occurrence_types = postings.take(
            stable_argsort(postings[0])[0], axis=1
        )
        is_shared = (occurrence_types != _ALONE) | (
            _classify_occurrences(tokens) != _ALONE
        )
        return by_document.send(np.stack([doc_ids[is_shared], tokens[is_shared]]))

    def collect_tokens(_: int, postings: np.ndarray) -> pa.RecordBatch:
        postings = postings.take(np.lexsort(postings[::-1]), axis=1)
        doc_ids, tokens = postings.take(
            run_starts(hash_columns(postings)), axis=1
        ).view(np.int64)
        starts = run_starts(doc_ids)
        return pa.record_batch(
            {
                "doc_id": doc_ids[starts],
                "tokens": to_list_array(tokens, np.append(starts, len(tokens))),
            }
        )

    # A posting's target partition depends on its batch, so sort to keep batches deterministic across task retries.
    texts = documents.select(
        "doc_id", sanitize_text("text").alias("text")
    ).sortWithinPartitions("doc_id")
    blocks = map_batches(texts, send_postings, BLOCK_SCHEMA)
    return by_document.receive(
        by_token.receive(blocks, send_shared, BLOCK_SCHEMA),
        collect_tokens,
        "doc_id long, tokens array<long>",
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as a flat array with offsets. A text below ``width`` words is one shingle."""
    words = Words.of(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, 0)
    short_rows = np.flatnonzero((counts == 0) & (words.counts > 0))
    padded = [
        words.hashes.take(words.offsets[short_rows] + pos, mode="clip")
        * (pos < words.counts[short_rows])
        for pos in range(width)
    ]
    tokens = np.insert(
        words.ngrams(width)[0],
        lengths_to_offsets(counts)[short_rows],
        hash_columns(padded),
    )
    counts[short_rows] = 1
    offsets = lengths_to_offsets(counts)
    for shingles in np.split(tokens, offsets[1:-1]):
        shingles.sort()
    is_first = np.zeros(len(tokens), bool)
    is_first[run_starts(tokens)] = is_first[offsets[:-1][counts > 0]] = True
    return tokens[is_first], lengths_to_offsets(is_first)[offsets]


def _compute_fingerprints(width: int, texts: pa.Array) -> pa.RecordBatch:
    tokens, offsets = build_shingle_sets(texts, width)
    sums = np.column_stack(
        [segment_sums(tokens, offsets), segment_sums(hash_columns([tokens]), offsets)]
    )
    return pa.record_batch(
        {
            "n_shingles": np.diff(offsets),
            "fingerprint": pa.array(map(bytes, sums), pa.binary()),
        }
    )


def _posting_partition_key(postings: np.ndarray) -> np.ndarray:
    tokens, doc_ids, occurrence_types = postings
    return np.where(occurrence_types == _FURTHER, hash_columns([doc_ids]), tokens)


def _classify_occurrences(sorted_tokens: np.ndarray) -> np.ndarray:
    starts = run_starts(sorted_tokens)
    occurrence_types = np.full(len(sorted_tokens), _FURTHER, np.uint64)
    occurrence_types[starts] = np.where(
        np.diff(starts, append=len(sorted_tokens)) > 1, _FIRST, _ALONE
    )
    return occurrence_types
