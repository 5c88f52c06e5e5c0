"""Train an interpolated, modified Kneser-Ney n-gram model and score documents by perplexity.

The estimator follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
Each text is tokenized into words, with A-Z lowercased, followed by one end token; start tokens pad the initial
contexts. No n-grams are pruned.

Each order takes one shuffle, partitioned by the hash of the full n-gram after map-side aggregation. The task that
receives a hash range writes that shard of the model and emits partial counts for the next lower order. Records are
never grouped by word or context, so frequent ones do not cause skew.
"""

import json
from dataclasses import asdict, dataclass, replace
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from mailwake.llm.support.arrays import (
    Words,
    hash_columns,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    stable_argsort,
    segment_sums,
    sliding_windows,
)
from mailwake.llm.support.hash_arrays import HashArrays
from mailwake.llm.support.packed import BLOCK_SCHEMA, Exchange, estimate_num_partitions
from mailwake.llm.support.steps import store, materialize_with_metrics, sanitize_text
from mailwake.llm.support.tasks import map_batches, qualify_path, with_batch_columns
from mailwake.scratch import owned_scratch
from mailwake.sources.locations import Location

# Start and end tokens have no text form, so no word can be mistaken for one. Id 0 is for out-of-vocabulary words.
_END_HASH = np.uint64(1)
_START_ID, _FIRST_WORD_ID = 1, 2

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too uniform to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# A lower-order n-gram stores its continuation count and, as a context, the total count of its successors and the
# number of successors with a count of 1, 2 and 3+. A highest-order n-gram stores only its count.
_LOWER_ORDER_FIELDS = 5

_SCORE_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class KneserNeyModel:
    """The location and global statistics of a trained model. ``tag`` is the suffix of its directory names."""

    path: str
    order: int
    train_tokens: int
    vocabulary_size: int
    vocabulary_shards: int
    ngram_shards: int
    tag: str = ""
    discounts: tuple[tuple[float, float, float], ...] = ()
    empty_context: tuple[int, int, int, int] = (0, 0, 0, 0)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KneserNeyModel":
        metadata = json.loads((Location(spark, path) / "model.json").read_text())
        return cls(**{**metadata, "path": qualify_path(spark, path)})

    @property
    def vocabulary(self) -> HashArrays:
        """The lookup table from a word's hash to its id and count."""
        return HashArrays(
            f"{self.path}/vocabulary{self.tag}", self.vocabulary_shards, 2, exact=True
        )

    def ngrams(self, width: int) -> HashArrays:
        """Return the lookup table from the hash of ``width`` token ids to that n-gram's counts."""
        num_fields = 1 if width == self.order else _LOWER_ORDER_FIELDS
        return HashArrays(
            f"{self.path}/{width}-grams{self.tag}", self.ngram_shards, num_fields
        )


def train(documents: DataFrame, path: str, order: int = 3) -> KneserNeyModel:
    """Train a model on the ``text`` column and write it to ``path``, a new directory accessible to all workers.

    A null or empty text contributes only an end token, and duplicate rows are counted each time. Empty input produces
    a model with an empty vocabulary that assigns probability 1 to every text.
    """
    spark = documents.sparkSession
    path = qualify_path(spark, path)
    if order < 2:
        raise ValueError("the order must be at least 2")
    if Location(spark, path).names():
        raise FileExistsError(f"{path} is not empty")
    texts = documents.select(sanitize_text("text").alias("text"))
    with owned_scratch(spark):
        partial_counts = map_batches(texts, _count_tokens, "token long, count long")
        counts, metrics = materialize_with_metrics(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
            tokens=F.sum("count"),
            distinct=F.count("*"),
        )
        num_tokens = metrics["tokens"]
        vocabulary_size = metrics["distinct"]
        shard_counts = estimate_num_partitions(
            spark, vocabulary_size
        ), estimate_num_partitions(spark, num_tokens)
        model = KneserNeyModel(
            path,
            order,
            num_tokens,
            vocabulary_size,
            *shard_counts,
            tag=f"-{uuid4().hex}",
        )
        _write_vocabulary(model, counts)
    with owned_scratch(spark):
        _write_ngrams(model, texts)
    model = _fit_discounts(spark, model)
    (Location(spark, path) / "model.json").write_text(json.dumps(asdict(model)))
    return model


def score(documents: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Add the ``score`` (log10 probability) and ``perplexity`` of each full ``text``, without a shuffle.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``unigram_score``, a baseline from a unigram model
    with add-one smoothing. A null or empty text is scored as a single end token. Every row is scored, and existing
    columns with these names are overwritten.
    """
    tables = model.vocabulary, *map(model.ngrams, range(1, model.order + 1))
    vocabulary, *ngrams = (
        table.for_lookups(documents.sparkSession) for table in tables
    )
    scored = with_batch_columns(
        documents,
        partial(_score_texts, model, vocabulary, ngrams),
        _SCORE_SCHEMA,
        sanitize_text("text"),
    )
    return scored.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of all texts as a flat array, and the offset of each text."""
    words = Words.of(pc.ascii_lower(texts))
    return np.insert(words.hashes, words.offsets[1:], _END_HASH), lengths_to_offsets(
        words.counts + 1
    )


def _prepend_start_tokens(
    ids: np.ndarray, offsets: np.ndarray, pad_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids with each text left-padded with start tokens, and the new positions of the original tokens."""
    padded = np.insert(ids, np.repeat(offsets[:-1], pad_length), _START_ID)
    return padded, concat_ranges(
        offsets[:-1] + pad_length * np.arange(1, len(offsets)), np.diff(offsets)
    )


def _count_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens, counts = np.unique(_hash_tokens(batch["text"])[0], return_counts=True)
    return pa.record_batch({"token": tokens.view(np.int64), "count": counts})


def _batch_to_records(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([column.to_numpy() for column in batch.columns]).view(np.uint64)


def _write_vocabulary(model: KneserNeyModel, counts: DataFrame) -> None:
    """Assign word ids and write the vocabulary. Frequent words get small ids so the n-gram shuffles compress well."""
    table = model.vocabulary
    exchange = Exchange(2, table.shards, lambda records: records[0])

    def write(shard: int, records: np.ndarray) -> pa.RecordBatch:
        tokens, frequencies = records[:, np.lexsort(records)[::-1]]
        ids = (
            np.arange(len(tokens), dtype=np.uint64) * table.shards
            + shard
            + _FIRST_WORD_ID
        )
        table.write_shard(shard, tokens, np.stack([ids, frequencies]))
        return pa.record_batch({"shard": [shard]})

    blocks = map_batches(
        counts, lambda batch: exchange.send(_batch_to_records(batch)), BLOCK_SCHEMA
    )
    store(exchange.receive(blocks, write, "shard long"))


def _write_ngrams(model: KneserNeyModel, texts: DataFrame) -> None:
    blocks = map_batches(
        texts,
        partial(_send_ngrams, model, model.vocabulary.for_lookups(texts.sparkSession)),
        BLOCK_SCHEMA,
    )
    for width in range(model.order, 1, -1):
        blocks = _make_exchange(model, width).receive(
            blocks, partial(_write_and_send_lower_order, model, width), BLOCK_SCHEMA
        )

    def write_unigrams(shard: int, records: np.ndarray) -> pa.RecordBatch:
        _write_shard(model, 1, shard, records)
        return pa.record_batch({"shard": [shard]})

    store(_make_exchange(model, 1).receive(blocks, write_unigrams, "shard long"))


def _make_exchange(model: KneserNeyModel, width: int) -> Exchange:
    """Create the shuffle exchange for records of ``width`` token ids followed by their counts."""
    table = model.ngrams(width)
    return Exchange(
        width + table.fields,
        table.shards,
        lambda records: hash_columns(records[:width]),
    )


def _send_ngrams(
    model: KneserNeyModel, vocabulary: HashArrays, batch: pa.RecordBatch
) -> pa.RecordBatch:
    tokens, offsets = _hash_tokens(batch["text"])
    padded, positions = _prepend_start_tokens(
        vocabulary.lookup(tokens)[0], offsets, model.order - 1
    )
    ids = [padded[positions - lag] for lag in reversed(range(model.order))]
    _, records = _sum_by_ngram(np.stack([*ids, np.ones_like(tokens)]), model.order)
    return _make_exchange(model, model.order).send(records)


def _write_and_send_lower_order(
    model: KneserNeyModel, width: int, shard: int, records: np.ndarray
) -> pa.RecordBatch:
    return _make_exchange(model, width - 1).send(
        _derive_lower_order_records(*_write_shard(model, width, shard, records))
    )


def _write_shard(
    model: KneserNeyModel, width: int, shard: int, records: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate and write a shard. Return the ids and counts of its n-grams, excluding context-only entries."""
    keys, records = _sum_by_ngram(records, width)
    model.ngrams(width).write_shard(shard, keys, records[width:])
    observed = records[: width + 1].compress(records[width] > 0, axis=1)
    return observed[:width], observed[width]


def _derive_lower_order_records(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build lower-order counts: each distinct n-gram adds a continuation to its suffix and a successor to its context."""
    width = len(ids) - 1
    _, suffixes = _sum_by_ngram(np.vstack([ids[1:], np.ones_like(counts)]), width)
    _, contexts = _sum_by_ngram(
        np.vstack([ids[:-1], counts, counts == 1, counts == 2, counts > 2]), width
    )
    records = np.zeros(
        (width + _LOWER_ORDER_FIELDS, suffixes.shape[1] + contexts.shape[1]), np.uint64
    )
    suffix_records, context_records = np.split(records, [suffixes.shape[1]], axis=1)
    suffix_records[: width + 1] = suffixes
    context_records[:width], context_records[width + 1 :] = (
        contexts[:width],
        contexts[width:],
    )
    return records


def _sum_by_ngram(records: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Group by the hash of the first ``width`` fields and sum the rest. Return the hashes and aggregated records."""
    order, keys = stable_argsort(hash_columns(records[:width]))
    starts = run_starts(keys)
    first_indices = order[starts]
    offsets = np.append(starts, len(keys))
    aggregated = np.empty((len(records), len(starts)), np.uint64)
    for i, field in enumerate(records):
        aggregated[i] = (
            field.take(first_indices)
            if i < width
            else segment_sums(field.take(order), offsets)
        )
    return keys[starts], aggregated


def _fit_discounts(spark: SparkSession, model: KneserNeyModel) -> KneserNeyModel:
    """Estimate each order's discounts from its counts of counts (the number of n-grams with counts 1 to 4)."""
    widths = range(1, model.order + 1)

    def compute_count_stats(batch: pa.RecordBatch) -> pa.RecordBatch:
        totals = np.zeros((model.order, 6), np.int64)
        for width, total in zip(widths, totals):
            for values, key_counts in map(
                model.ngrams(width).tally, batch["id"].tolist()
            ):
                counts = values[0].astype(np.int64)
                total += (
                    np.stack(
                        [
                            counts,
                            counts == 1,
                            counts == 2,
                            counts > 2,
                            counts == 3,
                            counts == 4,
                        ]
                    )
                    @ key_counts
                )
        return pa.record_batch({"figures": [totals.ravel()]})

    partial_stats = map_batches(
        spark.range(model.ngram_shards), compute_count_stats, "figures array<long>"
    )
    sums = sorted(
        partial_stats.select(posexplode("figures")).groupBy("pos").sum("col").collect()
    )
    stats_by_order = (
        np.array([value for _, value in sums]).reshape(model.order, -1).tolist()
    )
    discounts = tuple(
        _estimate_discounts(n1, n2, n3, n4) for _, n1, n2, _, n3, n4 in stats_by_order
    )
    return replace(
        model, discounts=discounts, empty_context=tuple(stats_by_order[0][:4])
    )


def _estimate_discounts(*counts_of_counts: int) -> tuple[float, float, float]:
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = tuple(
        count
        - (count + 1) * scale * counts_of_counts[count] / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _score_texts(
    model: KneserNeyModel,
    vocabulary: HashArrays,
    ngrams: list[HashArrays],
    texts: pa.Array,
) -> pa.RecordBatch:
    tokens, offsets = _hash_tokens(texts)
    ids, frequencies = vocabulary.lookup(tokens)
    padded, positions = _prepend_start_tokens(ids, offsets, model.order - 1)
    probs = np.full(len(tokens), 1 / (model.vocabulary_size + 1))
    context_stats = np.array(model.empty_context)
    for width, discounts in enumerate(model.discounts, start=1):
        ngram_stats = (
            ngrams[width - 1]
            .lookup(hash_columns(sliding_windows(padded, width)))
            .view(np.int64)
        )
        counts = ngram_stats[0, positions - width + 1]
        total, *successor_counts = context_stats
        discounted_counts = counts - np.array([0, *discounts])[np.minimum(counts, 3)]
        backoff_mass = sum(
            discount * num_successors
            for discount, num_successors in zip(discounts, successor_counts)
        )
        probs = np.where(
            total > 0,
            (discounted_counts + backoff_mass * probs) / np.maximum(total, 1),
            probs,
        )
        context_stats = ngram_stats[1:].take(positions - width, axis=1)
    unigram_probs = (frequencies + 1) / (model.train_tokens + model.vocabulary_size + 1)
    per_token = {
        "n_known": frequencies > 0,
        "unigram_score": np.log10(unigram_probs),
        "score": np.log10(probs),
    }
    per_text = {
        name: np.add.reduceat(values, offsets[:-1])
        for name, values in per_token.items()
    }
    return pa.record_batch({"n_tokens": np.diff(offsets), **per_text})
