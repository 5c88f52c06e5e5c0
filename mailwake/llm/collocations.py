"""Collocation mining with the SON algorithm: find phrases whose words co-occur far more often than they occur apart.

Based on Savasere, Omiecinski and Navathe (1995): a phrase that occurs ``s`` times in total must occur at least
``s / p`` times in one of ``p`` shards. Each shard is mined exhaustively at that reduced support threshold, and only
the resulting candidates are counted over the full corpus. Each shard runs as a separate Spark job, so it need not fit
on one machine, and the cluster stores the infrequent phrases (the vast majority) on disk for only one shard at a time.

Texts are lower-cased (A to Z), split into segments on punctuation and line breaks, and tokenized on spaces and tabs.
Phrases never cross a segment boundary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from mailwake.llm.support.arrays import Words, hash_columns
from mailwake.llm.support.sieve import build_sieve, may_contain
from mailwake.llm.support.steps import store, sanitize_text
from mailwake.llm.support.tasks import map_batches
from mailwake.operators.joins import lookup
from mailwake.scratch import frees_scratch

# Segment delimiters, and the default language code for documents with a null language.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
UNDETERMINED = "und"

_NORMALIZE = bytes.maketrans(
    (ascii_uppercase + PIECE_ENDS).encode(),
    (ascii_lowercase + "\n" * len(PIECE_ENDS)).encode(),
)

# Number of hash buckets used to pre-rank each language's phrases, so that no single task sorts all of them.
_HEATS = 256


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    The number of ``shards`` does not affect results. More shards lower peak disk usage but produce more false
    positive candidates.
    """

    min_count: int = 30
    max_words: int = 4
    shards: int = 3

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2 or self.shards < 1:
            raise ValueError(
                "mining needs a count of at least 1, phrases of at least 2 words and at least 1 shard"
            )

    @property
    def local_count(self) -> int:
        """Per-shard support threshold: ``min_count / shards``, rounded up."""
        return -(-self.min_count // self.shards)


@frees_scratch
def frequent_phrases(
    docs: DataFrame, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return each frequent ``phrase`` of one to ``max_words`` words per ``lang``, with its exact ``count``.

    ``lang_words`` is the total word count for that language. Overlapping occurrences and duplicate rows are all
    counted. A null language becomes ``und``, and null or empty texts contribute no words. Texts are never truncated.
    ``doc_id`` is used only for shard assignment and may be null or duplicated; other columns are ignored. Empty input
    produces empty output.
    """
    lang = coalesce(make_valid_utf8("lang"), lit(UNDETERMINED))
    input_cols = (
        sanitize_text("text").alias("text"),
        lang.alias("lang"),
        xxhash64(lang).alias("lang_hash"),
    )
    shard = pmod(xxhash64("doc_id", "text"), lit(mining.shards))
    shard_candidates = [
        _find_shard_candidates(docs.filter(shard == n).select(*input_cols), mining)
        for n in range(mining.shards)
    ]
    candidates = build_sieve(reduce(DataFrame.union, shard_candidates), "key")
    count_batch = partial(_count_candidates, candidates, mining.max_words)
    counts = map_batches(
        docs.select(*input_cols), count_batch, "lang string, phrase string, count long"
    )
    totals = counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    frequent = store(
        totals.filter((col("count") >= mining.min_count) | (col("phrase") == ""))
    )
    candidates.unpersist()
    lang_totals = frequent.filter("phrase = ''").select(
        "lang", col("count").alias("lang_words")
    )
    return lookup(frequent.filter("phrase <> ''"), lang_totals, "lang")


def score_collocations(phrases: DataFrame, absorbed_percent: int = 80) -> DataFrame:
    """Score the multi-word :func:`frequent_phrases` and drop those that mostly occur inside a longer phrase.

    A Dice coefficient (in millionths, rounded down) is computed for each two-way split of a phrase. ``score`` is the
    minimum, with ties going to the leftmost split, and ``left_count`` and ``right_count`` are the counts of that
    split's parts. A phrase is dropped if a frequent phrase containing it has at least ``absorbed_percent`` of its count.
    """
    count = col("count").cast("decimal(20, 0)")
    multiword = phrases.withColumn("words", split("phrase", " ")).filter(
        size("words") > 1
    )
    split_pos = col("cut")
    splits = multiword.withColumn("cut", explode(sequence(lit(1), size("words") - 1)))
    splits = splits.withColumns(
        {
            "left": _slice_phrase(lit(1), split_pos),
            "right": _slice_phrase(split_pos + 1, size("words") - split_pos),
        }
    )
    for side in ("left", "right"):
        part_counts = phrases.select(
            "lang", col("phrase").alias(side), col("count").alias(f"{side}_count")
        )
        splits = lookup(splits, part_counts, ["lang", side])
    dice = call_function(
        "div",
        count * 2_000_000,
        col("left_count").cast("decimal(20, 0)") + col("right_count"),
    )
    min_split = F.min(
        struct(dice.alias("score"), split_pos, "left_count", "right_count")
    ).alias("weakest")
    scored = splits.groupBy("lang", "phrase", "count", "lang_words").agg(min_split)

    spans = multiword.withColumn(
        "length", explode(sequence(lit(2), size("words")))
    ).filter("length < size(words)")
    spans = spans.withColumn(
        "start", explode(sequence(lit(1), size("words") - col("length") + 1))
    )
    by_subphrase = spans.groupBy(
        "lang", _slice_phrase(col("start"), col("length")).alias("phrase")
    )
    return (
        scored.join(
            by_subphrase.agg(F.max(count).alias("longer")), ["lang", "phrase"], "left"
        )
        .filter(isnull("longer") | (col("longer") * 100 < count * absorbed_percent))
        .select(
            "lang",
            "phrase",
            "count",
            "weakest.left_count",
            "weakest.right_count",
            "lang_words",
            "weakest.score",
        )
    )


def select_top_collocations(scored: DataFrame, per_language: int = 2000) -> DataFrame:
    """Return each language's top phrases with a 1-based ``rank``, by descending score and count, then UTF-8 order."""

    def select_top_n(df: DataFrame, *partition_cols: str | Column) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), desc("count"), "phrase"
        )
        return df.withColumn("rank", row_number().over(window).cast("long")).filter(
            col("rank") <= per_language
        )

    return select_top_n(
        select_top_n(scored, "lang", pmod(xxhash64("phrase"), lit(_HEATS))), "lang"
    )


def _slice_phrase(start: Column, length: Column) -> Column:
    return array_join(F.slice("words", start, length), " ")


def _find_shard_candidates(shard: DataFrame, mining: MiningConfig) -> DataFrame:
    """Return the hashes of a shard's frequent phrases. Hash collisions can only add false positives."""
    counts = map_batches(
        shard, partial(_count_hashes, mining.max_words), "key long, count int"
    )
    totals = counts.groupBy("key").agg(F.sum("count").alias("count"))
    return store(totals.filter(col("count") >= mining.local_count).select("key"))


def _tokenize_segments(batch: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """Split a batch's texts into segments and return their words, along with each word's source row index."""
    texts = batch["text"].cast(pa.string())
    _, offsets, data = texts.buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(_NORMALIZE))
    segments = pc.split_pattern(
        pa.StringArray.from_buffers(
            len(texts), offsets, normalized, offset=texts.offset
        ),
        "\n",
    )
    words = Words.of(segments.flatten())
    return words, np.repeat(pc.list_parent_indices(segments).to_numpy(), words.counts)


def _hash_phrases(
    batch: pa.RecordBatch, words: Words, row_indices: np.ndarray, max_words: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(length, hashes, start positions)`` for each phrase length from 2 up. Hashes include the language."""
    lang_hashes = batch["lang_hash"].to_numpy().view(np.uint64)[row_indices]
    for length in range(2, max_words + 1):
        hashes, starts = words.ngrams(length)
        yield length, hash_columns([hashes + lang_hashes[starts]]), starts


def _count_hashes(max_words: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    hashes = np.concatenate(
        [
            hashes
            for _, hashes, _ in _hash_phrases(
                batch, *_tokenize_segments(batch), max_words
            )
        ]
    )
    keys, counts = np.unique(hashes, return_counts=True)
    return pa.record_batch(
        {"key": keys.view(np.int64), "count": counts.astype(np.int32)}
    )


def _count_candidates(
    candidates: Broadcast, max_words: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Count candidate phrases and single words by exact text. The empty phrase holds each language's word total."""
    words, row_indices = _tokenize_segments(batch)
    tokens = words.spellings
    encoded_langs = batch["lang"].dictionary_encode()
    lang_ids = encoded_langs.indices.take(row_indices)

    def count_occurrences(lang: pa.Array, phrase: pa.Array) -> pa.Table:
        occurrences = pa.table({"lang": lang, "phrase": phrase})
        return occurrences.group_by(["lang", "phrase"], use_threads=False).aggregate(
            [([], "count_all")]
        )

    tables = [
        count_occurrences(lang_ids, pa.repeat("", len(lang_ids))),
        count_occurrences(lang_ids, tokens),
    ]
    for length, hashes, starts in _hash_phrases(batch, words, row_indices, max_words):
        starts = starts[may_contain(candidates, hashes)]
        phrases = pc.binary_join_element_wise(
            *(tokens.take(starts + offset) for offset in range(length)), " "
        )
        tables.append(count_occurrences(lang_ids.take(starts), phrases))
    lang, phrase, count = (
        column.combine_chunks() for column in pa.concat_tables(tables).columns
    )
    return pa.record_batch(
        {"lang": encoded_langs.dictionary.take(lang), "phrase": phrase, "count": count}
    )
