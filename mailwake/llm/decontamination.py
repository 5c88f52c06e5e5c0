"""Benchmark decontamination: detect benchmark items in training documents, including reworded or edited copies.

The corpus is searched for *seeds*, which are short word n-grams taken from the items. A passage containing one of an
item's seeds is aligned with that item, and the alignment score determines whether it is a match.

A seed's frequency is the number of distinct contexts it occurs in. A common phrase has thousands, but so does a widely
leaked item whose copies differ, so no seed is dropped. Only optimizations that cannot miss a match are applied. Each
passage-item pair is aligned once, regardless of how many seeds they share or how often the passage occurs, and only if
they share enough stems to reach the required score. For a seed shared by many items, such as a question template, a
passage is joined to an item only if it also contains one of that item's rarest stems.
"""

import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_zip,
    bool_or,
    ceil,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    median,
    octet_length,
    posexplode,
    row_number,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from mailwake.llm.alignment import MATCH, STEM_CHARS, align, compute_alignment_scores
from mailwake.llm.support.arrays import (
    Words,
    to_list_array,
    hash_columns,
    lengths_to_offsets,
    concat_ranges,
)
from mailwake.llm.support.sieve import build_sieve, may_contain
from mailwake.llm.support.steps import (
    materialize_lookup_table,
    store,
    materialize_with_metrics,
    sanitize_text,
)
from mailwake.llm.support.tasks import map_batches, with_batch_columns
from mailwake.operators.joins import lookup
from mailwake.scratch import frees_scratch

_NOT_A_WORD = r"[^\pL\pN\pM \n]+"
# In scripts written without spaces, each character is tokenized as a word.
_WORD_CHARACTER = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"

# Bucket items by length (up to 64 words, up to 256, and so on); each bucket has its own passage length.
_LENGTH_CLASS = "ceil(log(4, greatest(length - 0.5, 63)))"

_PASSAGES = "doc_id long, first_word long, reach long, words string, seeds array<long>, places array<long>"
_ALIGNED = pa.struct(
    {"score": pa.int64(), "start": pa.int64(), "end": pa.int64(), "copy": pa.string()}
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item.

    A passage must reach ``min_similarity`` times the score of a verbatim copy. Regardless of item length, the score of
    ``enough_words`` matching words is sufficient, and a score below that of ``min_words`` qualifies only if the whole
    item matches. A seed is rare if it occurs in at most ``rare_contexts`` contexts, or at most ``rare_ratio`` times
    the median for its item's seeds. A passage with no rare seed must also score higher than a single seed would. A
    seed found in more than ``template_items`` items is treated as a template, which does not affect results.
    """

    seed_words: int = 3
    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 20
    rare_contexts: int = 10
    rare_ratio: float = 4.0
    template_items: int = 8

    def required_score(self, item_words: Column) -> Column:
        required_words = greatest(item_words * self.min_similarity, lit(self.min_words))
        return ceil(MATCH * least(required_words, lit(self.enough_words), item_words))


@frees_scratch
def find_leaks(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best match for each matching ``doc_id`` and ``item_id`` pair, breaking ties by earliest position.

    Each row has the alignment ``score``, its ``similarity`` (1 for a verbatim copy), and the matched text in ``copy``
    with its ``start_word`` and exclusive ``end_word``. Texts are compared word by word, ignoring case and punctuation.
    Null texts, empty texts and items shorter than a seed never match. Rows with the same id, including null, are
    reported together. Other columns are ignored, and empty input produces empty output. Texts and items may be of any
    length; alignment time is proportional to item length times passage length.
    """
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    tokenized = with_batch_columns(
        benchmark,
        partial(_compute_item_fields, matching),
        "item_words string, length long, seeds array<long>",
        sanitize_text("text"),
    )
    items = store(
        tokenized.select(
            "item_id",
            xxhash64("item_words").alias("item"),
            "item_words",
            "length",
            "seeds",
        )
    )
    distinct_items = items.drop("item_id").dropDuplicates(["item"])
    distinct_items = distinct_items.withColumn(
        "reach", expr(f"bigint(2 * pow(4, {_LENGTH_CLASS}))")
    )
    item_texts = materialize_lookup_table(
        distinct_items.drop("seeds", "reach"), row_bytes=octet_length("item_words") + 32
    )
    seeds = distinct_items.select(
        "item", "reach", posexplode("seeds").alias("item_place", "seed")
    )
    seeds, metrics = materialize_with_metrics(seeds, reaches=collect_set("reach"))
    sieves = {
        reach: build_sieve(seeds.filter(col("reach") == reach), "seed")
        for reach in metrics["reaches"] or [1]
    }
    extracted = map_batches(
        texts, partial(_extract_batch_passages, sieves, matching.seed_words), _PASSAGES
    )
    passages = store(
        extracted.withColumn("passage", xxhash64("reach", "words", "places"))
    )
    seeds = _classify_seeds(
        seeds,
        texts.select("text").union(distinct_items.select("item_words")),
        sieves,
        matching,
    )
    matches = _align_candidates(
        _candidates(passages, seeds, item_texts, matching),
        passages,
        item_texts,
        matching,
    )

    start, end = (
        col("first_word") + col("skipped") + col(name) for name in ("start", "end")
    )
    details = struct(
        "score", "similarity", start.alias("start_word"), end.alias("end_word"), "copy"
    )
    return (
        passages.select("doc_id", "first_word", "passage")
        .join(
            store(matches.join(items.select("item", "item_id").distinct(), "item")),
            "passage",
        )
        .groupBy("doc_id", "item_id")
        .agg(max_by(details, struct("score", -start, "copy")).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents whose id is reported by :func:`find_leaks`, leaving the other rows unchanged."""
    contaminated_ids = materialize_lookup_table(
        find_leaks(documents, benchmark, matching).select("doc_id"), row_bytes=8
    )
    return documents.join(
        contaminated_ids,
        documents["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def tokenize_normalized(texts: pa.Array) -> Words:
    normalized = pa.array(
        [unicodedata.normalize("NFKC", text).casefold() for text in texts.tolist()],
        pa.string(),
    )
    cleaned = pc.replace_substring_regex(normalized, _NOT_A_WORD, " ")
    return Words.of(pc.replace_substring_regex(cleaned, _WORD_CHARACTER, r" \1 "))


def _compute_item_fields(matching: MatchConfig, texts: pa.Array) -> pa.RecordBatch:
    words = tokenize_normalized(texts)
    seeds, starts = words.ngrams(matching.seed_words)
    return pa.record_batch(
        {
            "item_words": pc.binary_join(
                to_list_array(words.spellings, words.offsets), " "
            ),
            "length": words.counts,
            "seeds": to_list_array(
                seeds.view(np.int64), np.searchsorted(starts, words.offsets)
            ),
        }
    )


def _classify_seeds(
    seeds: DataFrame,
    corpus: DataFrame,
    sieves: Mapping[int, Broadcast],
    matching: MatchConfig,
) -> DataFrame:
    """Add ``is_rare`` and ``is_template`` to each item's seeds."""
    contexts = map_batches(
        corpus,
        partial(_hash_seed_contexts, sieves, matching.seed_words),
        "seed long, context long",
    )
    is_template = (count_distinct("item") > matching.template_items).alias(
        "is_template"
    )
    seeds = lookup(seeds, seeds.groupBy("seed").agg(is_template), "seed")
    median_count = median("count").over(Window.partitionBy("item"))
    return (
        lookup(seeds, contexts.distinct().groupBy("seed").count(), "seed")
        .withColumn(
            "limit",
            greatest(median_count * matching.rare_ratio, lit(matching.rare_contexts)),
        )
        .select(*seeds.columns, (col("count") <= col("limit")).alias("is_rare"))
    )


def _find_seed_hits(
    sieve: Broadcast, width: int, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, start positions and row indices of n-grams that may be seeds."""
    hashes, starts = words.ngrams(width)
    hit_mask = may_contain(sieve, hashes)
    return (
        hashes[hit_mask],
        starts[hit_mask],
        np.searchsorted(words.offsets, starts[hit_mask], side="right") - 1,
    )


def _hash_seed_contexts(
    sieves: Mapping[int, Broadcast], width: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    words = tokenize_normalized(batch["text"])
    seeds, starts, row_indices = map(
        np.concatenate,
        zip(*(_find_seed_hits(sieve, width, words) for sieve in sieves.values())),
    )
    prev_hashes = words.hashes[np.maximum(starts - 1, words.offsets[row_indices])]
    next_hashes = words.hashes[
        np.minimum(starts + width, words.offsets[row_indices + 1] - 1)
    ]
    return pa.record_batch(
        {
            "seed": seeds.view(np.int64),
            "context": hash_columns([prev_hashes, next_hashes]).view(np.int64),
        }
    )


def _extract_batch_passages(
    sieves: Mapping[int, Broadcast], width: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    doc_ids = batch["doc_id"]
    words = tokenize_normalized(batch["text"])
    return pa.concat_batches(
        [
            _extract_passages(sieve, width, reach, doc_ids, words)
            for reach, sieve in sieves.items()
        ]
    )


def _extract_passages(
    sieve: Broadcast, width: int, reach: int, doc_ids: pa.Array, words: Words
) -> pa.RecordBatch:
    """Extract one passage per ``reach``-word chunk with seed hits, plus up to ``reach`` words of context per side."""
    seeds, starts, row_indices = _find_seed_hits(sieve, width, words)
    chunk_starts = starts - (starts - words.offsets[row_indices]) % reach
    _, first_hits, counts = np.unique(
        chunk_starts, return_index=True, return_counts=True
    )
    row_indices = row_indices[first_hits]
    passage_starts = np.maximum(starts[first_hits] - reach, words.offsets[row_indices])
    lengths = (
        np.minimum(
            starts[first_hits + counts - 1] + reach, words.offsets[row_indices + 1]
        )
        - passage_starts
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "first_word": passage_starts - words.offsets[row_indices],
            "reach": np.full(len(row_indices), reach),
            "words": pc.binary_join(
                to_list_array(
                    words.spellings.take(concat_ranges(passage_starts, lengths)),
                    lengths_to_offsets(lengths),
                ),
                " ",
            ),
            "seeds": to_list_array(seeds.view(np.int64), lengths_to_offsets(counts)),
            "places": to_list_array(
                starts - np.repeat(passage_starts, counts), lengths_to_offsets(counts)
            ),
        }
    )


def _alignment_window(low: Column, high: Column) -> tuple[Column, Column]:
    """Return the word offset and text of the passage window for an item starting between ``low`` and ``high``."""
    length = col("length")
    offset = greatest(low - length, lit(0))
    words = F.slice(
        split("words", " "),
        (offset + 1).cast("int"),
        (high + 2 * length - offset).cast("int"),
    )
    return offset, array_join(words, " ")


def _candidates(
    passages: DataFrame, seeds: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return candidate ``passage``-``item`` pairs. ``low`` and ``high`` bound the item start implied by the seeds."""
    seeds, metrics = materialize_with_metrics(seeds, templates=count_if("is_template"))
    hit = inline(arrays_zip("seeds", "places")).alias("seed", "place")
    hits = passages.select("passage", "reach", hit).distinct()
    joined = hits.join(seeds.filter("NOT is_template"), ["reach", "seed"])
    if metrics["templates"]:
        templates = seeds.filter("is_template")
        hits = hits.join(
            templates.select("reach", "seed").distinct(), ["reach", "seed"], "left_semi"
        )
        words = _distinct_passage_texts(
            passages.join(hits.select("passage").distinct(), "passage", "left_semi")
        )
        rarest_stems = _select_rarest_stems(
            items.join(templates, "item", "left_semi"), matching
        )
        stems = words.select(
            "passage", explode(array_distinct(_stem_words("words"))).alias("stem")
        )
        eligible_hits = hits.join(
            stems.join(rarest_stems, "stem").select("passage", "item").distinct(),
            "passage",
        )
        joined = joined.unionByName(
            eligible_hits.join(templates, ["item", "reach", "seed"])
        )
    start = col("place") - col("item_place")
    aggregations = (
        F.min(start).alias("low"),
        F.max(start).alias("high"),
        bool_or("is_rare").alias("is_rare"),
    )
    return joined.groupBy("passage", "item").agg(*aggregations)


def _select_rarest_stems(items: DataFrame, matching: MatchConfig) -> DataFrame:
    """Select each item's stems, rarest across items first, until the rest cannot reach the required score."""
    stems = items.select(
        "item", "length", explode(_stem_words("item_words")).alias("stem")
    )
    rarity_rank = row_number().over(Window.partitionBy("item").orderBy("count", "stem"))
    ranked = lookup(stems, stems.groupBy("stem").count(), "stem").withColumn(
        "place", rarity_rank
    )
    max_remaining_score = MATCH * (col("length") - col("place") + 1)
    return (
        ranked.filter(max_remaining_score >= matching.required_score(col("length")))
        .select("item", "stem")
        .distinct()
    )


def _stem_words(words: str) -> Column:
    return transform(split(words, " "), lambda word: substring(word, 1, STEM_CHARS))


def _distinct_passage_texts(passages: DataFrame) -> DataFrame:
    return passages.select("passage", "words").distinct()


def _align_candidates(
    candidates: DataFrame, passages: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Align each candidate pair around its seed positions and keep those that reach the required score."""
    length = col("length")
    offset, window = _alignment_window(col("low"), col("high"))
    pairs = lookup(
        lookup(candidates, _distinct_passage_texts(passages), "passage"), items, "item"
    )
    pairs = pairs.withColumns({"skipped": offset, "words": window}).repartition(
        "passage", "item"
    )
    common_seed_min_score = when(~col("is_rare"), MATCH * matching.seed_words + 1)
    input_cols = (
        col("item_words"),
        col("words"),
        greatest(matching.required_score(length), common_seed_min_score),
    )
    scored = with_batch_columns(
        pairs,
        _align_pairs,
        "score long, start long, end long, copy string",
        *input_cols,
    )
    matches = store(scored.drop("words", "item_words")).filter(isnotnull("score"))
    return matches.withColumn("similarity", col("score") / (MATCH * length))


def _align_pairs(
    items: pa.Array, passages: pa.Array, required: pa.Array
) -> pa.RecordBatch:
    matches = [{}] * len(items)
    required = required.to_numpy()
    for index in np.flatnonzero(
        compute_alignment_scores(items, passages, required) >= required
    ):
        words = passages[index].as_py().split(" ")
        alignment = align(items[index].as_py().split(" "), words)
        matches[index] = {
            **alignment._asdict(),
            "copy": " ".join(words[alignment.start : alignment.end]),
        }
    return pa.RecordBatch.from_struct_array(pa.array(matches, _ALIGNED))
