"""Jaccard similarity join: deduplicate identical sets, compute signatures, and verify sets that share a signature.

Signatures are heavily skewed (one may cover a third of the corpus), so candidate pairs are never materialized as rows.
Each set is assigned a *pivot*, the highest-weight set it shares a signature with, and each pivot's group is split into
blocks of bounded size. Only blocks that share a signature are compared, each pair in a single task. When only
near-duplicate classes are needed, each set is first compared with its pivot, and sets that match the same pivot are
not compared with each other, so a large cluster of near-duplicates costs one comparison per member. Shingles are
compared by their 64-bit hashes.
"""

from collections.abc import Callable
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from mailwake.llm.jaccard.shingles import find_shared_shingles, add_fingerprints
from mailwake.llm.jaccard.signatures import Scheme
from mailwake.llm.jaccard.tiles import LINK_SCHEMA, verify_tiles
from mailwake.llm.support.steps import (
    materialize_lookup_table,
    store,
    materialize_with_metrics,
    sanitize_text,
)
from mailwake.llm.support.tasks import map_batches, with_batch_columns
from mailwake.operators.components import connected_components
from mailwake.operators.joins import lookup
from mailwake.scratch import frees_scratch, owned_scratch, new_scratch_path

BLOCK_TOKENS = 1 << 17


@frees_scratch
def near_duplicate_classes(
    documents: DataFrame, scheme: Scheme = Scheme(), block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Cluster near-duplicate documents and return one row per ``doc_id``.

    ``n_shingles`` is the shingle set size, ``component_id`` is the smallest id in the connected component, and
    ``representative_id`` is the smallest id with an identical set. Text is split on ASCII whitespace, with A-Z
    lowercased. A text shorter than the shingle width yields one shingle; a null or blank text yields an empty set and
    matches nothing. Rows with the same id are treated as one document, flagged ``repeated``, which uses the text with
    the largest set (identified by ``text_hash``). Rows with a null id are dropped, and other columns are not read.
    """
    members, sets = _build_members_and_sets(documents, scheme)
    assignments = store(_compare_with_pivot(_assign_pivots(sets), sets, scheme))
    tile_links = _verify_candidates(
        sets, assignments, partial(verify_tiles, scheme, True), block_tokens
    )
    links = (
        assignments.filter("matched")
        .select("doc_id", "pivot")
        .union(tile_links.select("left_id", "right_id"))
    )
    parents = connected_components(links).toDF("representative_id", "parent")
    component = coalesce("parent", "representative_id").alias("component_id")
    classes = lookup(members, parents, "representative_id", "left")
    return classes.select(
        "doc_id", "n_shingles", component, "representative_id", "text_hash", "repeated"
    )


def similar_pairs(
    documents: DataFrame, scheme: Scheme = Scheme(), block_tokens: int = BLOCK_TOKENS
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and a mapping from each ``doc_id`` to its ``representative_id``.

    Each pair has the representative ids ``left_id`` < ``right_id``, ``intersection_size`` and ``union_size``. The
    number of pairs is quadratic in the size of a near-duplicate cluster. Null, blank and duplicate inputs are handled
    as in :func:`near_duplicate_classes`.
    """
    output_dir = new_scratch_path(documents.sparkSession, "similar-pairs")
    with owned_scratch(documents.sparkSession):
        members, sets = _build_members_and_sets(documents, scheme)
        assignments = store(_assign_pivots(sets).withColumn("matched", lit(False)))
        links = _verify_candidates(
            sets, assignments, partial(verify_tiles, scheme, False), block_tokens
        )
        return store(links, f"{output_dir}/links"), store(
            members, f"{output_dir}/members"
        )


def keep_one_per_class(documents: DataFrame, scheme: Scheme = Scheme()) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate class unchanged.

    Rows with a null id are all kept. As long as the ids to drop are few enough to broadcast, only texts with duplicate
    ids are shuffled.
    """
    classes = near_duplicate_classes(documents, scheme)
    is_first = col("doc_id") == col("component_id")
    is_repeated = col("repeated")
    drop_ids = materialize_lookup_table(
        classes.filter(~is_first | is_repeated).select("doc_id"), row_bytes=8
    )
    row_key = ["doc_id", f"_{uuid4().hex}"]
    keep_keys = materialize_lookup_table(
        classes.filter(is_first & is_repeated)
        .select("doc_id", "text_hash")
        .toDF(*row_key),
        row_bytes=16,
    )
    deduplicated = (
        documents.withColumn(row_key[1], _text_hash())
        .join(keep_keys, row_key, "left_semi")
        .dropDuplicates(row_key)
    )
    unique_rows = documents.join(
        drop_ids, documents["doc_id"] == drop_ids["doc_id"], "left_anti"
    )
    return unique_rows.unionByName(deduplicated.drop(row_key[1]))


def _build_members_and_sets(
    documents: DataFrame, scheme: Scheme
) -> tuple[DataFrame, DataFrame]:
    """Return each document's representative, and the sets and signatures of representatives that may have a match."""
    rows = documents.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"), "text", _text_hash().alias("text_hash")
    )
    largest = F.max(struct("n_shingles", "fingerprint", "text_hash")).alias("largest")
    by_id = (
        add_fingerprints(rows, scheme.width)
        .groupBy("doc_id")
        .agg(largest, (count("*") > 1).alias("repeated"))
    )
    unique_docs = store(by_id.select("doc_id", "repeated", "largest.*"))
    representatives = (
        unique_docs.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"))
    )
    is_first = col("doc_id") == col("first")
    members, metrics = materialize_with_metrics(
        lookup(unique_docs, representatives, "fingerprint", "left"),
        shingles=F.sum(when(is_first, col("n_shingles"))),
    )
    # Exclude all rows of non-representatives, and the unselected texts of representatives with a duplicate id.
    exclusions = members.withColumn("wanted", when(is_first, col("text_hash"))).filter(
        "wanted IS NULL OR repeated"
    )
    exclusions = materialize_lookup_table(
        exclusions.selectExpr("doc_id AS exception_id", "wanted"), row_bytes=16
    )
    is_excluded = expr("doc_id = exception_id AND NOT text_hash <=> wanted")
    shared = find_shared_shingles(
        rows.join(exclusions, is_excluded, "left_anti"),
        scheme.width,
        metrics["shingles"],
    )
    sizes = members.filter(is_first).select("doc_id", col("n_shingles").alias("size"))
    candidates = store(
        shared.join(sizes, "doc_id").filter(_may_have_match(F.size("tokens"), scheme))
    )
    representative = coalesce("first", "doc_id").alias("representative_id")
    members = members.select(
        "doc_id", "n_shingles", representative, "text_hash", "repeated"
    )
    return members, store(_add_signatures(candidates, scheme))


def _text_hash() -> Column:
    return xxhash64(sanitize_text("text"))


def _may_have_match(shared_token_count: Column, scheme: Scheme) -> Column:
    """Check that a set has enough shared tokens to match. Otherwise its prefix holds only tokens unique to it."""
    return 100 * shared_token_count.cast("long") >= scheme.percent * col("size")


def _add_signatures(sets: DataFrame, scheme: Scheme) -> DataFrame:
    """Sort each set's ``tokens`` by frequency and add ``signatures``; the first ``n_short`` are from the short prefix.

    A set's ``weight`` is its mean token frequency, which is highest at the centre of a near-duplicate cluster.
    """
    postings = sets.select("doc_id", "size", explode("tokens").alias("token"))
    frequencies = postings.groupBy("token").count().filter("count > 1")
    sorted_sets = (
        lookup(postings, frequencies, "token")
        .repartition("doc_id")
        .groupBy("doc_id", "size")
        .agg(
            sort_array(collect_list(struct("count", "token"))).alias("ordered"),
            F.sum("count").alias("total"),
        )
        .filter(_may_have_match(F.size("ordered"), scheme))
    )

    def compute_signatures(
        tokens: pa.ListArray, counts: pa.ListArray, sizes: pa.Array
    ) -> pa.RecordBatch:
        per_set = [
            scheme.signatures(
                row_tokens.values.to_numpy().view(np.uint64),
                row_counts.values.to_numpy(),
                size,
            )
            for row_tokens, row_counts, size in zip(tokens, counts, sizes.tolist())
        ]
        signatures = pa.array(
            [np.concatenate(parts).view(np.int64) for parts in per_set],
            pa.list_(pa.int64()),
        )
        return pa.record_batch(
            {"signatures": signatures, "n_short": [len(short) for short, _ in per_set]}
        )

    tokens = col("ordered.token")
    counts = col("ordered.count")
    size = col("size")
    tie_break = xxhash64("doc_id") / 2.0**64
    weight = (col("total") + tie_break) / size
    with_signatures = with_batch_columns(
        sorted_sets,
        compute_signatures,
        "signatures array<long>, n_short long",
        tokens,
        counts,
        size,
    )
    return with_signatures.select(
        "doc_id",
        size,
        weight.alias("weight"),
        tokens.alias("tokens"),
        "signatures",
        "n_short",
    )


def _index(sets: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build an inverted index with one row per set and ``signature``; ``short`` flags short-prefix signatures."""
    index = sets.select(
        *passthrough_cols,
        "n_short",
        posexplode("signatures").alias("place", "signature"),
    )
    return index.select(
        *passthrough_cols, "signature", (col("place") < col("n_short")).alias("short")
    )


def _assign_pivots(sets: DataFrame) -> DataFrame:
    """Return each set that has at least one candidate match, with its ``pivot``."""
    index = _index(sets, "doc_id", "size", "weight")
    buckets = index.groupBy("signature").agg(
        max_by("doc_id", "weight").alias("pivot"),
        F.max("weight").alias("pivot_weight"),
        (bool_or("short") & (count("*") > 1)).alias("has_candidates"),
    )
    candidate_pivots = lookup(
        index.drop("weight"), buckets.filter("has_candidates"), "signature"
    )
    return candidate_pivots.groupBy("doc_id", "size").agg(
        max_by("pivot", "pivot_weight").alias("pivot")
    )


def _compare_with_pivot(
    assignments: DataFrame, sets: DataFrame, scheme: Scheme
) -> DataFrame:
    pivots = sets.select("doc_id", "size", "tokens").toDF(
        "pivot", "pivot_size", "pivot_tokens"
    )
    intersection_size = F.size(array_intersect("tokens", "pivot_tokens")).cast("long")
    is_similar = scheme.is_similar(col("common"), col("size"), col("pivot_size"))
    return (
        lookup(
            assignments.join(sets.select("doc_id", "tokens"), "doc_id"), pivots, "pivot"
        )
        .withColumn("common", intersection_size)
        .select(
            *assignments.columns,
            (is_similar | (col("doc_id") == col("pivot"))).alias("matched"),
        )
    )


def _verify_candidates(
    sets: DataFrame, assignments: DataFrame, verify: Callable, block_tokens: int
) -> DataFrame:
    """Split each pivot's matched and unmatched sets into separate blocks, then verify the candidate tiles."""
    group_key = ["pivot", "matched"]
    group_sizes = assignments.groupBy(*group_key).agg(F.sum("size").alias("volume"))
    salt = pmod(xxhash64("doc_id"), ceil(col("volume") / block_tokens))
    block = xxhash64(*group_key, salt).alias("block")
    label = when(col("matched"), col("pivot")).alias("label")
    doc_blocks = store(
        lookup(assignments, group_sizes, group_key).select(
            "doc_id", block, label, "volume"
        )
    )
    tiles = store(
        _open_tiles(_index(sets.join(doc_blocks, "doc_id"), "block", "label", "volume"))
    )
    tile_blocks = tiles.withColumn(
        "block", explode(array_distinct(array("low", "high")))
    )
    docs_to_verify = doc_blocks.join(
        tile_blocks.select("block").distinct(), "block", "left_semi"
    )
    entry = struct(
        "doc_id",
        "size",
        coalesce("label", "doc_id").alias("label"),
        "tokens",
        "signatures",
        "n_short",
    )
    blocks = (
        sets.join(docs_to_verify, "doc_id")
        .groupBy("block")
        .agg(collect_list(entry).alias("sets"))
    )
    is_left = col("block") == col("low")
    left, right = (
        first(when(side, col("sets")), ignorenulls=True) for side in (is_left, ~is_left)
    )
    tile_sets = tile_blocks.join(blocks, "block").repartition("low", "high")
    return map_batches(
        tile_sets.groupBy("low", "high").agg(left.alias("left"), right.alias("right")),
        verify,
        LINK_SCHEMA,
    )


def _open_tiles(meetings: DataFrame) -> DataFrame:
    """Return the block pairs (``low`` <= ``high``) that share a signature and are not already known to be connected.

    Every such pair has a block outside the signature's largest connected pivot group, so only those blocks are needed
    on the probe side of the self-join.
    """
    by_block = meetings.groupBy("signature", "block", "label", "volume")
    entries = store(
        by_block.agg(bool_or("short").alias("short"), count("*").alias("sets"))
    )
    largest_groups = (
        entries.filter(isnotnull("label"))
        .groupBy("signature")
        .agg(max_by("label", "volume").alias("main"))
    )
    probe_entries = lookup(entries, largest_groups, "signature", "left").filter(
        "label IS NULL OR label <> main"
    )
    return (
        probe_entries.alias("one")
        .join(entries.alias("other"), "signature")
        .filter("(one.short OR other.short) AND (one.label = other.label) IS NOT TRUE")
        .filter("one.block <> other.block OR one.sets > 1")
        .select(
            least("one.block", "other.block").alias("low"),
            greatest("one.block", "other.block").alias("high"),
        )
        .distinct()
    )
