"""Tests for shard assignment against a pure-Python interleaving, and for its balance and ordering guarantees."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, struct, xxhash64

from mailwake.llm import sharding
from mailwake.llm.sharding import assign_shards, write_shards
from mailwake.session import settings
from tests.builders import values
from tests.comparing import track_shuffle_rows_per_task
from tests.llm.corpus import random_text, table, add_conflicting_columns

SCHEMA = "doc_id long, text string, source string"
SOURCE_SIZES = {"hot": 700, "web": 230, None: 61, "": 9, "rare": 1}


@pytest.fixture(scope="module")
def mixed(spark):
    rng = Random(1)
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return table(
        spark,
        SCHEMA,
        (
            (doc_id, random_text(rng, 5), source)
            for doc_id, source in enumerate(sources)
        ),
    )


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert (
        max(sizes[shard] for shard in range(num_shards))
        - min(sizes[shard] for shard in range(num_shards))
        <= 1
    )


def test_orders_rows_by_fractional_rank_within_shuffled_sources(mixed):
    seed, copy_index = lit(5), lit(0).cast("long")
    sort_key = xxhash64(seed, sharding._digest(struct("*")), copy_index)
    phase = xxhash64(seed, sharding._digest(struct("source")))
    ranks, fractional_ranks = Counter(), {}
    for _, doc_id, source, phase_hash in values(
        mixed.select(sort_key.alias("draw"), "doc_id", "source", phase.alias("phase"))
    ):
        fractional_ranks[doc_id] = (
            ranks[source] + (phase_hash % 2**64 >> 32) / 2**32
        ) / SOURCE_SIZES[source]
        ranks[source] += 1
    assignments = values(assign_shards(mixed, 7, seed=5), "shard", "slot", "doc_id")
    assert [doc_id for *_, doc_id in assignments] == sorted(
        fractional_ranks, key=fractional_ranks.get
    )
    assert_balanced_and_contiguous([row[:2] for row in assignments], 7)


def test_every_shard_prefix_preserves_source_distribution(mixed):
    counts = Counter()
    for shard, slot, source in values(
        assign_shards(mixed, 16), "shard", "slot", "source"
    ):
        counts[shard, source] += 1
        for name, size in SOURCE_SIZES.items():
            proportion = size / sum(SOURCE_SIZES.values())
            assert abs(counts[shard, name] - proportion * (slot + 1)) < 2 * (
                1 + len(SOURCE_SIZES) * proportion
            )


def test_assignment_depends_only_on_rows_and_seed(mixed):
    def collect_assignments(df, seed: int) -> list[tuple]:
        return values(assign_shards(df, 4, seed=seed), "doc_id", "shard", "slot")

    baseline = collect_assignments(mixed, 1)
    assert baseline == collect_assignments(mixed.repartition(5, "text"), 1)
    assert len(set(baseline) & set(collect_assignments(mixed, 2))) < 10


def test_singleton_strata_are_spread_across_all_shards(spark):
    df = spark.range(2000).selectExpr(
        "id", "if(id < 1600, 'big', string(id)) AS source", "'en' AS lang"
    )
    singleton_counts = Counter(
        values(
            assign_shards(df, 4, ["source", "lang"]).filter("source <> 'big'"), "shard"
        )
    )
    assert len(singleton_counts) == 4 and min(singleton_counts.values()) > 70


def test_write_shards_preserves_rows_and_assigns_contiguous_slots(spark, tmp_path):
    rows = [
        (None, None, None),
        (None, "", None),
        (1, "é" * 2_000_000, "a"),
        (1, "other", "a"),
        *[(2, "x", "b")] * 30,
    ]
    docs_df = add_conflicting_columns(
        table(spark, SCHEMA, rows), "shard", "slot", "copies", "stratum", "position"
    )
    written_df = write_shards(docs_df, f"{tmp_path}/shards", 3)
    assert values(written_df.select(docs_df.drop("shard", "slot").columns)) == values(
        docs_df.drop("shard", "slot")
    )
    assert_balanced_and_contiguous(values(written_df, "shard", "slot"), 3)


def test_shard_part_files_are_in_slot_order(spark, mixed, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(mixed, f"{tmp_path}/shards", 2)
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/part-*"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_hot_sources_and_duplicate_rows_do_not_skew_tasks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_COPIES_PER_BLOCK", 100)
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "string(id % 3 < 2) AS source"
    )
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, no_coalesce_conf), track_shuffle_rows_per_task(
        spark
    ) as rows_per_task:
        assignments = values(assign_shards(df, 8), "shard", "slot", "doc_id")
    assert_balanced_and_contiguous([row[:2] for row in assignments], 8)
    assert max(rows_per_task) < 10_000
    assert (
        min(Counter(shard for shard, _, doc_id in assignments if doc_id == 0).values())
        > 2300
    )


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards(mixed, tmp_path, count):
    assignments = values(
        write_shards(mixed.filter(f"doc_id < {count}"), f"{tmp_path}/shards", 16),
        "shard",
        "slot",
    )
    assert len(assignments) == count
    assert_balanced_and_contiguous(assignments, 16)


def test_rejects_zero_shards(mixed):
    with pytest.raises(ValueError):
        assign_shards(mixed, 0)
