"""Tests for the packed shuffle, hash arrays, sieve (approximate membership filter) and size-checked broadcast."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from mailwake.llm.support import sieve, steps
from mailwake.llm.support.arrays import Words, hash_columns, stable_argsort
from mailwake.llm.support.hash_arrays import HashArrays
from mailwake.llm.support.packed import BLOCK_SCHEMA, Exchange, hash_to_partition
from mailwake.llm.support.tasks import map_batches, publish_file
from tests.builders import values
from tests.comparing import get_physical_plan


def test_words_split_on_ascii_whitespace_only():
    words = Words.of(pa.array(["cut", "", " a\x0bb\x0c\r\n", "a\xa0b\x1cc", "\t"])[1:])
    assert words.spellings.tolist() == ["a", "b", "a\xa0b\x1cc"]
    assert words.counts.tolist() == [0, 2, 1, 0]


def test_word_hashes_are_consistent_and_do_not_collide():
    words = [
        "".join(fragments)
        for length in range(1, 6)
        for fragments in product(["a", "\0", "abcdefgh", "é" * 4], repeat=length)
    ]
    hashes = Words.of(pa.array([" ".join(words), "\n".join(words)])).hashes.reshape(
        2, -1
    )
    assert (hashes[0] == hashes[1]).all() and len(set(hashes[0])) == len(set(words))
    assert len(Words.of(pa.array([], pa.string())).hashes) == 0


@pytest.mark.parametrize("high", [0, 1 << 63])
def test_stable_argsort_orders_keys_differing_only_in_low_bits(high):
    keys = np.random.default_rng(0).integers(
        50, size=1000, dtype=np.uint64
    ) + np.uint64(high)
    assert stable_argsort(keys)[0].tolist() == np.argsort(keys, kind="stable").tolist()


@pytest.mark.parametrize("fan_out", [512, 3])
def test_exchange_routes_records_to_their_partition_in_one_or_more_hops(spark, fan_out):
    exchange = Exchange(2, 23, lambda records: records[1], fan_out)
    df = spark.range(-3000, 3000, numPartitions=3).withColumn("hash", xxhash64("id"))

    def send_batch(batch):
        return exchange.send(
            np.stack([column.to_numpy() for column in batch.columns]).view(np.uint64)
        )

    def check_partition(partition_id, records):
        in_correct_partition = hash_to_partition(records[1], 23) == partition_id
        return pa.record_batch(
            [*records.view(np.int64), in_correct_partition], ["id", "hash", "at_home"]
        )

    received_df = exchange.receive(
        map_batches(df, send_batch, BLOCK_SCHEMA),
        check_partition,
        "id long, hash long, at_home boolean",
    )
    assert values(received_df) == values(df.withColumn("at_home", lit(True)))


@pytest.mark.parametrize("size", [0, 2, 50_000])
def test_hash_arrays_behave_like_a_dictionary(tmp_path, size):
    keys = hash_columns([np.arange(size + 500, dtype=np.uint64)])
    stored_values = np.stack([keys % 300 + 1, keys % 7]) * (np.arange(len(keys)) < size)
    arrays = HashArrays(f"file://{tmp_path}", shards=5, fields=2)
    for shard in range(5):
        shard_indices = np.flatnonzero(hash_to_partition(keys[:size], 5) == shard)
        arrays.write_shard(shard, keys[shard_indices], stored_values[:, shard_indices])
    lookup_indices = np.random.default_rng(1).integers(len(keys), size=2 * len(keys))
    assert (
        arrays.lookup(keys[lookup_indices]) == stored_values[:, lookup_indices]
    ).all()


def test_exact_hash_arrays_distinguish_keys_with_same_bucket_and_low_32_bits(tmp_path):
    arrays = HashArrays(str(tmp_path), shards=1, fields=1, exact=True)
    keys = np.array([3 << 32 | 7, 1 << 32 | 7, 2 << 32 | 7], np.uint64)
    arrays.write_shard(0, keys[:2], np.array([[30, 10]], np.uint64))
    assert arrays.lookup(keys).tolist() == [[30, 10, 0]]


def test_failed_task_does_not_publish_partial_file(tmp_path):
    with pytest.raises(OSError), publish_file(f"{tmp_path}/file") as stream:
        stream.write(b"half")
        raise OSError("the executor is lost")
    assert not (tmp_path / "file").exists()


@pytest.mark.parametrize(
    "max_words, most_false_hits", [(sieve.MAX_WORDS, 2), (16, 5000)]
)
def test_sieve_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_false_hits
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    df = spark.range(6000).withColumn("key", xxhash64("id"))
    key_filter = sieve.build_sieve(df.filter("id < 1000"), "key")
    candidate_indices = sieve.may_contain(
        key_filter, df.toArrow()["key"].to_numpy().view(np.uint64)
    )
    assert len(key_filter.value) <= max_words
    assert (
        candidate_indices[:1000].tolist() == list(range(1000))
        and len(candidate_indices) <= 1000 + most_false_hits
    )


def test_lookup_table_is_broadcast_only_below_size_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    small_df, large_df = (
        steps.materialize_lookup_table(session.range(9), row_bytes)
        for row_bytes in (8, steps.BROADCAST_THRESHOLD_BYTES)
    )
    assert "Broadcast" in get_physical_plan(session.range(99).join(small_df, "id"))
    assert "Broadcast" not in get_physical_plan(session.range(99).join(large_df, "id"))
