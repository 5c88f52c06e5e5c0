"""Test chunked BPE encoding against unchunked tiktoken output, and verify lossless round trips."""

from base64 import b64decode
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
import tiktoken

from mailwake.llm import byte_bpe, queries
from tests.builders import values
from tests.llm.corpus import (
    make_documents,
    collect_records,
    table,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks() -> str:
    return byte_bpe.default_rank_file()


@pytest.fixture(scope="module")
def whole_texts(ranks) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(ranks).read_bytes().splitlines())
    vocabulary = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary,
        special_tokens={},
    )


@pytest.mark.parametrize("chunk_chars", [0, 7, 1 << 15])
def test_chunked_encoding_matches_tiktoken_and_round_trips(
    spark, ranks, whole_texts, chunk_chars
):
    random = Random(1)
    fragments = [
        *"it's'll 12.,\n\t\r\xa0\x1c\x85\0é水。😀",
        "  ",
        "word",
        "<|endoftext|>",
    ]
    texts = [
        "".join(random.choices(fragments, k=random.randrange(60))) for _ in range(1500)
    ]
    texts += [
        f"a{space * 1500}{suffix}"
        for space in (" ", "\n", " \n", "　")
        for suffix in ("", "b", " b", "'s")
    ]
    rows = collect_records(
        byte_bpe.decode(
            byte_bpe.encode(make_documents(spark, texts), ranks, chunk_chars), ranks
        ),
        "doc_id",
    )
    assert [row["token_ids"] for row in rows] == list(
        map(whole_texts.encode_ordinary, texts)
    )
    assert [row["decoded"] for row in rows] == [text.encode() for text in texts]


def test_sample_token_counts_and_hashes_match_tiktoken(
    spark, sample_folder, whole_texts
):
    texts = values(
        queries.read_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    encoded = (
        (doc_id, list(map(str, whole_texts.encode_ordinary(text))))
        for doc_id, text in texts
    )
    expected = [
        (doc_id, len(ids), sha256(",".join(ids).encode()).hexdigest())
        for doc_id, ids in encoded
    ]
    assert (
        values(
            queries.token_round_trip(spark, sample_folder),
            "doc_id",
            "n_tokens",
            "ids_sha256",
        )
        == expected
    )


def test_edge_case_rows_and_long_texts_round_trip(spark, ranks):
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, " " * 2_000_000 + "x"),
        (3, "a" * 1_200_000),
        (4, "so on " * 300_000),
    ]
    edge_case_df = add_conflicting_columns(
        table(spark, "doc_id long, text string", rows),
        "token_ids",
        "n_tokens",
        "decoded",
    )
    decoded_df = byte_bpe.decode(byte_bpe.encode(edge_case_df, ranks), ranks)
    checks_df = decoded_df.selectExpr(
        "doc_id", "decoded = binary(coalesce(text, '')) AND n_tokens = size(token_ids)"
    )
    assert values(checks_df) == [(doc_id, True) for doc_id, _ in rows]
    assert byte_bpe.encode(make_documents(spark, []), ranks).isEmpty()


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, ranks, whole_texts):
    partial_utf8_ids = [whole_texts.encode_single_token(b"\xf0")]
    token_id_lists = [partial_utf8_ids, [], None, [1, None], [-1], [10**6]]
    decoded_df = byte_bpe.decode(
        table(spark, "id long, token_ids array<int>", enumerate(token_id_lists)), ranks
    )
    assert [row["decoded"] for row in collect_records(decoded_df, "id")] == [
        b"\xf0",
        b"",
        None,
        None,
        None,
        None,
    ]
