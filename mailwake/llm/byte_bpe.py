"""Byte-level BPE encoding and decoding with tiktoken, using a rank file so that nothing is downloaded."""

import os
from base64 import b64decode
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mailwake.llm.support.arrays import to_list_array, lengths_to_offsets
from mailwake.llm.support.steps import sanitize_text
from mailwake.llm.support.tasks import open_file, with_batch_columns

# Pre-tokenization pattern. Contractions, words, numbers, punctuation and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_RANK_FILE_BYTES = 64 << 20

# A pre-token never continues from non-whitespace into whitespace, or from a letter or digit into punctuation, and the
# pattern has no lookbehind. Splitting a text at these boundaries therefore does not change its pre-tokens.
_SAFE_SPLIT_RE = regex.compile(
    r"\S(?=[ \t\r\n])|[0-9A-Za-z\u4e00-\u9fa5](?=[!-/:-@\u3001\u3002\uff0c])"
)
_LONG_WHITESPACE_RE = regex.compile(r"(?<!\s)(\s{1000,}(?!\S))")


def default_rank_file() -> str:
    """Return the path of the multilingual vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)


def encode(
    documents: DataFrame, rank_file: str, chunk_chars: int = 1 << 15
) -> DataFrame:
    """Tokenize ``text`` without truncation into ``token_ids`` and ``n_tokens``, replacing columns of those names.

    There are no special tokens. A null or empty text has no tokens, and duplicate rows are preserved. Long texts are
    encoded in chunks of about ``chunk_chars`` characters, which does not affect the result.
    """
    ranks = _broadcast_ranks(documents, rank_file)

    def encode_batch(texts: pa.Array) -> pa.RecordBatch:
        codec = _get_codec(ranks.value)
        ids = [codec.encode(text, chunk_chars) for text in texts.tolist()]
        counts = np.array([len(row) for row in ids], np.int64)
        return pa.record_batch(
            {
                "token_ids": to_list_array(
                    _concat_ids(ids), lengths_to_offsets(counts)
                ),
                "n_tokens": counts,
            }
        )

    return with_batch_columns(
        documents,
        encode_batch,
        "token_ids array<int>, n_tokens long",
        sanitize_text("text"),
    )


def decode(df: DataFrame, rank_file: str) -> DataFrame:
    """Decode ``token_ids`` to raw bytes in ``decoded``, replacing a column of that name.

    The bytes may not be valid UTF-8, as a slice of ids can end inside a character. The result is null if the list is
    null, or contains a null or an out-of-vocabulary id.
    """
    ranks = _broadcast_ranks(df, rank_file)

    def decode_batch(id_lists: pa.ListArray) -> pa.RecordBatch:
        codec = _get_codec(ranks.value)
        decoded = [
            codec.decode(ids.values) if ids.is_valid else None for ids in id_lists
        ]
        return pa.record_batch({"decoded": pa.array(decoded, pa.binary())})

    return with_batch_columns(df, decode_batch, "decoded binary", col("token_ids"))


def split_into_chunks(text: str, chunk_chars: int) -> Iterator[str]:
    """Split a text at the first safe pre-token boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _SAFE_SPLIT_RE.search(text, start + chunk_chars):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


class _Codec:
    def __init__(self, rank_lines: bytes):
        self.ranks = {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_lines.strip().splitlines())
        }
        self.splitting = self._encoding(SPLIT_PATTERN)

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def encode(self, text: str, chunk_chars: int) -> np.ndarray:
        if len(text) <= chunk_chars:
            return _encode_to_ids(self.splitting, text)
        # A long whitespace run is a single pre-token and would overflow the stack of tiktoken's regex engine.
        parts = (
            part
            for chunk in split_into_chunks(text, chunk_chars)
            for part in enumerate(_LONG_WHITESPACE_RE.split(chunk))
        )
        return _concat_ids(
            [
                _encode_to_ids(self.unsplit if index % 2 else self.splitting, part)
                for index, part in parts
            ]
        )

    def decode(self, ids: pa.Array) -> bytes | None:
        try:
            return (
                None
                if ids.null_count
                else self.splitting.decode_bytes(ids.to_numpy().tolist())
            )
        except (KeyError, OverflowError):
            return None

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


@lru_cache(maxsize=2)
def _get_codec(rank_lines: bytes) -> _Codec:
    return _Codec(rank_lines)


def _encode_to_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    return np.array(encoding.encode_ordinary(text), np.int32)


def _concat_ids(ids: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int32), *ids])


def _broadcast_ranks(df: DataFrame, rank_file: str) -> Broadcast:
    """Broadcast the rank file's contents to the executors, so that only the driver needs the file."""
    with open_file(rank_file) as file:
        if file.size() > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{rank_file} is too large to be a vocabulary")
        return df.sparkSession.sparkContext.broadcast(file.read())
