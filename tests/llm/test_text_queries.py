"""Tests for the text queries against their reference SQL, and end-to-end tests for the corpus pipeline."""

from collections import Counter
from hashlib import sha256
from pathlib import Path
from random import Random
from zlib import crc32

import pytest

import corpus_pipeline
from mailwake import scratch
from mailwake.llm import byte_bpe, queries
from tests.builders import values
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    apply_random_edits,
    random_text,
    table,
    add_conflicting_columns,
)
from tests.llm.test_sharding import assert_balanced_and_contiguous

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            queries.document_likelihoods, queries.UNIGRAM_SCORES_SQL, id="likelihoods"
        ),
        pytest.param(
            queries.quality_verdicts, queries.QUALITY_MEASURES_SQL, id="quality"
        ),
        pytest.param(
            queries.near_duplicate_classes,
            queries.SHINGLE_COMPONENTS_SQL,
            id="near duplicates",
        ),
        pytest.param(queries.secret_findings, queries.SECRET_COUNTS_SQL, id="secrets"),
        pytest.param(
            queries.top_collocations, queries.TOP_COLLOCATIONS_SQL, id="collocations"
        ),
        pytest.param(
            queries.filter_interactions,
            queries.FILTER_INTERACTIONS_SQL,
            id="filter interactions",
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_folder, query, statement):
    expected = run_sql(sample_folder, statement)
    assert len(expected) > 0
    assert_same_rows(
        query(spark, sample_folder).select(expected.column_names), expected
    )


def test_token_round_trip_preserves_sample_documents(spark, sample_folder):
    texts = values(
        queries.read_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    digests = [(doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in texts]
    assert (
        values(
            queries.token_round_trip(spark, sample_folder), "doc_id", "decoded_sha256"
        )
        == digests
    )


def test_sample_documents_are_split_into_sixteen_balanced_shards(spark, sample_folder):
    texts = values(
        queries.read_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    shards_df = queries.mixed_shards(spark, sample_folder)
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "rows", None)
        for doc_id, text in texts
    ]
    assert (
        values(shards_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert_balanced_and_contiguous(values(shards_df, "shard", "slot"), 16)


def write_tables(
    spark,
    folder: Path,
    documents: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> None:
    docs_df = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, documents),
        "kept",
        "component_id",
        "item_id",
        "n_tokens",
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_pipeline_filters_and_redacts_injected_documents_and_cleans_up_scratch(
    spark, tmp_path, monkeypatch
):
    rng = Random(1)
    clean_texts = [random_text(rng, 150) for _ in range(100)]
    benchmark_text = random_text(rng, 30)
    pii_prefix = random_text(rng, 40)
    null_id_text = random_text(rng, 40)
    long_text = random_text(rng, 100_000)
    injected_docs = {
        100: random_text(rng, 50).replace(" ", "$$$ "),
        101: clean_texts[1],
        102: apply_random_edits(rng, clean_texts[2], 1),
        103: f"{random_text(rng, 90)} {apply_random_edits(rng, benchmark_text, 3)}",
        # The email address and password are fake.
        104: f"{pii_prefix} nobody@shop.example password=not-a-real-one",
        105: None,
        106: "",
        107: long_text,
        None: null_id_text,
        7: clean_texts[7],
    }
    rows = [
        (doc_id, text, "en", None, None)
        for doc_id, text in [*enumerate(clean_texts), *injected_docs.items()]
    ]
    write_tables(
        spark,
        tmp_path,
        rows,
        [(doc_id, 1) for doc_id in range(100)],
        [(1, benchmark_text)],
    )
    monkeypatch.setattr(scratch, "shared_folder", lambda _: f"{tmp_path}/shared")
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    expected = [
        (None, null_id_text),
        *enumerate(clean_texts),
        (104, f"{pii_prefix} <EMAIL> <SECRET>"),
        (107, long_text),
    ]
    decoded_df = byte_bpe.decode(tokens_df, byte_bpe.default_rank_file())
    assert values(decoded_df, "doc_id", "decoded", "n_chars") == [
        (n, text.encode(), len(text)) for n, text in expected
    ]
    assert len(list((tmp_path / "shared").iterdir())) == 1


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [None, 3, 4, 4]),
        ("near_duplicates", [None, 1, 2, 3, 4]),
        ("decontamination", [None, 1, 2, 4, 4]),
        ("personal_data", [None, 1, 2, 3, 4, 4]),
        ("byte_bpe", [None, 1, 2, 3, 4, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, kept):
    rng = Random(2)
    benchmark_text = random_text(rng, 30)
    duplicate_text = random_text(rng, 60)
    texts = [
        (None, random_text(rng, 60)),
        (1, None),
        (2, ""),
        (3, f"{random_text(rng, 50_000)} {benchmark_text}"),
        *[(4, duplicate_text)] * 2,
    ]
    write_tables(
        spark,
        tmp_path,
        [(*row, None, None, None) for row in texts],
        [(None, None)],
        [(1, benchmark_text), (2, None)],
    )
    docs_df = queries.read_table(spark, str(tmp_path), "documents")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path)).toArrow()
    assert Counter(result["doc_id"].to_pylist()) == Counter(kept)
    assert result.column_names == docs_df.columns or name == "byte_bpe"


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
