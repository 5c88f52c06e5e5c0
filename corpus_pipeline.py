"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact PII, tokenize.

``folder`` holds the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage consumes the full output of
the previous one, and all but the last return their input columns. Empty input produces empty output.
Texts are never truncated, and extra columns pass through regardless of name, except that the last two stages
overwrite ``n_chars``, ``token_ids`` and ``n_tokens``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from mailwake.llm import byte_bpe, decontamination, jaccard, pii, quality, secret_scan
from mailwake.llm.queries import read_table
from mailwake.llm.support.steps import configure_for_text, store, sanitize_text
from mailwake.scratch import owned_scratch, new_scratch_path, temporary_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows that fail the calibrated rules, including null and empty texts. Duplicate rows get the same result."""
    return quality.filter_by_quality(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest id. Texts without words and null ids are not clustered."""
    configure_for_text(spark)
    return jaccard.keep_one_per_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop all rows of every id whose text contains a benchmark item. Null and empty texts never match."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, folder, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Replace PII and credentials with tags and recompute ``n_chars``. All rows are kept; null text stays null."""
    configure_for_text(spark)
    redacted = pii.redact(
        docs,
        pii.train_classifier(docs),
        secrets=secret_scan.secret_spans(sanitize_text("text")),
    )
    return redacted.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``. A null or empty text has no tokens."""
    configure_for_text(spark)
    return byte_bpe.encode(docs, byte_bpe.default_rank_file()).drop("text")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the folder's documents. Each stage is materialized as Parquet; only the last output is kept."""
    docs = read_table(spark, folder, "documents")
    output_path = new_scratch_path(spark, "tokenized-corpus")
    with temporary_folder(spark, "corpus-stages") as staging_dir:
        for name, stage in STAGES:
            with owned_scratch(spark):
                docs = store(
                    stage(spark, docs, folder),
                    (
                        output_path
                        if stage is STAGES[-1][1]
                        else (staging_dir / name).path
                    ),
                )
    return docs
