"""Queries that run the text operators on a folder of tables, with reference DuckDB SQL for the results it can express."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from mailwake.llm import (
    byte_bpe,
    collocations,
    decontamination,
    filter_audit,
    html_text,
    jaccard,
    kneser_ney,
    pii,
    quality,
    secret_scan,
    sharding,
)
from mailwake.llm.support.steps import configure_for_text
from mailwake.scratch import new_scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Configure the session for long texts and read a Parquet table from the folder."""
    return configure_for_text(spark).read.parquet(f"{folder}/{name}.parquet")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model trained on 6/7 of the corpus and an add-one unigram baseline."""
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    documents = read_table(spark, folder, "documents").select(
        "doc_id", is_held_out.alias("held_out"), "text"
    )
    model = kneser_ney.train(
        documents.filter(~col("held_out")), new_scratch_path(spark, "language-model")
    )
    return kneser_ney.score(documents, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_WORDS_SQL = _WORDS_SQL.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)

UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out, unnest({_LOWERCASE_WORDS_SQL} || [' ']) AS token
                FROM documents),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document that contains a verbatim or edited copy of a benchmark item, with the item and the match."""
    return decontamination.find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every document with rules calibrated to at most 5% false rejections per language, at 95% confidence."""
    results = quality.evaluate_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "rejected_by",
        "severity",
        "tolerance",
    )


QUALITY_MEASURES_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS spelled, count(*) OVER eight AS width
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)),
repeats AS (FROM windows WHERE width = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS repeated FROM repeats, range(8) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the smallest id in its connected component (five-word shingle Jaccard similarity >= 0.8)."""
    return jaccard.near_duplicate_classes(read_table(spark, folder, "documents")).drop(
        "text_hash"
    )


SHINGLE_COMPONENTS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS total
    FROM (SELECT doc_id, {_LOWERCASE_WORDS_SQL} AS list FROM documents)),
shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS s
    FROM words QUALIFY place <= greatest(total - 4, 1)),
sizes AS (SELECT doc_id, count(s) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sets AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sets a JOIN sets b USING (s)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, one) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, size AS n_shingles, min(one) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL"""


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of the token ids and the decoded bytes."""
    rank_file = byte_bpe.default_rank_file()
    decoded = byte_bpe.decode(
        byte_bpe.encode(read_table(spark, folder, "documents"), rank_file), rank_file
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the credentials in every document."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    findings = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    return _build_span_report(
        findings,
        "secrets",
        F.filter("secrets", lambda span: span["kind"].isin(base_kinds)),
        base_kinds,
    )


SECRET_COUNTS_SQL = r"""
SELECT doc_id,
       len(list_filter(regexp_extract_all(body,
           '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 2),
           lambda found: length(found) >= 8)) AS n_assign,
       len(list_filter(regexp_extract_all(body, 'AKIA[A-Z0-9]+'), lambda found: length(found) >= 16)) AS n_access,
       len(list_filter(regexp_extract_all(body, '[0-9a-f]+'), lambda found: length(found) >= 32)) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)"""


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the PII in every document, using a classifier trained on the same documents."""
    documents = read_table(spark, folder, "documents")
    findings = pii.find_personal_data(documents, pii.train_classifier(documents))
    return _build_span_report(
        findings,
        "personal_data",
        F.filter("personal_data", lambda span: span["is_base"]),
        pii.BASE_KINDS,
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title and the formatted visible text of every page."""
    return html_text.extract_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "title", "text"
    )


def mixed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to 16 shards of equal length, stratified by source, and return the shard assignments."""
    shards = sharding.write_shards(
        read_table(spark, folder, "documents"), new_scratch_path(spark, "shards"), 16
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return shards.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases of two to four words that occur at least 30 times."""
    phrases = collocations.frequent_phrases(read_table(spark, folder, "documents"))
    return collocations.select_top_collocations(
        collocations.score_collocations(phrases)
    ).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "lang_words AS n",
        "score",
    )


TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')),
           '[^\x20\x09]+') AS words
    FROM documents),
starts AS (SELECT lang, unnest(list_transform(words, lambda word, place: words[place:place + 3])) AS ahead FROM pieces),
counts AS (
    SELECT lang, ahead[:width] AS words, count(*) AS f FROM starts, range(1, 5) widths(width)
    WHERE len(ahead) >= width GROUP BY ALL),
candidates AS (FROM counts WHERE len(words) > 1 AND f >= 30),
scored AS (
    SELECT c.lang, c.words, c.f AS a, head.f AS l, tail.f AS r, 2000000 * a // (l + r) AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:cut]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1),
standing AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM scored s
    WHERE NOT EXISTS (
        FROM candidates c WHERE c.lang = s.lang AND len(c.words) > len(s.words) AND 100 * c.f >= 80 * s.a
         AND contains(' ' || array_to_string(c.words, ' ') || ' ', ' ' || array_to_string(s.words, ' ') || ' ')))
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM standing JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) USING (lang) QUALIFY rank <= 2000"""


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per source, what each of five filters removes at each step of all 120 filter orderings."""
    failures = filter_audit.standard_failures(read_table(spark, folder, "documents"))
    audit = filter_audit.audit_filter_orders(
        failures, read_table(spark, folder, "labels")
    )
    return audit.select(*(name for name in audit.columns if name != "filter"), "filter")


FILTER_INTERACTIONS_SQL = f"""
WITH RECURSIVE letters(letter) AS (SELECT unnest(['A', 'B', 'C', 'D', 'E'])),
orders(filter_order) AS (
    SELECT '' UNION ALL SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)),
split AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body, {_WORDS_SQL} AS words FROM documents),
judged AS (
    SELECT part, quality, toxic,
           concat(if(len(words) < 200, 'A', ''), if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM split LEFT JOIN labels USING (doc_id)),
steps AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, filter_order[:step - 1], '') <> failed AS gone
    FROM judged, orders, range(1, 6) places(step) WHERE length(filter_order) = 5)
SELECT part, filter_order, step::INTEGER AS step, count(*) FILTER (NOT fails AND NOT gone) AS kept,
       count(*) FILTER (fails AND NOT gone) AS removed, count(*) FILTER (fails AND gone) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
       count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS filter
FROM steps GROUP BY part, filter_order, step, letter"""


def _build_span_report(
    findings: DataFrame, spans_col: str, base_spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Return base span counts per kind, a digest of the base spans, and all spans formatted as ``kind:start:end``."""

    def format_spans(column: str) -> Column:
        entries = transform(
            column,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans("base"), 256).alias("base_sha256")
    with_base = findings.select("doc_id", spans_col, base_spans.alias("base"))
    return with_base.select(
        "doc_id",
        *map(count_base_spans, base_kinds),
        digest,
        format_spans(spans_col).alias("spans"),
    )
