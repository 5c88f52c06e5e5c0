"""Deduplicate WARC payloads into revisit records, and join the records of each fetch into a single row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    pmod,
    sha1,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from mailwake.llm.support.steps import (
    materialize_lookup_table,
    store,
    materialize_with_metrics,
)
from mailwake.llm.warc.files import RECORD, load_payload, read_archives
from mailwake.operators.components import connected_components
from mailwake.operators.joins import lookup
from mailwake.scratch import frees_scratch
from mailwake.session import add_optimizer_barrier

# Record types that hold fetched content, types that accompany them, and the WARC profile for deduplicated records.
CONTENT_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def mark_revisits(records: DataFrame, rank: Column, min_bytes: int = 1000) -> DataFrame:
    """Deduplicate response payloads of at least ``min_bytes``, keeping the record with the highest ``rank``, then id.

    Duplicates become revisit records that refer to the original and have an empty payload. Every response gets a
    payload digest header. Responses without an id are never deduplicated. The result has the columns of ``RECORD``.
    """
    is_response = col("record_type") == "response"
    digest = concat(lit("sha256:"), sha2(coalesce("payload", lit(b"")), 256))
    stated_digest = when(is_response, digest).otherwise(col("stated_digest"))
    records = records.select(*RECORD.names, rank.alias("rank")).withColumn(
        "stated_digest", stated_digest
    )
    is_eligible = (
        is_response & (length("payload") >= min_bytes) & isnotnull("record_id")
    )
    originals = (
        records.filter(is_eligible)
        .groupBy("stated_digest")
        .agg(
            F.max(struct("rank", "record_id"))["record_id"].alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    originals = materialize_lookup_table(
        originals, row_bytes=octet_length(concat("stated_digest", "original")) + 32
    )
    flagged = lookup(records, originals, "stated_digest", "left")
    flagged = flagged.withColumn(
        "repeats", is_eligible & (col("record_id") != col("original"))
    )
    revisit_values = {
        "record_type": lit("revisit"),
        "refers_to": col("original"),
        "profile": lit(IDENTICAL_PAYLOAD_PROFILE),
        "payload": lit(b""),
    }
    return flagged.withColumns(
        {
            name: when(col("repeats"), value).otherwise(col(name))
            for name, value in revisit_values.items()
        }
    ).select(*RECORD.names)


def read_captures(
    spark: SparkSession, path: str, companions_per_row: int = 1000
) -> DataFrame:
    """Read the archives under ``path`` into captures (see :func:`assemble_captures`), including content payloads.

    Content payloads make up most of an archive, so they are never shuffled or materialized. Captures are assembled
    without them and repartitioned by source file, then each task loads the payloads from its files. The archives must
    therefore stay in place for as long as the result is used.
    """
    records = read_archives(spark, path)
    companion_payload = when(~col("record_type").isin(*CONTENT_TYPES), col("payload"))
    captures = assemble_captures(
        records.withColumn("payload", companion_payload), companions_per_row
    )
    partition_key = coalesce(
        "content.file", concat_ws(" ", "capture_id", "part", "problem")
    )
    sorted_captures = captures.repartition(partition_key).sortWithinPartitions(
        "content.file", "content.payload_offset"
    )
    # Without the barrier, the optimizer would drop the sort under a downstream join, and every backward seek would
    # decompress the file from the start.
    content = col("content")
    return add_optimizer_barrier(sorted_captures).withColumn(
        "content", content.withField("payload", load_payload(content))
    )


@frees_scratch
def assemble_captures(records: DataFrame, companions_per_row: int = 1000) -> DataFrame:
    """Return one nested row per capture: ``capture_id``, ``content``, ``original``, ``requests`` and ``metadata``.

    ``content`` is the response, revisit or resource record. For a revisit, ``original`` has the ``record_id``,
    ``target_uri``, ``payload_bytes`` and ``payload_digest`` of the record that holds its payload. Records are nested
    with all their columns, regardless of column name, and may come from any file.

    A companion (request or metadata record) is assigned to the content record it is linked to by ``concurrent_to``,
    in either direction, or otherwise to the capture of a linked companion. Companions more than two hops away are
    grouped into connected components, each assigned to an adjacent capture. Ties are broken by the smallest id.

    Orphaned companions are kept as captures without content. Records are deduplicated by id, and a missing id is
    replaced by a hash of the record's fields. Other record types are dropped. A capture with more than
    ``companions_per_row`` companions overflows into extra rows with a higher ``part`` and no content. Reader errors
    are passed through as rows with only ``problem`` set. Empty input produces no rows.
    """
    record = struct(
        *(records[f"`{name.replace('`', '``')}`"] for name in records.columns)
    )
    checksum = xxhash64(to_json(record))
    problem = when(
        isnull("record_type"), col("problem") if "problem" in records.columns else None
    ).cast("string")
    keyed = records.filter(
        col("record_type").isin(*CONTENT_TYPES, *COMPANION_TYPES) | isnotnull(problem)
    ).select(
        coalesce("record_id", F.hex(checksum)).alias("id"),
        record.alias("record"),
        problem.alias("problem"),
    )
    is_content = col("record.record_type").isin(*CONTENT_TYPES)
    deduplicated = store(
        keyed.dropDuplicates(["id"]).withColumn("is_content", is_content)
    )
    valid_records = deduplicated.filter(isnull("problem"))
    errors = deduplicated.select("problem").dropna()

    assignments = _assign_companions(valid_records)
    oversized_captures = (
        assignments.groupBy("capture_id")
        .count()
        .filter(col("count") > companions_per_row)
    )
    part = coalesce(
        pmod(xxhash64("id"), ceil(col("count") / companions_per_row)), lit(0)
    )
    part_assignments = lookup(
        assignments, oversized_captures, "capture_id", "left"
    ).select("id", "capture_id", part.alias("part"))
    grouped = (
        valid_records.filter(~col("is_content"))
        .join(part_assignments, "id")
        .groupBy("capture_id", "part")
    )
    companions = grouped.agg(
        _records_sorted_by_id("request").alias("requests"),
        _records_sorted_by_id("metadata").alias("metadata"),
    )

    contents = valid_records.filter("is_content").select(
        col("id").alias("capture_id"), col("record").alias("content")
    )
    is_revisit = (col("content.record_type") == "revisit") & isnotnull(
        "content.refers_to"
    )
    revisits = contents.filter(is_revisit).withColumn(
        "target", col("content.refers_to")
    )
    targets = materialize_lookup_table(
        revisits.select("target").distinct(), row_bytes=octet_length("target") + 16
    )
    originals = contents.select(
        col("capture_id").alias("target"), _as_original(records).alias("original")
    )
    originals = originals.join(targets, "target", "left_semi")
    resolved_revisits = lookup(revisits, originals, "target", "left").drop("target")
    return (
        contents.filter(~is_revisit)
        .unionByName(resolved_revisits, allowMissingColumns=True)
        .withColumn("part", lit(0).cast("long"))
        .join(companions, ["capture_id", "part"], "full")
        .withColumns(
            {name: coalesce(name, array()) for name in ("requests", "metadata")}
        )
        .unionByName(errors, allowMissingColumns=True)
    )


def _as_original(records: DataFrame) -> Column:
    """Build the ``original`` struct from the content record.

    Reuse the reader's payload size and digest if available, since the payload may have been dropped. Otherwise,
    compute them here.
    """
    payload_stats = {
        "payload_bytes": length("content.payload").cast("long"),
        "payload_digest": sha1("content.payload"),
    }
    if "payload_offset" in records.columns:
        payload_stats = {name: col(f"content.{name}") for name in payload_stats}
    return struct(
        "content.record_id",
        "content.target_uri",
        *(value.alias(name) for name, value in payload_stats.items()),
    )


def _assign_companions(records: DataFrame) -> DataFrame:
    """Map each companion's ``id`` to a ``capture_id``. Only ids are joined, and skewed join keys can be split."""
    directed_edges = records.select(
        "id", explode("record.concurrent_to").alias("other")
    ).filter("id <> other")
    edges = directed_edges.union(directed_edges.select("other", "id"))
    content_ids = records.filter("is_content").select(col("id").alias("other"))
    companion_ids = records.filter(~col("is_content")).select("id")
    direct_matches = (
        edges.join(content_ids, "other", "left_semi")
        .groupBy("id")
        .agg(F.min("other").alias("capture_id"))
    )
    first_hop = store(companion_ids.join(direct_matches, "id", "left"))
    unassigned = first_hop.filter(isnull("capture_id")).select("id")
    second_hop = (
        unassigned.join(
            edges.join(first_hop.toDF("other", "capture_id"), "other"), "id", "left"
        )
        .groupBy("id")
        .agg(F.min("capture_id").alias("capture_id"))
    )
    second_hop, metrics = materialize_with_metrics(
        second_hop, distant=count_if(isnull("capture_id"))
    )
    assigned = first_hop.union(second_hop).filter(isnotnull("capture_id"))
    if not metrics["distant"]:
        return assigned
    return assigned.union(
        store(
            _assign_indirect_companions(
                second_hop.filter(isnull("capture_id")).select("id"), assigned, edges
            )
        )
    )


def _assign_indirect_companions(
    unassigned: DataFrame, assigned: DataFrame, edges: DataFrame
) -> DataFrame:
    """Assign each connected component of ``unassigned`` companions to an adjacent capture.

    A component with no adjacent capture becomes its own capture, keyed by its smallest id.
    """
    edges = store(edges.join(unassigned, "id", "left_semi"))
    parents = connected_components(
        edges.join(unassigned.toDF("other"), "other", "left_semi")
    ).toDF("id", "parent")
    members = unassigned.join(parents, "id", "left").select(
        "id", coalesce("parent", "id").alias("root")
    )
    adjacent_captures = members.join(edges, "id").join(
        assigned.toDF("other", "capture_id"), "other"
    )
    captures = adjacent_captures.groupBy("root").agg(
        F.min("capture_id").alias("capture_id")
    )
    return lookup(members, captures, "root", "left").select(
        "id", coalesce("capture_id", "root").alias("capture_id")
    )


def _records_sorted_by_id(record_type: str) -> Column:
    entries = collect_list(
        when(col("record.record_type") == record_type, struct("id", "record"))
    )
    return array_sort(
        entries, lambda left, right: when(left["id"] < right["id"], -1).otherwise(1)
    )["record"]
