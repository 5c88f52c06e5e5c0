"""Tests for lossless WARC round trips and capture assembly, using synthetic records."""

import gzip
from hashlib import sha1
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from mailwake.llm.warc import (
    RECORD,
    assemble_captures,
    mark_revisits,
    read_archives,
    read_captures,
    write_archives,
)
from tests.builders import values
from tests.comparing import get_physical_plan
from tests.llm.corpus import collect_records, add_conflicting_columns


def make_record(
    record_id: str | None, record_type: str | None, *concurrent_to: str | None, **fields
) -> dict:
    return {
        "record_id": record_id,
        "record_type": record_type,
        "concurrent_to": list(concurrent_to),
        **fields,
    }


def summarize_captures(captures_df) -> list[tuple]:
    """Return each capture's ID, content record type, request record IDs and metadata record IDs."""
    return values(
        captures_df,
        "capture_id",
        "content.record_type",
        "requests.record_id",
        col("metadata.record_id").alias("notes"),
    )


def test_archive_round_trip_is_lossless(spark, frames, tmp_path):
    payloads = [
        b"",
        bytes(range(256)),
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        b"long" * 3_000_000,
    ]
    http_fields = {
        "content_type": "application/http; msgtype=response",
        "http_head": "HTTP/1.1 200 OK\r\nServer: none",
    }
    rows = [
        make_record(f"<r{n}>", "response", "<a>", "<b>", payload=payload, **http_fields)
        for n, payload in enumerate(payloads)
    ]
    rows += [
        make_record(
            "<s>", "resource", payload=payloads[2], target_uri="http://shop.example/ü"
        )
    ] * 2
    input_df = frames.of(RECORD, rows)
    path = f"{tmp_path}/with space"
    write_archives(add_conflicting_columns(input_df, "record", "problem"), path)
    actual_df = read_archives(spark, path)
    assert collect_records(
        actual_df.select(RECORD.names), "record_id"
    ) == collect_records(input_df, "record_id")
    assert set(values(actual_df, "payload_bytes", "payload_digest")) == {
        (len(x), sha1(x).hexdigest()) for x in payloads
    }
    with pytest.raises(FileExistsError):
        write_archives(input_df, path)


def test_serialized_record_conforms_to_warc_spec(frames, tmp_path):
    write_archives(
        frames.of(
            RECORD, [make_record("<r>", "request", None, target_uri="a\r\nb")]
        ).coalesce(1),
        str(tmp_path),
    )
    assert gzip.decompress((tmp_path / "part-000000.warc.gz").read_bytes()) == (
        b"WARC/1.1\r\nWARC-Type: request\r\nWARC-Record-ID: <r>\r\nWARC-Target-URI: a%0D%0Ab\r\n"
        b"Content-Length: 0\r\n\r\n\r\n\r\n"
    )


def test_reports_corrupt_records_and_reads_valid_ones(spark, tmp_path):
    # These files are corrupted on purpose.
    valid_record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <r>\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(
        valid_record
        + b"junk\nWARC/1.0\r\nContent-Length: x\r\n\r\n"
        + valid_record
        + valid_record[:-5]
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )
    records_df = read_archives(spark, str(tmp_path))
    assert (
        values(records_df.filter("problem IS NULL"), "record_id", "payload")
        == [("<r>", b"ok")] * 3
    )
    assert len(values(records_df.filter("problem IS NOT NULL"), "problem")) == 3
    captures_df = read_captures(spark, str(tmp_path))
    assert values(captures_df.filter("problem IS NULL"), "content.payload") == [b"ok"]
    assert set(values(captures_df, "problem")) == set(values(records_df, "problem"))


def test_read_captures_loads_payloads_except_for_revisits(spark, frames, tmp_path):
    payloads = {f"r{i:02}": bytes([i]) * (i * 9000) for i in range(20)} | {
        "s": b"\1" * 9000
    }
    http_fields = {
        "content_type": "application/http; msgtype=response",
        "http_head": "HTTP/1.1 200 OK",
    }
    rows = [
        make_record(record_id, "response", payload=payload, **http_fields)
        for record_id, payload in payloads.items()
    ]
    rows += [
        make_record(
            f"note-{record_id}", "metadata", record_id, payload=record_id.encode()
        )
        for record_id in [*payloads, "gone"]
    ]
    write_archives(
        mark_revisits(frames.of(RECORD, rows), lit(0)).repartition(3), str(tmp_path)
    )
    captures_df = read_captures(spark, str(tmp_path))
    actual_df = captures_df.selectExpr(
        "string(metadata[0].payload) AS name",
        "content.payload",
        "original.payload_bytes",
    )
    expected = [
        (record_id, b"", 9000) if record_id == "r01" else (record_id, payload, None)
        for record_id, payload in payloads.items()
    ]
    assert values(actual_df) == [("gone", None, None), *expected]
    assert "payload_offset ASC" in get_physical_plan(
        actual_df.join(spark.range(1).selectExpr("string(id) AS name"), "name", "left")
    )


def test_captures_match_connected_components_of_random_graph(frames):
    rng, record_types, edges = Random(1), {}, {}
    for fetch_index in range(80):
        record_ids = [f"{rng.getrandbits(40):x}" for _ in range(rng.randint(1, 7))]
        record_types |= {
            record_id: rng.choice(["request", "metadata"]) for record_id in record_ids
        }
        record_types |= {record_ids[0]: "response"} if fetch_index % 5 else {}
        edges |= {record_id: [] for record_id in record_ids}
        for i in range(1, len(record_ids)):
            src, dst = rng.sample([record_ids[i], rng.choice(record_ids[:i])], 2)
            edges[src].append(dst)

    def find_component(visited: set[str]) -> set[str]:
        neighbors = {
            node
            for src in edges
            for dst in edges[src]
            if {src, dst} & visited
            for node in (src, dst)
        }
        return visited if neighbors <= visited else find_component(visited | neighbors)

    expected = []
    for component in {
        tuple(sorted(find_component({record_id}))) for record_id in record_types
    }:
        content_ids, *companion_ids = (
            [x for x in component if record_types[x] == record_type]
            for record_type in ("response", "request", "metadata")
        )
        expected.append(
            (
                (content_ids or component)[0],
                "response" if content_ids else None,
                *companion_ids,
            )
        )
    rows = [
        make_record(record_id, record_types[record_id], *linked_ids)
        for record_id, linked_ids in edges.items()
    ]
    assert summarize_captures(assemble_captures(frames.of(RECORD, rows))) == sorted(
        expected
    )


def test_mark_revisits_keeps_highest_ranked_response_among_large_duplicates(frames):
    payload_sizes = {
        "a": 1000,
        "b": 1000,
        "c": 1000,
        "d": 999,
        "e": 999,
        "f": 1001,
        None: 1000,
    }
    rows = [
        make_record(record_id, "response", payload=b"x" * size)
        for record_id, size in payload_sizes.items()
    ]
    rows += [
        make_record("g", "resource", payload=b"x" * 1000),
        make_record("h", "response"),
    ]
    marked_df = mark_revisits(
        add_conflicting_columns(frames.of(RECORD, rows), "rank", "original"),
        col("record_id") != "c",
    )
    assert marked_df.count() == len(rows)
    revisits_df = marked_df.filter("record_type = 'revisit'")
    assert values(revisits_df, "record_id", "refers_to", "payload") == [
        ("a", "b", b""),
        ("c", "b", b""),
    ]


def test_groups_records_into_captures_regardless_of_link_direction(frames):
    rows = [
        make_record("a", "response", "a-get", payload=b"page"),
        make_record("a-get", "request"),
        make_record("a-note", "metadata", "a"),
    ]
    rows += [
        make_record("b", "revisit", refers_to="a"),
        make_record("b-get", "request", "b"),
        make_record("b-note", "metadata", "b-get"),
    ]
    rows += [
        make_record("both", "metadata", "c", "b", None),
        make_record("c", "resource", "c"),
        make_record("d", "revisit", refers_to="gone"),
    ]
    rows += [
        make_record("lost-get", "request", "gone"),
        make_record("lost-note", "metadata", "lost-get"),
        make_record("x", "warcinfo"),
    ]
    rows += [make_record("y", None), make_record(None, "request", "c"), *rows]
    captures_df = assemble_captures(
        add_conflicting_columns(
            frames.of(RECORD, rows), "id", "record", "capture_id", "part"
        )
    )
    assert summarize_captures(captures_df) == [
        ("a", "response", ["a-get"], ["a-note"]),
        ("b", "revisit", ["b-get"], ["b-note", "both"]),
        ("c", "resource", [None], []),
        ("d", "revisit", [], []),
        ("lost-get", None, ["lost-get"], ["lost-note"]),
    ]
    revisits_df = captures_df.filter("original IS NOT NULL")
    assert values(revisits_df, "capture_id", "original.*") == [
        ("b", "a", None, 4, sha1(b"page").hexdigest())
    ]


def test_resolves_links_transitively(frames):
    chain_ids, cycle_ids = (
        [f"{prefix}-{i}" for i in range(7)] for prefix in ("note", "lost")
    )
    rows = [
        make_record("page", "response"),
        make_record("get", "request", "page"),
        make_record("alone", "request", "gone"),
    ]
    rows += [
        make_record(record_id, "metadata", previous_id)
        for previous_id, record_id in zip(["get", *chain_ids], chain_ids)
    ]
    rows += [
        make_record(record_id, "metadata", next_id)
        for record_id, next_id in zip(cycle_ids, [*cycle_ids[1:], cycle_ids[0]])
    ]
    assert summarize_captures(assemble_captures(frames.of(RECORD, rows))) == [
        ("alone", None, ["alone"], []),
        ("lost-0", None, [], cycle_ids),
        ("page", "response", ["get"], chain_ids),
    ]


def test_splits_oversized_capture_across_rows(frames):
    rows = [
        make_record("a", "response"),
        *(make_record(f"note-{i}", "metadata", "a") for i in range(3000)),
    ]
    capture_rows = summarize_captures(
        assemble_captures(frames.of(RECORD, rows), companions_per_row=100)
    )
    assert [content_type for _, content_type, _, _ in capture_rows].count(
        "response"
    ) == 1
    assert (
        len(
            {
                record_id
                for *_, metadata_ids in capture_rows
                for record_id in metadata_ids
            }
        )
        == 3000
    )
    assert max(len(metadata_ids) for *_, metadata_ids in capture_rows) < 150


def test_empty_input_produces_no_captures(spark, frames, tmp_path):
    write_archives(mark_revisits(frames.of(RECORD, []), lit(0)), str(tmp_path))
    assert assemble_captures(read_archives(spark, str(tmp_path))).isEmpty()
