"""Read and write WARC files as DataFrames of records. Files are streamed, one per task, and never fully buffered."""

import gzip
import re
import zlib
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from io import BufferedReader
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    replace,
    sha1,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mailwake.llm.support.tasks import open_file, publish_file, qualify_path
from mailwake.session import ship_library
from mailwake.sources.locations import Location

# Maps column names to single-valued WARC headers.
_HEADERS_BY_COLUMN = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "stated_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_CONCURRENT_TO_HEADER = "WARC-Concurrent-To"

# A record's content block is ``http_head`` and a blank line (for HTTP messages only), followed by ``payload``.
_RECORD_FIELDS = {
    **dict.fromkeys(_HEADERS_BY_COLUMN, pa.string()),
    "concurrent_to": pa.list_(pa.string()),
    "http_head": pa.string(),
    "payload": pa.binary(),
}
RECORD = from_arrow_schema(pa.schema(_RECORD_FIELDS))
_READ_SCHEMA = pa.schema(
    {
        **_RECORD_FIELDS,
        "file": pa.string(),
        "payload_offset": pa.int64(),
        "problem": pa.string(),
    }
)

_BATCH_BYTES = 4 << 20
_MAX_LINE_BYTES = 1 << 20
_BLANK_LINE_RE = re.compile(rb"\r?\n\r?\n")


def write_archives(records: DataFrame, path: str, compression_level: int = 1) -> None:
    """Write ``RECORD`` rows to the new directory ``path``, with one file per partition and one gzip member per record.

    Null headers are omitted and null payloads are written as empty. Line breaks in header values are percent-encoded.
    The ``_SUCCESS`` marker is written last. Extra columns are ignored.
    """
    spark = records.sparkSession
    output_dir = Location(spark, path)
    if output_dir.names():
        raise FileExistsError(f"{path} is not empty")
    output_dir.make_folder()
    ship_library(spark)
    path = qualify_path(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with publish_file(
            f"{path}/part-{TaskContext.get().partitionId():06}.warc.gz"
        ) as file:
            for batch in batches:
                file.writelines(
                    gzip.compress(record, compression_level, mtime=0)
                    for record in batch[0].tolist()
                )
        yield from ()

    records.select(_serialize_record()).mapInArrow(
        write_partition, "written long"
    ).write.format("noop").mode("overwrite").save()
    (output_dir / "_SUCCESS").write_text("")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read records from all plain or gzipped files under ``path``, adding ``payload_bytes`` and ``payload_digest``.

    The digest is the hex SHA-1 of the payload as read, which starts at ``payload_offset`` in the decompressed ``file``.
    Corrupt data does not raise an error: reading resumes at the next record where possible, and a row with only
    ``problem`` set reports the file and the error.
    """
    ship_library(spark)
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    records = listing.select("_metadata.file_path").mapInArrow(
        _read_files, from_arrow_schema(_READ_SCHEMA)
    )
    return records.withColumns(
        {
            "payload_bytes": F.length("payload").cast("long"),
            "payload_digest": sha1("payload"),
        }
    )


def load_payload(record: Column) -> Column:
    """Reload the payload of a :func:`read_archives` record from its source file. Return null for a null record.

    Gzip streams can only be read sequentially, so rows should be sorted by file and offset within each partition.
    """

    @arrow_udf("binary")
    def read_payloads(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        with ExitStack() as stack:
            current_path = None
            for batch in batches:
                payloads = []
                for path, offset, length in zip(*(column.tolist() for column in batch)):
                    if path and path != current_path:
                        stack.close()
                        current_path, stream = path, stack.enter_context(
                            _open_decompressed(path)
                        )
                    if path:
                        stream.seek(offset)
                    payloads.append(path and _read_exactly(stream, length))
                yield pa.array(payloads, pa.binary())

    return read_payloads(
        record["file"], record["payload_offset"], record["payload_bytes"]
    )


def _serialize_record() -> Column:
    def format_header(name: str, value: Column) -> Column:
        escaped = replace(replace(value, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
        return concat(lit(f"{name}: "), escaped, lit("\r\n"))

    empty_bytes = lit(b"")
    http_head = coalesce(
        concat("http_head", lit("\r\n\r\n")).cast("binary"), empty_bytes
    )
    payload = coalesce("payload", empty_bytes)
    header = concat_ws(
        "",
        lit("WARC/1.1\r\n"),
        *(
            format_header(name, col(column))
            for column, name in _HEADERS_BY_COLUMN.items()
        ),
        transform(
            "concurrent_to",
            lambda record_id: format_header(_CONCURRENT_TO_HEADER, record_id),
        ),
        format_header(
            "Content-Length", (F.length(http_head) + F.length(payload)).cast("string")
        ),
        lit("\r\n"),
    )
    return concat(header.cast("binary"), http_head, payload, lit(b"\r\n\r\n")).alias(
        "record"
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (unquote(uri) for batch in batches for uri in batch[0].tolist()):
        for record in _iter_records(path):
            rows.append(record)
            buffered_bytes += sum(
                len(value)
                for value in record.values()
                if isinstance(value, str | bytes)
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)


@contextmanager
def _open_decompressed(path: str) -> Iterator[BinaryIO]:
    with BufferedReader(open_file(path), _BATCH_BYTES) as file:
        yield (
            gzip.GzipFile(fileobj=file, mode="rb")
            if file.peek(2).startswith(b"\x1f\x8b")
            else file
        )


def _iter_records(path: str) -> Iterator[dict]:
    with _open_decompressed(path) as stream:
        in_sync = True
        try:
            while line := stream.readline(_MAX_LINE_BYTES):
                if line.startswith(b"WARC/") and (record := _read_record(stream)):
                    in_sync = True
                    yield record | {
                        "file": path,
                        "payload_offset": stream.tell() - len(record["payload"]),
                    }
                elif in_sync and not line.isspace():
                    in_sync = False
                    yield {"problem": f"{path}: skipped bytes that are no record"}
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"problem": f"{path}: {error}"}


def _read_record(stream: BinaryIO) -> dict | None:
    """Parse the record whose version line was just read. Return ``None`` if Content-Length is missing or invalid."""
    headers = _read_headers(stream)
    length = headers.get("content-length", [""])[0]
    if not (length.isdecimal() and len(length) < 20):
        return None
    record = {
        column: headers.get(name.lower(), [None])[0]
        for column, name in _HEADERS_BY_COLUMN.items()
    }
    record |= {
        "concurrent_to": headers.get(_CONCURRENT_TO_HEADER.lower(), []),
        "payload": _read_exactly(stream, int(length)),
    }
    if (record["content_type"] or "").lower().startswith("application/http"):
        head, *body = _BLANK_LINE_RE.split(record["payload"], maxsplit=1)
        record |= {
            "http_head": head.decode(errors="replace"),
            "payload": b"".join(body),
        }
    return record


def _read_headers(stream: BinaryIO) -> dict[str, list[str]]:
    """Parse headers into lists of values keyed by lowercase name. Indented lines continue the previous value."""
    headers: dict[str, list[str]] = {}
    values = [""]
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            values[-1] = f"{values[-1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            values = headers.setdefault(name.strip().lower(), [])
            values.append(value.strip())
    return headers


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot allocate more than the file contains."""
    chunks = []
    while length:
        if not (chunk := stream.read(min(length, _BATCH_BYTES))):
            raise EOFError("the last record is cut off")
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
