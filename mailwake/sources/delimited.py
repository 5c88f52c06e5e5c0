"""Pipe-delimited outputs: the response feed, the quoted extracts and their compressed archives.

Each output is a directory of part files, written in parallel, each with its own header row.
"""

from collections.abc import Mapping
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailwake.operators.columns import DELIMITER, to_delimited_lines
from mailwake.scratch import temporary_folder
from mailwake.session import cached, create_empty_df, settings
from mailwake.sources.locations import Location

# Multiline CSV files are not splittable, so a single task reads each one. At about 200 bytes per row for the widest
# extract, this limit keeps a file within Spark's default input partition size of 128 MB.
MAX_LINES_PER_FILE = 500_000

# Escape quotes by doubling them, use LF line endings and preserve whitespace.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": MAX_LINES_PER_FILE,
}

PIPE_DELIMITED_OPTIONS = {**LOSSLESS_CSV_OPTIONS, "sep": DELIMITER, "emptyValue": ""}


class TooFewRowsError(Exception):
    """Raised when an output would have fewer than the minimum number of rows."""


def write_response_feed(rows: DataFrame, path: str, compression: str = "none") -> None:
    """Write rows, quoting values only where needed. Empty input produces a header-only file."""
    _overwrite_output(rows, path, compression=compression)


def write_response_feeds(
    rows: DataFrame, column: str, paths: Mapping[str, str]
) -> None:
    """Write several new outputs under one directory in a single pass. ``paths`` maps each ``column`` value to a path.

    Each output becomes visible only once complete. Tasks keep one file open per output to avoid sorting their rows.
    """
    spark = rows.sparkSession
    with temporary_folder(
        spark, "_staging", parent=dirname(min(paths.values()))
    ) as staging_dir:
        # Spark falls back to sorting as soon as this many files are open.
        with settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": str(len(paths) + 1)}
        ):
            rows.write.partitionBy(column).options(**PIPE_DELIMITED_OPTIONS).csv(
                (staging_dir / "parts").path, compression="none"
            )
        for value, path in paths.items():
            partition_dir = staging_dir / f"parts/{column}={value}"
            if partition_dir.exists():
                (partition_dir / "_SUCCESS").write_text("")
            else:
                write_response_feed(
                    create_empty_df(spark, rows.drop(column).schema), partition_dir.path
                )
            partition_dir.move_to(Location(spark, path))


def write_quoted_extract(rows: DataFrame, path: str, compression: str = "none") -> None:
    """Write rows with every value in double quotes."""
    _overwrite_output(rows, path, compression=compression, quoteAll=True)


def write_compressed_feed(rows: DataFrame, path: str, min_rows: int = 1) -> None:
    """Write a gzipped feed, or raise without writing if it has fewer than ``min_rows`` rows. Rows are computed once."""
    with cached(rows):
        if rows.limit(min_rows).count() < min_rows:
            raise TooFewRowsError(f"{path} would have fewer than {min_rows} rows")
        write_response_feed(rows, path, compression="gzip")


def write_unescaped_file(rows: DataFrame, output_dir: str, file_name: str) -> None:
    """Write a single unquoted text file with a header, for consumers that support no other format.

    Part files are written in parallel and then concatenated. The result is moved into place, replacing any existing
    file, only once it is complete.
    """
    spark = rows.sparkSession
    with temporary_folder(spark, "_staging", parent=output_dir) as staging_dir:
        parts_dir = staging_dir / "parts"
        header_file = parts_dir / "_header"
        merged_file = parts_dir / "_whole"
        to_delimited_lines(rows).write.text(
            parts_dir.path, compression="none", lineSep="\n"
        )
        header_file.write_text(DELIMITER.join(rows.columns) + "\n")
        merged_file.join_parts(
            [header_file, *(parts_dir / part for part in parts_dir.names())]
        )
        merged_file.move_to(Location(spark, output_dir) / file_name, replace=True)


def read_delimited(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read pipe-delimited output, with or without quoting and compression. Empty string fields are read as ``''``."""
    return (
        spark.read.schema(schema).options(**PIPE_DELIMITED_OPTIONS).csv(path).fillna("")
    )


def is_output_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the output has a ``_SUCCESS`` marker, meaning its write completed."""
    return (Location(spark, path) / "_SUCCESS").exists()


def _overwrite_output(rows: DataFrame, path: str, **options: object) -> None:
    unexpected_files = [
        name
        for name in Location(rows.sparkSession, path).names()
        if not name.startswith("part-")
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{path} is not an earlier output and is left alone; it holds {unexpected_files[0]!r}"
        )
    rows.write.mode("overwrite").options(**PIPE_DELIMITED_OPTIONS, **options).csv(path)
