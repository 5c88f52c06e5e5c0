"""Tests for file format round trips and output overwrite behavior."""

import gzip
from random import Random

import pytest

from mailwake import schemas
from mailwake.session import settings
from mailwake.sources import delimited, landed
from mailwake.sources.tables import TableFolder
from mailwake.vocabulary import EVENT_TYPES
from tests.builders import list_data_files, values
from tests.comparing import assert_same_rows

TEXT_FRAGMENTS = [
    "a",
    " ",
    "|",
    '"',
    '""',
    "\\",
    "\n",
    "\r",
    "\r\n",
    "#",
    "\t",
    "é",
    "冬",
    "\0",
    "\ufeff",
    ",",
    "'",
    "\\N",
]
THREE_STRINGS_SCHEMA = schemas.build_string_schema("abc")


def make_fuzzed_rows(size: int, null_share: float = 0) -> list[dict]:
    rng = Random(5)

    def random_text() -> str | None:
        return (
            None
            if rng.random() < null_share
            else "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 4)))
        )

    return [{name: random_text() for name in "abc"} for _ in range(size)] + [
        dict(zip("abc", "abc")),
        dict.fromkeys("abc", ""),
    ]


@pytest.mark.parametrize(
    "write", [delimited.write_response_feed, delimited.write_quoted_extract]
)
def test_delimited_output_round_trips_fuzzed_text(spark, frames, tmp_path, write):
    df = frames.of(THREE_STRINGS_SCHEMA, make_fuzzed_rows(5000))
    write(df, str(tmp_path))
    assert_same_rows(
        delimited.read_delimited(spark, str(tmp_path), THREE_STRINGS_SCHEMA), df
    )


@pytest.mark.parametrize("file_format", landed.FORMAT_OPTIONS)
def test_landed_files_round_trip_fuzzed_text_and_nulls(
    spark, frames, tmp_path, file_format
):
    df = frames.of(THREE_STRINGS_SCHEMA, make_fuzzed_rows(5000, null_share=0.2))
    landed.write_landed(df, f"{tmp_path}/pull", file_format)
    assert_same_rows(
        landed.read_landed(
            spark, f"{tmp_path}/pull", THREE_STRINGS_SCHEMA, file_format
        ),
        df,
    )


@pytest.mark.parametrize("file_format", landed.FORMAT_OPTIONS)
def test_landed_events_preserve_microsecond_precision(
    spark, awkward_folder, tmp_path, file_format
):
    feed_df = TableFolder(spark, awkward_folder).activity_feed
    landed.write_landed(feed_df, f"{tmp_path}/pull", file_format)
    tracked_df = feed_df.filter(feed_df.activity_type.isin(*EVENT_TYPES))
    assert_same_rows(
        landed.read_activity_feed(spark, f"{tmp_path}/pull", file_format), tracked_df
    )


def test_json_round_trips_nested_arrays(spark, awkward_folder, tmp_path):
    tables = TableFolder(spark, awkward_folder)
    readers = {
        "delivery_feed": landed.read_delivery_feed,
        "contact_profiles": landed.read_contact_profiles,
    }
    for name, read in readers.items():
        expected_df = getattr(tables, name)
        landed.write_landed(expected_df, f"{tmp_path}/{name}", "json")
        actual_df = read(spark, f"{tmp_path}/{name}", "json")
        assert sorted(actual_df.collect(), key=repr) == sorted(
            expected_df.collect(), key=repr
        )


def test_table_folder_reads_json(spark, awkward_folder, tmp_path):
    messages_df = TableFolder(spark, awkward_folder).messages
    json_tables = TableFolder(spark, tmp_path, "json")
    landed.write_landed(messages_df, json_tables.path_of("messages"), "json")
    assert_same_rows(json_tables.messages, messages_df)


def test_unknown_types_and_formats_raise_before_reading(spark):
    with pytest.raises(ValueError, match="view"):
        landed.read_activity_feed(spark, "nowhere", types=["view"])
    with pytest.raises(ValueError, match="xml"):
        landed.read_activity_feed(spark, "nowhere", "xml")


def test_extract_quotes_all_fields_and_feed_uses_minimal_quoting(frames, tmp_path):
    df = frames.of(THREE_STRINGS_SCHEMA, [{"a": " x ", "b": "", "c": 'p|"q"'}])
    delimited.write_quoted_extract(df, f"{tmp_path}/extract")
    delimited.write_response_feed(df, f"{tmp_path}/feed")
    assert [file.read_bytes() for file in list_data_files(tmp_path / "extract")] == [
        b'"a"|"b"|"c"\n" x "|""|"p|""q"""\n'
    ]
    assert [file.read_bytes() for file in list_data_files(tmp_path / "feed")] == [
        b'a|b|c\n x ||"p|""q"""\n'
    ]


def test_empty_rerun_overwrites_output_with_header_only(frames, tmp_path):
    delimited.write_response_feed(
        frames.of(THREE_STRINGS_SCHEMA, make_fuzzed_rows(50)), str(tmp_path)
    )
    delimited.write_response_feed(frames.of(THREE_STRINGS_SCHEMA, []), str(tmp_path))
    assert [file.read_text() for file in list_data_files(tmp_path)] == ["a|b|c\n"]


def test_directory_with_unrelated_files_is_not_overwritten(frames, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        delimited.write_response_feed(frames.texts("a"), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_compressed_feed_enforces_min_rows(spark, frames, tmp_path):
    path = tmp_path / "feed"
    with pytest.raises(delimited.TooFewRowsError):
        delimited.write_compressed_feed(frames.texts("a"), str(path), min_rows=2)
    assert not path.exists()
    delimited.write_compressed_feed(frames.texts("a"), str(path))
    assert [gzip.decompress(file.read_bytes()) for file in list_data_files(path)] == [
        b"text\na\n"
    ]
    assert values(
        delimited.read_delimited(
            spark, str(path), schemas.build_string_schema(["text"])
        )
    ) == ["a"]


@pytest.mark.parametrize("file_system", ["LocalFileSystem", "RawLocalFileSystem"])
def test_single_file_output_concatenates_parts_and_overwrites_previous_file(
    spark, frames, tmp_path, file_system
):
    """RawLocalFileSystem, like HDFS, supports native file concatenation."""
    rows = [{"a": str(i), "b": None, "c": 'p|"q" '} for i in range(100)]
    with settings(
        spark,
        {
            "fs.file.impl": f"org.apache.hadoop.fs.{file_system}",
            "fs.file.impl.disable.cache": "true",
        },
    ):
        delimited.write_unescaped_file(
            frames.texts("an earlier run"), str(tmp_path), "feed.txt"
        )
        delimited.write_unescaped_file(
            frames.of(THREE_STRINGS_SCHEMA, rows).repartition(4),
            str(tmp_path),
            "feed.txt",
        )
    header, *lines = (tmp_path / "feed.txt").read_text().splitlines(keepends=True)
    assert header == "a|b|c\n"
    assert sorted(lines) == sorted(f'{i}||p|"q" \n' for i in range(100))
    assert [file.name for file in tmp_path.glob("[!.]*")] == ["feed.txt"]


def test_large_extract_is_split_into_files_of_at_most_128_mib(spark, tmp_path):
    """Write synthetic 200-byte lines, matching the event extract's row width, from a single task."""
    lines_df = spark.range(700_000, numPartitions=1).selectExpr(
        "lpad(id, 197, '0') AS line"
    )
    delimited.write_quoted_extract(lines_df, str(tmp_path))
    assert max(file.stat().st_size for file in list_data_files(tmp_path)) <= 128 << 20
    assert (
        delimited.read_delimited(spark, str(tmp_path), lines_df.schema).count()
        == 700_000
    )
