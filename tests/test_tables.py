"""Tests that table writes are atomic and touch only the necessary files."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from mailwake import schemas
from mailwake.periods import DateWindow
from mailwake.plans.adoption import import_history
from mailwake.plans.totals import merge_batch
from mailwake.plans.warehouse import Warehouse
from mailwake.scratch import (
    frees_scratch,
    materialize,
    owned_scratch,
    shared_folder,
    temporary_folder,
)
from mailwake.session import settings
from mailwake.sources.catalog import BucketedTable, CatalogEntry
from mailwake.sources.locations import Location
from mailwake.sources.partitioned import EventTable
from mailwake.sources.totals import KeyPartitioning
from mailwake.sources.versioned import ConcurrentChange, VersionedTable, VersionStore
from tests.builders import (
    to_utc,
    list_data_files,
    make_event,
    make_forward,
    make_raw_forward,
    values,
    write_rows,
)

TEXT_SCHEMA = schemas.build_string_schema(["text"])


def test_failed_rewrite_leaves_table_unchanged(spark, frames, tmp_path):
    table = VersionedTable(spark, tmp_path, TEXT_SCHEMA, frames.texts("a"))
    table.rewrite(lambda df: df.union(frames.texts("b")))
    with pytest.raises(PySparkException):
        table.rewrite(
            lambda df: df.withColumn("text", raise_error("text").cast("string"))
        )
    assert values(VersionedTable(spark, tmp_path, TEXT_SCHEMA).read()) == ["a", "b"]


def test_concurrent_rewrite_rejects_second_commit(spark, frames, tmp_path):
    def transform_with_concurrent_write(df):
        VersionedTable(spark, tmp_path, TEXT_SCHEMA).rewrite(
            lambda _: frames.texts("first")
        )
        return frames.texts("second")

    table = VersionedTable(spark, tmp_path, TEXT_SCHEMA)
    with pytest.raises(ConcurrentChange):
        table.rewrite(transform_with_concurrent_write)
    assert values(table.read()) == ["first"]


def test_rewrite_detects_concurrent_commit_during_rename(
    spark, frames, tmp_path, monkeypatch
):
    table = VersionedTable(spark, tmp_path, TEXT_SCHEMA)
    table.rewrite(lambda _: frames.texts("first"))
    with monkeypatch.context() as patch, pytest.raises(ConcurrentChange):
        patch.setattr(VersionStore, "latest", lambda _: 0)
        table.rewrite(lambda _: frames.texts("second"))
    assert values(table.read()) == ["first"]


def test_read_rejects_unrecognized_directory_layout(spark, tmp_path):
    (tmp_path / "event_month=2024-01-01").mkdir()
    with pytest.raises(ValueError):
        EventTable(spark, str(tmp_path)).read()


def test_bucketed_table_supports_concurrent_appends_and_compaction(
    spark, frames, tmp_path
):
    def open_table() -> BucketedTable:
        return BucketedTable(
            spark,
            f"{tmp_path}/it's here",
            TEXT_SCHEMA,
            "text",
            initial=frames.texts("a"),
        )

    def get_missing_rows(existing_df):
        if concurrent_writers:
            concurrent_writers.pop().append(lambda _: frames.texts("c"))
        return frames.texts("c", "d").subtract(existing_df)

    table = open_table()
    concurrent_writers = [open_table()]
    table.append(lambda _: frames.texts("b"))
    snapshot_df = table.read()
    table.append(get_missing_rows)
    assert values(table.read()) == list("abcd") and table.leftovers() == []
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        open_table().compact()
    open_table().compact()
    assert values(snapshot_df) == ["a", "b"] and len(table.leftovers()) == 3
    for folder in table.leftovers():
        shutil.rmtree(folder)
    assert values(table.read()) == list("abcd") and values(
        table.read().filter("text = 'c'")
    ) == ["c"]


def test_merge_batch_skips_already_merged_batch(spark, frames, tmp_path):
    opens_df = frames.activities(make_event(1, "open", "2024-01-01"))
    merged = [
        merge_batch(Warehouse(spark, tmp_path), opens_df, name)
        for name in ("monday", "tuesday", "monday")
    ]
    assert merged == [True, True, False]
    assert values(Warehouse(spark, tmp_path).message_totals.read(), "opened_count") == [
        2
    ]


def test_totals_keep_initial_partitioning(spark, frames, tmp_path):
    opens_df = frames.activities(
        *(make_event(n, "open", "2024-01-01", f"C{n}", f"M{n}") for n in range(9))
    )
    for name, partitioning in (
        ("monday", KeyPartitioning(2, 2)),
        ("tuesday", KeyPartitioning(3, 1)),
    ):
        merge_batch(Warehouse(spark, tmp_path, key_groups=partitioning), opens_df, name)
    assert (
        values(Warehouse(spark, tmp_path).message_totals.read(), "opened_count")
        == [2] * 9
    )


def test_upsert_moves_forward_to_new_month_without_rewriting_other_months(
    spark, frames, tmp_path
):
    starts = {"W1": "2023-11-05", "W2": "2023-12-05", "W3": None}
    existing_df = frames.deliveries(
        *(
            make_forward(delivery_id, start, "C1")
            for delivery_id, start in starts.items()
        )
    )
    warehouse = Warehouse(spark, tmp_path, deliveries=existing_df)
    warehouse.upsert_forwards(frames.delivery_feed())
    november, december, undated = warehouse.deliveries.table.current_folders()

    warehouse.upsert_forwards(
        frames.delivery_feed(
            make_raw_forward(1, "W2", "2024-01-09", "C1", status="skipped")
        )
    )
    first, emptied, january, last = warehouse.deliveries.table.current_folders()
    assert (
        [first, last] == [november, undated]
        and not list_data_files(emptied)
        and warehouse.leftovers() == [december]
    )
    assert values(warehouse.deliveries.read(), "delivery_id", "start_ts", "status") == [
        ("W1", to_utc("2023-11-05"), "sent"),
        ("W2", to_utc("2024-01-09"), "sent"),
        ("W3", None, "sent"),
    ]
    (input_file,) = warehouse.read_forwards(
        DateWindow.of("2023-12", "2024-02")
    ).inputFiles()
    assert january in input_file


def test_single_day_upsert_rewrites_only_affected_partitions(spark, frames, tmp_path):
    starts = {
        "W1": "2023-12-05",
        "W2": "2023-12-05",
        "W3": "2023-12-06",
        "W4": "2024-01-08",
        "W5": "2024-01-09",
    }
    existing_df = frames.deliveries(
        *(
            make_forward(delivery_id, start, "C1")
            for delivery_id, start in starts.items()
        )
    )
    warehouse = Warehouse(spark, tmp_path)
    warehouse.deliveries.upsert(existing_df)
    before = set(warehouse.deliveries.table.current_folders())
    updates = (
        make_raw_forward(seq, delivery_id, "2024-01-09 12:00:00", "C1")
        for seq, delivery_id in enumerate(["W1", "W5", "W6"])
    )
    warehouse.upsert_forwards(frames.delivery_feed(*updates))
    after = set(warehouse.deliveries.table.current_folders())
    assert sorted(folder[-10:] for folder in after - before) == [
        "2023-12-05",
        "2024-01-09",
    ]
    assert sorted(folder[-10:] for folder in after & before) == [
        "2023-12-06",
        "2024-01-08",
    ]
    assert set(warehouse.leftovers()) == before - after
    assert values(
        warehouse.read_forwards(DateWindow.of("2024-01-09", "2024-01-10")),
        "delivery_id",
    ) == ["W1", "W5", "W6"]


def test_first_upsert_splits_imported_month_without_data_loss_across_time_zones(
    spark, frames, tmp_path
):
    starts = {
        "W1": "2023-11-05",
        "W2": "2023-12-05",
        "W3": "2023-12-05 23:30:00",
        "W4": "2023-12-09",
    }
    warehouse = Warehouse(spark, tmp_path)
    warehouse.deliveries.adopt(
        frames.deliveries(
            *(
                make_forward(delivery_id, start, "C1")
                for delivery_id, start in starts.items()
            )
        )
    )
    assert len(list_data_files(tmp_path / "deliveries")) == 2
    updates = {"W5": "2023-12-09", "W2": "2024-01-09", "W4": "2023-12-04"}
    for (delivery_id, start), time_zone in zip(
        updates.items(), ["UTC", "Asia/Tokyo", "America/Lima"]
    ):
        with settings(spark, {"spark.sql.session.timeZone": time_zone}):
            warehouse.upsert_forwards(
                frames.delivery_feed(make_raw_forward(1, delivery_id, start, "C1"))
            )
    for folder in warehouse.leftovers():
        shutil.rmtree(folder)
    expected = [
        (delivery_id, to_utc(start))
        for delivery_id, start in sorted((starts | updates).items())
    ]
    assert (
        values(
            warehouse.read_forwards(DateWindow.of("2023-11", "2024-02")),
            "delivery_id",
            "start_ts",
        )
        == expected
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert values(
            warehouse.read_forwards(DateWindow.of("2023-12-06", "2023-12-07")),
            "delivery_id",
        ) == ["W3"]


def test_upsert_can_be_retried_after_failure_following_index_write(
    spark, frames, tmp_path
):
    def simulate_crash() -> None:
        raise OSError("made-up crash")

    table = Warehouse(spark, tmp_path).deliveries
    table.upsert(frames.deliveries(make_forward("W1", "2023-11-05", "C1")))
    with pytest.raises(OSError):
        table.upsert(
            frames.deliveries(make_forward("W1", "2023-12-05", "C1")),
            before_publishing=simulate_crash,
        )
    assert values(table.read(), "start_ts") == [to_utc("2023-11-05")]
    table.compact_index()
    table.upsert(frames.deliveries(make_forward("W1", "2024-01-05", "C1")))
    assert values(table.read(), "start_ts") == [to_utc("2024-01-05")]


@pytest.fixture
def fragmented(spark, frames, tmp_path) -> EventTable:
    """Return a table with three daily partitions and a null-date partition, each with three single-event files."""
    table = EventTable(spark, str(tmp_path))
    timestamps = [None, "2024-01-31", "2024-02-01", "2024-02-02"]
    for batch in range(3):
        table.add(
            frames.activities(
                *(
                    make_event(3 * i + batch, "open", ts)
                    for i, ts in enumerate(timestamps)
                )
            )
        )
    return table


def test_compaction_rewrites_closed_partitions_once_and_deletes_replaced_files(
    fragmented, tmp_path
):
    expected_rows = values(fragmented.read())
    open_partition_files = set(tmp_path.rglob("event_date=2024-02-02/part-*"))
    assert fragmented.compact(date(2024, 2, 2), rows_per_file=1) == []
    assert fragmented.compact(date(2024, 2, 2)) == [date(2024, 1, 31), date(2024, 2, 1)]
    assert values(fragmented.read()) == expected_rows and values(
        fragmented.describe_days(), "files"
    ) == [1, 1, 3]
    files = list_data_files(tmp_path)
    assert len(files) == 8 and len(open_partition_files & files) == 3
    assert (
        fragmented.compact(date(2024, 2, 2)) == []
        and list_data_files(tmp_path) == files
    )


@pytest.mark.parametrize(
    "owner, step",
    [
        (Location, "rename"),
        (CatalogEntry, "add_partitions"),
        (CatalogEntry, "drop_partitions"),
    ],
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, fragmented, tmp_path, monkeypatch, owner, step
):
    expected_rows = values(fragmented.read())
    original_filenames = {file.name for file in list_data_files(tmp_path)}

    def simulate_interrupt(*_) -> None:
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(owner, step, simulate_interrupt)
        EventTable(spark, str(tmp_path)).compact(date(2024, 2, 2))
    table = EventTable(spark, str(tmp_path))
    assert values(table.read()) == expected_rows
    table.compact(date(2024, 2, 2))
    assert values(table.read()) == expected_rows and values(
        table.describe_days(), "files"
    ) == [1, 1, 3]
    assert (
        original_filenames <= {file.name for file in list_data_files(tmp_path)}
        and len(table.leftovers()) >= 2
    )


def test_write_commits_with_single_rename_and_updates_catalog_statistics(
    spark, frames, tmp_path, monkeypatch
):
    def get_catalog_size() -> int:
        stats_df = spark.sql(f"DESCRIBE EXTENDED {table.entry.name}").filter(
            "col_name = 'Statistics'"
        )
        return int(stats_df.first().data_type.split()[0])

    original_rename = Location.rename
    rename_calls = []
    table = EventTable(spark, str(tmp_path))
    monkeypatch.setattr(
        Location, "rename", lambda *paths: rename_calls.append(original_rename(*paths))
    )
    for id_offset in (0, 100):
        table.add(
            frames.activities(
                *(
                    make_event(id_offset + day, "open", f"2024-01-{day}")
                    for day in range(10, 20)
                )
            )
        )
        assert (
            get_catalog_size()
            >= sum(file.stat().st_size for file in list_data_files(tmp_path))
            > get_catalog_size() * 0.9
        )
    assert len(rename_calls) == 2 and table.entry.partitions().count() == 20
    assert values(
        spark.sql(f"SELECT id FROM {table.entry.name} WHERE event_date = '2024-01-12'")
    ) == [12, 112]


def test_dropped_catalog_entry_is_rebuilt_with_or_without_stale_folders(
    spark, frames, fragmented, tmp_path
):
    fragmented.replace_window(
        frames.activities(make_event(50, "send", "2024-02-01")),
        DateWindow.of("2024-02", "2024-03"),
    )
    fragmented.add(frames.activities(make_event(51, "send", "2024-02-02")))
    for _ in range(2):
        spark.sql(f"DROP TABLE {fragmented.entry.name}")
        table = EventTable(spark, str(tmp_path))
        assert values(table.read(), "id") == [*range(6), 50, 51]
        for folder in table.leftovers():
            shutil.rmtree(folder)


def test_scratch_tables_are_deleted_when_owning_scope_exits(spark, frames):
    def get_input_folders(df) -> set[Path]:
        return {Path(file.removeprefix("file:")).parent for file in df.inputFiles()}

    @frees_scratch
    def duplicate_rows(df):
        intermediate_folders.update(
            get_input_folders(materialized_df := materialize(df))
        )
        return materialized_df.union(materialized_df)

    intermediate_folders = set()
    with owned_scratch(spark):
        result_df = duplicate_rows(frames.texts("a"))
        assert values(result_df) == ["a", "a"] and not any(
            map(Path.exists, intermediate_folders)
        )
    assert not any(map(Path.exists, get_input_folders(result_df)))


def test_import_history_is_idempotent_and_quarantines_invalid_timestamps(
    spark, frames, tmp_path
):
    history_df = frames.activities(
        make_event(1, "send", "2000-01-01"),
        make_event(2, "send", "1999-12-31"),
        make_event(3, "send", None),
    )
    warehouse = Warehouse(spark, tmp_path)
    assert [
        import_history(warehouse, history_df),
        import_history(warehouse, history_df),
    ] == [2, 2]
    assert values(warehouse.activities.read(), "id") == [1]
    assert set(
        values(spark.read.parquet(f"{tmp_path}/quarantine/events_without_time"), "id")
    ) == {2, 3}


def test_read_prunes_partitions_outside_window(spark, frames, tmp_path):
    days = [
        "2023-11-30",
        "2023-12-30",
        "2023-12-31 23:59:59",
        "2024-01-01",
        "2024-01-02",
    ]
    table = EventTable(spark, str(tmp_path))
    table.put_days(
        frames.activities(
            *(make_event(event_id, "send", day) for event_id, day in enumerate(days))
        )
    )
    for day in (days[0], days[1], days[4]):
        (file,) = tmp_path.rglob(f"event_date={day}/part-*")
        file.write_text("ruined on purpose, so that opening it fails the test")
    result_df = table.read_own(DateWindow.of("2023-12-31", "2024-01-02"))
    assert values(result_df, "id", "event_month") == [
        (2, date(2023, 12, 1)),
        (3, date(2024, 1, 1)),
    ]


def test_replace_window_clears_days_without_new_rows_and_preserves_days_outside_window(
    spark, frames, tmp_path
):
    table = EventTable(spark, str(tmp_path))
    dated_events = [make_event(day, "send", f"2024-01-0{day}") for day in (1, 2, 3, 4)]
    table.put_days(frames.activities(make_event(0, "send", None), *dated_events))
    original_files = list_data_files(tmp_path)
    window = DateWindow.of("2024-01-02", "2024-01-04")
    for _ in range(2):
        replacement_df = frames.activities(
            make_event(20, "open", "2024-01-02"), make_event(40, "open", "2024-01-04")
        )
        table.replace_window(replacement_df, window)
        assert values(table.read(), "id") == [0, 1, 4, 20]
    for folder in table.leftovers():
        shutil.rmtree(folder)
    assert len(original_files & list_data_files(tmp_path)) == 3
    table.replace_window(table.read().filter("id = 99"), window)
    assert values(table.read(), "id") == [0, 1, 4]


def test_orphaned_files_from_interrupted_write_are_not_committed(
    spark, frames, tmp_path
):
    row = make_event(1, "send", "2024-01-01")
    committed_task_dir = (
        tmp_path / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    )
    write_rows(
        committed_task_dir / "event_month=2024-01-01/event_date=2024-01-01/part-0",
        [row],
        schemas.ACTIVITIES,
    )
    table = EventTable(spark, str(tmp_path))
    table.add(frames.activities(row))
    assert values(table.read(), "id") == [1]


def test_attached_history_cannot_be_overwritten(spark, frames, tmp_path):
    with pytest.raises(ValueError):
        EventTable(spark, str(tmp_path), frames.activities()).put_days(
            frames.activities()
        )


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "neighbour").touch()
    with temporary_folder(spark, "work", parent=str(tmp_path)) as folder:
        (folder / "file").write_text("text")
    assert list(tmp_path.iterdir()) == [Path(tmp_path, "neighbour")]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://somewhere:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_creates_and_reuses_checkpoint_dir_in_local_mode():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert shared_folder(session) == shared_folder(session)
    assert len(checkpoint_dirs) == 2 and Path(checkpoint_dirs[-1]).is_dir()
