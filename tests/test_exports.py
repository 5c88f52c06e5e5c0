"""Tests for the daily job (against one manually verified day of data) and the export and archive jobs."""

from datetime import date
from pathlib import Path

import pytest

from mailwake.operators.responses import response_feed
from mailwake.periods import DateWindow
from mailwake.plans import exports
from mailwake.plans.archives import archive_months
from mailwake.plans.contacts import ContactResolutionStats, upsert_profiles
from mailwake.plans.corrections import write_export_corrections, read_corrections
from mailwake.plans.daily import run_daily
from mailwake.plans.warehouse import Warehouse
from mailwake.queries.extracts import compressed_monthly_extracts
from mailwake.sources.delimited import is_output_complete
from mailwake.vocabulary import LOADED_TYPES
from tests.builders import (
    NOW,
    to_utc,
    contact,
    list_data_files,
    make_event,
    make_forward,
    make_log_row,
    make_profile,
    raw_event,
    make_raw_forward,
    values,
)
from tests.comparing import (
    ReadCounter,
    assert_same_rows,
    run_sql,
    track_input_rows_per_task,
)

HEADER = "contact_id|contact_email|campaign_cd|cell_cd|rundate|action_type_desc|action_type_code|action_date"

# The contacts and their email addresses are synthetic.
EXPECTED_DAILY_FEED = [
    "C1|old1@example.com|OLD|A|2012-08-01 09:00:00|Click|CL|2012-09-05 13:06:00",
    "C1|old1@example.com|OLD|A|2012-08-01 09:00:00|Forward|FR|2012-09-05 18:00:00",
    "C1|old1@example.com|OLD|A|2012-08-01 09:00:00|Open|OP|2012-09-05 09:00:00",
    "C1|old1@example.com|OLD|A|2012-08-01 09:00:00|Open|OP|2012-09-05 13:05:00",
    "C1|old1@example.com|OLD|A|2012-08-01 09:00:00|Sent|SE|2012-09-05 00:00:00",
    "C2|c2@example.com|FALL||2012-09-01 15:30:00|Forward|FR|2012-09-05 18:00:00",
    "C2|c2@example.com|FALL||2012-09-01 15:30:00|Hard Bounce|HB|2012-09-05 01:00:00",
    "C4|NOT FOUND||||Opt Out|OO|2012-09-05 23:59:59",
]
KNOWN_CONTACT = contact(
    "C1",
    "old1@example.com",
    campaign_cd="OLD",
    cell_cd="A",
    rundate=to_utc("2012-08-01 09:00:00"),
)


@pytest.fixture
def one_day(frames):
    return frames.provider(
        events=[
            raw_event(1, "send", "2012-09-05 00:00:00"),
            raw_event(2, "open", "2012-09-05 13:05:00"),
            raw_event(3, "open", "2012-09-05 09:00:00"),
            raw_event(4, "click", "2012-09-05 13:06:00"),
            raw_event(
                5, "bounce", "2012-09-05 01:00:00", "C2", bounce_type="conn_perm"
            ),
            raw_event(6, "bounce", "2012-09-05 02:00:00", "C2", bounce_type="soft"),
            raw_event(7, "bounce", "2012-09-05 03:00:00", "C3", bounce_type="sub_perm"),
            raw_event(8, "unsubscribe", "2012-09-05 23:59:59", "C4", message_id="M9"),
            raw_event(9, "open", "2012-09-05 10:00:00", None, message_id=""),
            raw_event(10, "click", "2012-09-05 10:00:00", message_id=""),
            raw_event(11, "send", "2012-09-05 10:00:00", delivery_id="0"),
            raw_event(12, "conversion", "2012-09-05 11:00:00"),
            raw_event(13, "send", "2012-09-06 00:00:00", "C2"),
        ],
        forwards=[
            make_raw_forward(1, "W1", "2012-09-05 18:00:00", "C2", "C1"),
            make_raw_forward(
                2,
                "W2",
                "2012-09-05 19:00:00",
                recipients=[{"recipient_type": "list", "recipient_id": "G1"}],
            ),
            make_raw_forward(3, "", "2012-09-05 20:00:00", "C1"),
        ],
        profiles=[
            make_profile(
                "C1",
                "new1@example.com",
                f_campaign="NEW",
                f_cell="B",
                f_rundate="2012-09-01 15:30:00",
            ),
            make_profile(
                "C2",
                "c2@example.com",
                f_campaign="FALL",
                f_cell=None,
                f_rundate="2012-09-01 15:30:00",
            ),
            make_profile("C3", "", f_campaign="FALL", f_cell="B"),
        ],
    )


def lines_of(output: exports.FeedOutput) -> list[str]:
    lines_per_file = [
        file.read_text().splitlines()
        for file in list_data_files(output.path) or [Path(output.path)]
    ]
    assert {lines[0] for lines in lines_per_file} == {HEADER}
    return sorted(line for lines in lines_per_file for line in lines[1:])


def make_finished_loads(first_id: int, start: str, end: str) -> list[dict]:
    return [
        make_log_row(first_id + n, event_type, start, end, finished_at=NOW)
        for n, event_type in enumerate(LOADED_TYPES)
    ]


def get_export_timestamps(warehouse: Warehouse) -> list[tuple]:
    return values(
        warehouse.load_log.read()
        .select("window_from", "export_started_at", "export_finished_at")
        .distinct()
    )


def break_down(*_):
    raise OSError("disk full")


@pytest.fixture
def stocked(spark, frames, tmp_path) -> Warehouse:
    return Warehouse(
        spark,
        tmp_path,
        activities=frames.activities(
            make_event(1, "open", "2023-12-31 13:05:00", message_name="two\nlines"),
            make_event(2, "view", "2024-01-01"),
            make_event(3, "send", "2024-01-01", "unknown"),
        ),
        deliveries=frames.deliveries(make_forward("W1", "2024-01-02", "C1")),
        contacts=frames.contacts(contact("C1", "a@shop.example", cell_cd="A|B")),
        load_log=frames.load_log(
            *make_finished_loads(1, "2024-01-02", "2024-01-03"),
            *make_finished_loads(11, "2023-12-30", "2024-01-02"),
        ),
        clock=lambda: NOW,
    )


def test_daily_job_resumes_after_failure_without_duplicates(
    spark, frames, one_day, tmp_path, monkeypatch
):
    warehouse = Warehouse(
        spark, tmp_path, contacts=frames.contacts(KNOWN_CONTACT), clock=lambda: NOW
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(exports, "write_response_feed", break_down)
        run_daily(warehouse, one_day, "2012-09-06")
    assert get_export_timestamps(warehouse) == [(date(2012, 9, 5), NOW, None)]

    run = run_daily(warehouse, one_day, "2012-09-06")
    assert (run.loads.finished, run.contacts) == ([], ContactResolutionStats())
    assert (run.output.name, run.output.event_rows, run.output.forward_rows) == (
        "daily_response_file_2012_09_05",
        6,
        2,
    )
    assert lines_of(run.output) == EXPECTED_DAILY_FEED
    assert values(warehouse.activities.read(), "id") == [1, 2, 3, 4, 5, 8]
    assert values(warehouse.contacts.read(), "contact_id") == ["C1", "C2", "C4"]
    assert values(warehouse.load_log.read(), "event_type") == sorted(LOADED_TYPES)
    assert get_export_timestamps(warehouse) == [(date(2012, 9, 5), NOW, NOW)]


def test_backfill_matches_daily_feed_and_overwrites_existing_output(
    spark, frames, one_day, tmp_path
):
    warehouse = Warehouse(spark, tmp_path, contacts=frames.contacts(KNOWN_CONTACT))
    exports.backfill(warehouse, one_day, "2012-09-05", "2012-10")
    (output,) = exports.backfill(warehouse, one_day, "2012-09-05", "2012-09-06")
    assert lines_of(output) == EXPECTED_DAILY_FEED
    with pytest.raises(ValueError):
        exports.backfill(warehouse, one_day, "2012-09", "2012-09")


def test_response_feed_supports_legacy_options(frames, one_day):
    source_dfs = (
        one_day.activity_feed,
        one_day.delivery_feed,
        one_day.contact_profiles,
    )
    window = DateWindow.of("2012-09-05", "2012-09-06")
    feed_df = response_feed(
        *source_dfs,
        frames.contacts(KNOWN_CONTACT),
        window,
        clock="12h",
        first_recipient_only=True,
    )
    forwards = values(
        feed_df.filter("action_type_code = 'FR'"),
        "contact_id",
        "rundate",
        "action_date",
    )
    assert forwards == [("C2", "2012-09-01 03:30:00", "2012-09-05 06:00:00")]


def test_exports_ready_windows_oldest_first_until_none_remain(stocked, caplog):
    december, january = exports.export_next_ready(stocked)
    assert lines_of(december) == [
        'C1|a@shop.example||"A|B"||Open|OP|2023-12-31 13:05:00'
    ]
    assert lines_of(january) == ['C1|a@shop.example||"A|B"||||2024-01-01 00:00:00']
    assert get_export_timestamps(stocked) == [
        (date(2023, 12, 30), NOW, NOW),
        (date(2024, 1, 2), None, None),
    ]

    assert [output.name for output in exports.export_next_ready(stocked)] == [
        "daily_response_file_2024_01_02"
    ]
    assert exports.export_next_ready(stocked) == []
    assert "no window is ready" in caplog.text


@pytest.mark.parametrize("window", [("2024-02",), ("2024-01", "2024-01")])
def test_empty_window_writes_header_only(stocked, window):
    (output,) = exports.export(stocked, *window)
    assert (lines_of(output), output.event_rows, output.forward_rows) == ([], 0, 0)


def test_multi_month_export_scans_each_table_once(spark, frames, tmp_path):
    events_counter = ReadCounter(
        frames.activities(
            *(make_event(month, "open", f"2024-0{month}-05") for month in (1, 2, 3))
        )
    )
    contacts_counter = ReadCounter(frames.contacts(KNOWN_CONTACT))
    warehouse = Warehouse(
        spark, tmp_path, activities=events_counter.rows, contacts=contacts_counter.rows
    )
    assert [
        output.event_rows for output in exports.export(warehouse, "2024-01", "2024-04")
    ] == [1, 1, 1]
    assert (events_counter.reads, contacts_counter.reads) == (1, 1)


def test_multi_month_write_matches_per_month_overwrite(spark, frames, tmp_path):
    """Use synthetic rows with a null contact ID, a null timestamp, a duplicate event and a duplicate contact."""
    duplicate_event = make_event(1, "open", "2023-01-31 23:59:59")
    warehouse = Warehouse(
        spark,
        tmp_path,
        activities=frames.activities(
            duplicate_event,
            duplicate_event,
            make_event(2, "send", "2023-02-01", None),
            make_event(3, "send", None),
        ),
        deliveries=frames.deliveries(
            make_forward("W1", "2023-01-14", "C1"),
            make_forward("W2", "2024-02-09", "C1"),
        ),
        contacts=frames.contacts(
            KNOWN_CONTACT, KNOWN_CONTACT, contact(None, ' "a|b" ')
        ),
    )
    outputs = exports.export(warehouse, "2023-01-15", "2024-02-10")
    lines = list(map(lines_of, outputs))
    assert [(output.event_rows, output.forward_rows) for output in outputs] == [
        (4, 0),
        (1, 0),
        *[(0, 0)] * 11,
        (0, 2),
    ]
    assert lines[1] == ['|" ""a|b"" "||||Sent|SE|2023-02-01 00:00:00']
    assert all(is_output_complete(spark, output.path) for output in outputs)
    assert {folder.name for folder in Path(warehouse.exports).iterdir()} == {
        output.name for output in outputs
    }

    assert exports.export(warehouse, "2023-01-15", "2024-02-10") == outputs
    assert list(map(lines_of, outputs)) == lines


def test_empty_warehouse_exports_header_only_months_with_no_corrections(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    outputs = exports.export(warehouse, "2024-01", "2024-03")
    assert [
        (lines_of(output), output.event_rows, output.forward_rows) for output in outputs
    ] == [([], 0, 0)] * 2
    corrections = write_export_corrections(
        warehouse, [output.path for output in outputs], "2024-01", "2024-03"
    )
    assert (corrections.added, corrections.withdrawn) == (0, 0)


def test_legacy_style_writes_single_unescaped_file(stocked):
    (output,) = exports.export(stocked, "2023-12", style=exports.LEGACY)
    assert output.name == "daily_response_file_2023_12_01.txt"
    assert (
        Path(output.path).read_text()
        == f"{HEADER}\nC1|a@shop.example||A|B||Open|OP|2023-12-31 01:05:00\n"
    )


def test_archives_write_one_record_per_event_despite_special_characters(
    spark, awkward_folder
):
    expected_sql = """
        SELECT first_day::DATE AS event_month, if(count(id) > 0, 'written', 'refused') AS outcome,
               count(id) AS row_count
        FROM range(DATE '2023-10-01', DATE '2024-03-01', INTERVAL 1 MONTH) AS months(first_day)
        LEFT JOIN activities ON date_trunc('month', sent_at) = first_day GROUP BY 1"""
    manifest_df = compressed_monthly_extracts(spark, awkward_folder)
    assert_same_rows(
        manifest_df.drop("archive_bytes"), run_sql(awkward_folder, expected_sql)
    )


def test_archiving_skips_empty_months_and_keeps_complete_archives_unless_restarted(
    stocked,
):
    manifest = values(archive_months(stocked, "2023-12-15", "2024-03"))
    files = list_data_files(stocked.exports)
    assert [row[:3] for row in manifest] == [
        (date(2023, 12, 1), "written", 1),
        (date(2024, 1, 1), "written", 2),
        (date(2024, 2, 1), "refused", 0),
    ]
    assert [row[3] > 0 for row in manifest] == [True, True, False]
    assert sum(row[3] for row in manifest) == sum(file.stat().st_size for file in files)
    assert {file.suffix for file in files} == {".gz"}
    assert {folder.name for folder in Path(stocked.exports).iterdir()} == {
        "activities_2023_12",
        "activities_2024_01",
    }

    Path(stocked.exports, "activities_2024_01", "_SUCCESS").unlink()
    archive_months(stocked, "2023-12", "2024-03")
    assert {file.parent.name for file in files & list_data_files(stocked.exports)} == {
        "activities_2023_12"
    }
    archive_months(stocked, "2023-12", restart=True)
    assert not files & list_data_files(stocked.exports)


def test_restart_quarantines_stale_archive_of_rejected_month(spark, stocked):
    archive_months(stocked, "2023-12")
    empty_warehouse = Warehouse(spark, stocked.root)
    for restart in (True, False):
        assert values(archive_months(empty_warehouse, "2023-12", restart=restart)) == [
            (date(2023, 12, 1), "refused", 0, 0)
        ]
    assert not list_data_files(stocked.exports) and list_data_files(
        f"{stocked.root}/quarantine/withdrawn_archives"
    )


def test_corrections_list_only_changed_lines_and_preserve_published_files(
    spark, frames, tmp_path
):
    edge_case_contact = contact(
        " C1", 'a|"b"\r\n@shop.example ', campaign_cd="\\", cell_cd=None
    )
    warehouse = Warehouse(
        spark,
        tmp_path,
        contacts=frames.contacts(edge_case_contact, contact("C2", "old@shop.example")),
    )
    initial_events = [
        make_event(1, "open", "2024-01-31", " C1"),
        make_event(2, "open", "2024-02-01", "C2"),
    ]
    warehouse.activities.add(
        frames.activities(*initial_events, make_event(3, "open", "2024-02-20", "C2"))
    )
    published_paths = [
        output.path for output in exports.export(warehouse, "2024-01", "2024-03")
    ]
    published_contents = {
        file: file.read_bytes() for file in list_data_files(warehouse.exports)
    }

    empty_corrections = write_export_corrections(
        warehouse, published_paths, "2024-01", "2024-02-10"
    )
    assert [file.read_text() for file in list_data_files(empty_corrections.path)] == [
        f"{HEADER}|published_lines|current_lines\n"
    ]

    warehouse.activities.add(frames.activities({**initial_events[0], "id": 4}))
    upsert_profiles(warehouse, frames.profiles(make_profile("C2", "new@shop.example")))
    corrections = write_export_corrections(
        warehouse, published_paths, "2024-01", "2024-02-10"
    )
    assert (corrections.added, corrections.withdrawn) == (2, 1)
    assert values(
        read_corrections(spark, corrections.path),
        "contact_email",
        "published_lines",
        "current_lines",
    ) == [
        (edge_case_contact["contact_email"], 1, 2),
        ("new@shop.example", 0, 1),
        ("old@shop.example", 1, 0),
    ]
    assert {
        file: file.read_bytes() for file in published_contents
    } == published_contents
    with pytest.raises(ValueError):
        write_export_corrections(
            warehouse, [f"{published_paths[0]}_mistyped"], "2024-01"
        )


def test_counts_corrections_without_rescanning_output(spark, frames, tmp_path):
    warehouse = Warehouse(spark, tmp_path, contacts=frames.contacts(KNOWN_CONTACT))
    (published,) = exports.export(warehouse, "2024-01")
    late_events = [make_event(day, "open", f"2024-01-{day:02}") for day in range(1, 31)]
    warehouse.activities.add(frames.activities(*late_events))
    with track_input_rows_per_task(spark) as input_row_counts:
        corrections = write_export_corrections(warehouse, [published.path], "2024-01")
    assert (corrections.added, corrections.withdrawn) == (len(late_events), 0)
    assert sum(input_row_counts) < 3 * len(late_events)
