"""Tests for the load jobs: stored data, load log entries and rerun behavior."""

from datetime import UTC, date, datetime, timedelta
from time import sleep

import pytest

from mailwake.periods import DateWindow
from mailwake.plans import fetching, loads
from mailwake.plans.load_log import Load, LoadBlocked, LoadLog, LoadOwnershipLostError
from mailwake.plans.stepping import Pace
from mailwake.plans.warehouse import Warehouse
from mailwake.sources.forwards import ForwardTable
from mailwake.sources.partitioned import EventTable
from tests.builders import (
    NOW,
    to_utc,
    list_data_files,
    make_event,
    make_log_row,
    make_profile,
    raw_event,
    make_raw_forward,
    values,
)


@pytest.fixture
def provider(frames):
    return frames.provider(
        events=[
            raw_event(1, "send", "2024-02-01 08:00:00"),
            raw_event(2, "send", "2024-02-01 09:00:00.750"),
            raw_event(3, "send", "2024-02-02 10:00:00.750", contact="0"),
            raw_event(4, "open", "2024-02-02 11:00:00"),
            raw_event(5, "send", "2024-02-08"),
        ],
        forwards=[
            make_raw_forward(1, "W1", "2024-02-01 12:00:00", "C1", "C2"),
            make_raw_forward(2, "", "2024-02-03", "C1"),
        ],
    )


@pytest.fixture
def open_warehouse(spark, frames, tmp_path):
    def make_warehouse(*log_rows: dict, now=NOW, **seed_tables) -> Warehouse:
        return Warehouse(
            spark,
            tmp_path,
            load_log=frames.load_log(*log_rows),
            clock=lambda: now,
            **seed_tables,
        )

    return make_warehouse


def get_skip_reasons(report: loads.LoadReport) -> dict[str, str]:
    return {load.event_type: reason for load, reason in report.passed_over.items()}


def die_instead_of_finishing(log: LoadLog, finished: list[Load]) -> None:
    if finished:
        raise KeyboardInterrupt


def test_load_is_stored_logged_and_skipped_on_rerun(
    spark, open_warehouse, provider, tmp_path
):
    warehouse = open_warehouse()
    loads.load(
        warehouse, provider, "2024-02", types=["send", "click", "forwardtoafriend"]
    )

    assert values(warehouse.activities.read(), "id", "message_name") == [
        (1, "Name of M1"),
        (2, "Name of M1"),
    ]
    assert values(warehouse.deliveries.read(), "contact_id") == ["C1", "C2"]
    log_df = warehouse.load_log.read()
    assert values(log_df, "id", "feed", "event_type", "total", "last_event_at") == [
        (1, "activity", "send", 3, to_utc("2024-02-02 10:00:00")),
        (2, "activity", "click", 0, None),
        (3, "delivery", "forwardtoafriend", 2, to_utc("2024-02-03")),
    ]
    assert set(values(log_df, "window_to", "message", "finished_at")) == {
        (date(2024, 2, 8), None, NOW)
    }
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/events_without_ids")
    assert values(quarantined_df, "seq", "reject_reason") == [(3, "no_contact_id")]
    assert values(
        spark.read.parquet(f"{tmp_path}/quarantine/forwards_without_ids"), "seq"
    ) == [2]

    files_before = list_data_files(tmp_path)
    rerun_report = loads.load(
        open_warehouse(),
        provider,
        "2024-02",
        "2024-02-05",
        ["send", "forwardtoafriend"],
    )
    assert get_skip_reasons(rerun_report) == {
        "send": "completed",
        "forwardtoafriend": "completed",
    }
    assert list_data_files(tmp_path) == files_before


@pytest.mark.parametrize(
    "earlier, state",
    [
        ({"message": "timed out"}, "failed"),
        ({"modified_at": NOW}, "running"),
        ({"window_to": date(2024, 2, 2)}, "range_conflict"),
    ],
)
def test_failed_running_or_conflicting_load_blocks_entire_job(
    open_warehouse, provider, tmp_path, earlier, state
):
    warehouse = open_warehouse(
        make_log_row(1, "open", "2024-02-01", "2024-02-08", **earlier)
    )
    with pytest.raises(LoadBlocked, match=state):
        loads.load_activities(warehouse, provider, "2024-02")
    assert not list_data_files(tmp_path)


@pytest.mark.parametrize(
    "arguments",
    [("2024-03-01",), ("2024-2",), (None, "2024-02"), ("2024-02", None, ["view"])],
)
def test_load_rejects_invalid_arguments(open_warehouse, provider, arguments):
    with pytest.raises(ValueError):
        loads.load_activities(open_warehouse(), provider, *arguments)


def test_failure_is_logged_and_blocks_reruns_until_retry_is_requested(
    open_warehouse, provider, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    warehouse = open_warehouse()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(EventTable, "add", raise_disk_full)
        loads.load(warehouse, provider, "2024-02", types=["send", "forwardtoafriend"])
    outcomes = values(warehouse.load_log.read(), "event_type", "message", "finished_at")
    assert outcomes == [
        ("forwardtoafriend", None, NOW),
        ("send", "OSError: disk full", None),
    ]

    with pytest.raises(LoadBlocked):
        loads.load(warehouse, provider, "2024-02", types=["send"])
    loads.load(warehouse, provider, "2024-02", types=["send"], retry_failed=True)
    assert values(warehouse.load_log.read(), "id", "total", "message", "finished_at")[
        0
    ] == (1, 3, None, NOW)
    assert values(warehouse.activities.read(), "id") == [1, 2]


def test_load_killed_after_write_is_taken_over_without_duplicates(
    open_warehouse, provider, monkeypatch
):
    types = ["send", "forwardtoafriend"]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(LoadLog, "finish", die_instead_of_finishing)
        loads.load(open_warehouse(), provider, "2024-02", types=types)
    with pytest.raises(LoadBlocked, match="running"):
        loads.load(open_warehouse(), provider, "2024-02", types=types)

    takeover_time = NOW + timedelta(hours=3)
    warehouse = open_warehouse(now=takeover_time)
    loads.load(warehouse, provider, "2024-02", types=types)
    assert values(warehouse.activities.read(), "id") == [1, 2]
    assert values(warehouse.deliveries.read(), "contact_id") == ["C1", "C2"]
    assert values(warehouse.load_log.read(), "total", "started_at", "finished_at") == [
        (2, NOW, takeover_time),
        (3, NOW, takeover_time),
    ]
    assert values(warehouse.load_log.read_saves(), "stored_rows") == [2, 2]


def test_step_with_only_rejected_rows_records_zero_stored_rows(frames, open_warehouse):
    warehouse = open_warehouse()
    invalid_events = raw_event(1, "send", "2024-02-01", ""), raw_event(
        2, "bounce", "2024-02-08", bounce_type="sub_perm"
    )
    loads.load_activities(
        warehouse,
        frames.provider(invalid_events),
        "2024-02-01",
        "2024-02-09",
        ["send", "bounce"],
    )
    assert values(warehouse.load_log.read_saves(), "total", "stored_rows") == [
        (0, 0),
        *[(1, 0)] * 3,
    ]
    assert warehouse.activities.read().isEmpty()


def test_two_jobs_cannot_start_the_same_load(open_warehouse):
    requested_loads = [Load("send", DateWindow.of("2024-02-01", "2024-02-02"))]
    started_loads = open_warehouse().load_log.start(requested_loads)
    for competing_loads in (requested_loads, started_loads):
        with pytest.raises(LoadBlocked):
            open_warehouse().load_log.start(competing_loads)


def test_catch_up_loads_due_weeks_and_reports_skip_reasons(open_warehouse, provider):
    exported_fields = {"finished_at": NOW, "export_finished_at": NOW}
    warehouse = open_warehouse(
        make_log_row(1, "send", "2024-01-25", "2024-02-01", **exported_fields),
        make_log_row(2, "open", "2024-01-25", "2024-02-01", **exported_fields),
        make_log_row(3, "open", "2024-02-01", "2024-02-08", message="timed out"),
        make_log_row(
            4, "forwardtoafriend", "2024-01-25", "2024-01-30", **exported_fields
        ),
    )
    report = loads.load_activities(warehouse, provider, types=["send", "open", "click"])
    assert get_skip_reasons(report) == {
        "open": "failed",
        "click": loads.WINDOW_STILL_OPEN,
    }
    loads.load_forwards(warehouse, provider)
    new_loads_df = warehouse.load_log.read().filter("id > 4")
    assert values(new_loads_df, "event_type", "window_to", "finished_at") == [
        ("forwardtoafriend", date(2024, 2, 6), NOW),
        ("send", date(2024, 2, 8), NOW),
    ]


def test_resume_continues_finalizes_or_skips_each_unfinished_load(
    frames, open_warehouse, provider, tmp_path
):
    week = ("2024-02-01", "2024-02-08")
    warehouse = open_warehouse(
        make_log_row(
            1, "send", *week, last_event_at=to_utc("2024-02-01 08:00:00"), total=10
        ),
        make_log_row(2, "open", *week),
        make_log_row(3, "click", *week, last_event_at=to_utc("2024-02-08"), total=7),
        make_log_row(4, "bounce", *week, modified_at=NOW),
        make_log_row(5, "unsubscribe", *week, message="timed out"),
        activities=frames.activities(make_event(1, "send", None)),
    )
    report = loads.resume(warehouse, provider)
    expected_skips = {
        "open": "stale_no_progress",
        "bounce": "running",
        "unsubscribe": "failed",
    }
    assert get_skip_reasons(report) == {**expected_skips, "click": "stale_complete"}
    assert values(warehouse.activities.read(), "id", "sent_at") == [
        (1, None),
        (2, to_utc("2024-02-01 09:00:00")),
    ]
    assert values(
        warehouse.load_log.read(), "id", "total", "last_event_at", "finished_at"
    ) == [
        (1, 13, to_utc("2024-02-02 10:00:00"), NOW),
        (2, 0, None, None),
        (3, 7, to_utc("2024-02-08"), NOW),
        (4, 0, None, None),
        (5, 0, None, None),
    ]

    files_before = list_data_files(tmp_path)
    assert get_skip_reasons(loads.resume(warehouse, provider)) == expected_skips
    assert list_data_files(tmp_path) == files_before


def test_load_missing_types_logs_each_type_and_deduplicates_overlapping_windows(
    open_warehouse, provider, monkeypatch
):
    monkeypatch.setattr(fetching, "LOADS_PER_PASS", 4)
    warehouse = open_warehouse(
        make_log_row(1, "open", "2024-01-31", "2024-02-02"),
        make_log_row(2, "open", "2024-02-01", "2024-02-09", message="timed out"),
    )
    assert len(loads.load_missing_types(warehouse, provider).finished) == 8
    assert values(warehouse.activities.read(), "id") == [1, 2, 5]
    assert values(
        warehouse.load_log.read().filter("finished_at IS NOT NULL"), "total"
    ) == [0] * 6 + [2, 4]
    assert loads.load_missing_types(warehouse, provider).finished == []


@pytest.mark.parametrize(
    "job",
    [loads.resume, lambda *args, types: loads.load(*args, "2024-02", types=types)],
)
@pytest.mark.parametrize("event_type", ["send", "forwardtoafriend"])
def test_running_load_stops_publishing_after_losing_ownership(
    open_warehouse, provider, monkeypatch, job, event_type
):
    takeover_time = NOW + timedelta(seconds=7201)
    original_add = EventTable.add
    original_upsert = ForwardTable.upsert

    def inject_takeover(pre_publish_hook):
        def wrapped_hook() -> None:
            monkeypatch.undo()
            job(open_warehouse(now=takeover_time), provider, types=[event_type])
            pre_publish_hook()

        return wrapped_hook

    monkeypatch.setattr(
        EventTable,
        "add",
        lambda *args: original_add(*args[:-1], inject_takeover(args[-1])),
    )
    monkeypatch.setattr(
        ForwardTable,
        "upsert",
        lambda *args: original_upsert(*args[:-1], inject_takeover(args[-1])),
    )
    warehouse = open_warehouse()
    with pytest.raises(LoadOwnershipLostError):
        loads.load(warehouse, provider, "2024-02", types=[event_type])
    stored_ids = values(warehouse.activities.read(), "id"), values(
        warehouse.deliveries.read(), "contact_id"
    )
    assert stored_ids == (([1, 2], []) if event_type == "send" else ([], ["C1", "C2"]))
    assert values(
        warehouse.load_log.read(), "message", "modified_at", "finished_at"
    ) == [(None, takeover_time, takeover_time)]


def test_heartbeat_prevents_takeover_during_slow_step(
    spark, provider, tmp_path, monkeypatch
):
    stale_after = timedelta(seconds=8)
    original_add = EventTable.add
    skip_reasons = []

    def slow_add(*args) -> None:
        sleep(stale_after.total_seconds() + 1)
        skip_reasons.append(
            get_skip_reasons(
                loads.resume(
                    Warehouse(spark, tmp_path, stale_after=stale_after), provider
                )
            )
        )
        original_add(*args)

    monkeypatch.setattr(EventTable, "add", slow_add)
    warehouse = Warehouse(spark, tmp_path, stale_after=stale_after)
    loads.load(warehouse, provider, "2024-02", types=["send"])
    assert skip_reasons == [{"send": "running"}] and values(
        warehouse.activities.read(), "id"
    ) == [1, 2]
    assert values(warehouse.load_log.read(), "finished_at")[0] <= datetime.now(UTC)


def test_load_resumed_from_checkpoint_matches_uninterrupted_run(frames, open_warehouse):
    first_step_events = raw_event(1, "send", "2024-02-02 09:00:00.750"), raw_event(
        2, "send", "2024-02-01", contact=""
    )
    remaining_events = raw_event(3, "send", "2024-02-03", "C2"), raw_event(
        4, "send", "2024-02-05 23:59:59"
    )
    raw_forwards = make_raw_forward(
        1, "W1", "2024-02-04", "C1", "C3", status="skipped"
    ), make_raw_forward(2, "W1", "2024-02-01", "C1")
    window = ("2024-02-01", "2024-02-06")
    loads.load_backlog(
        open_warehouse(),
        frames.provider([*first_step_events, *remaining_events], raw_forwards),
        *window,
        Pace.every(2, stop_after=1),
    )
    assert (
        values(open_warehouse().activities.read(), "id") == [1]
        and open_warehouse().contacts.read().isEmpty()
    )
    with pytest.raises(LoadBlocked, match="running"):
        loads.load_backlog(
            open_warehouse(now=NOW + timedelta(seconds=7200)),
            frames.provider(),
            *window,
        )

    warehouse = open_warehouse(now=NOW + timedelta(seconds=7201))
    pre_checkpoint_event = raw_event(5, "send", "2024-02-02 12:00:00")
    loads.load_backlog(
        warehouse,
        frames.provider(
            [*first_step_events, *remaining_events, pre_checkpoint_event], raw_forwards
        ),
        *window,
        Pace.every(2),
    )
    checkpoints_df = warehouse.load_log.read_saves().filter("total > 0")
    assert values(
        checkpoints_df.selectExpr(
            "event_type", "day(loaded_to)", "total", "last_event_at", "stored_rows"
        )
    ) == [
        ("forwardtoafriend", 3, 1, to_utc("2024-02-01"), 1),
        *[("forwardtoafriend", day, 2, to_utc("2024-02-04"), 2) for day in (5, 6)],
        ("send", 3, 2, to_utc("2024-02-02 09:00:00"), 1),
        ("send", 5, 3, to_utc("2024-02-03"), 2),
        ("send", 6, 4, to_utc("2024-02-05 23:59:59"), 3),
    ]
    forwards = values(warehouse.deliveries.read(), "contact_id", "start_ts", "status")
    assert forwards == [
        ("C1", to_utc("2024-02-01"), "skipped"),
        ("C3", to_utc("2024-02-04"), "skipped"),
    ]
    assert values(warehouse.contacts.read(), "contact_id") == ["C1", "C2", "C3"]


def test_late_arrival_load_logs_separately_quarantines_rejects_and_stores_contacts(
    spark, frames, open_warehouse, tmp_path
):
    warehouse = open_warehouse(
        activities=frames.activities(make_event(1, "send", "2024-02-01"))
    )
    raw_events = [
        raw_event(seq, "send", "2024-02-01", contact_id)
        for seq, contact_id in enumerate(["C1", "C2", ""], 1)
    ]
    provider = frames.provider(
        raw_events, profiles=[make_profile("C2", "late@shop.example")]
    )
    for _ in range(2):
        loads.load_late_arrivals(warehouse, provider, "2024-02-01", "2024-02-02")
    assert values(warehouse.activities.read(), "id") == [1, 2]
    assert values(warehouse.contacts.read(), "contact_email") == [
        "NOT FOUND",
        "late@shop.example",
    ]
    assert (
        values(
            warehouse.load_log.read_topups().filter("total > 0"), "total", "finished_at"
        )
        == [(3, NOW)] * 2
    )
    assert warehouse.load_log.read().isEmpty()
    assert set(
        values(spark.read.parquet(f"{tmp_path}/quarantine/events_without_ids"), "seq")
    ) == {3}
