"""Streams that keep the load log: open days, closed days, retried batches and the export queue."""

from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from mailwake import schemas
from mailwake.operators.audit import exportable_windows
from mailwake.periods import DateWindow
from mailwake.plans import exports, loads
from mailwake.plans.load_log import Load, LoadLog
from mailwake.plans.warehouse import Warehouse
from mailwake.streaming import days
from tests.builders import (
    NOW,
    to_utc,
    contact,
    make_log_row,
    make_profile,
    raw_event,
    make_raw_forward,
    values,
    write_rows,
)
from tests.comparing import ReadCounter, track_shuffle_rows_per_task
from tests.test_streaming import delete_last_commit, run_once

PERIOD = DateWindow.of("2024-02-01", "2024-02-10")
DEADLINE = to_utc("2024-02-04")
JUST_AFTER_DEADLINE = DEADLINE + timedelta(microseconds=1)


@pytest.fixture
def stream(spark, frames, tmp_path):
    """Lands a pull, and has a warehouse run its feed's stream."""
    provider = frames.provider(profiles=[make_profile("C1", "first@shop.example")])

    def run(warehouse: Warehouse, *rows: dict, name: str = "") -> None:
        is_forward = "recipients" in rows[0]
        job = days.load_forward_days if is_forward else days.load_event_days
        schema = schemas.DELIVERY_FEED if is_forward else schemas.ACTIVITY_FEED
        folder = tmp_path / (name or job.__name__)
        write_rows(folder / "landed" / f"{rows[0]['seq']}.parquet", rows, schema)
        run_once(
            spark,
            partial(job, warehouse=warehouse, provider=provider, period=PERIOD),
            folder,
            schema,
        )

    return run


def get_load_metrics(warehouse: Warehouse, condition: str = "total > 0") -> list[tuple]:
    log = warehouse.load_log.read().filter(condition)
    return values(
        log.selectExpr(
            "event_type",
            "day(window_from)",
            "total",
            "last_event_at",
            "finished_at IS NOT NULL",
        )
    )


def test_a_day_closes_after_its_deadline_and_is_exported_once_both_feeds_have_closed_it(
    spark, stream, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse", clock=lambda: NOW)
    last_moment = raw_event(2, "open", "2024-02-01 09:00:00", "", received_at=DEADLINE)
    stream(warehouse, raw_event(1, "open", "2024-02-01 10:00:00.750"), last_moment)
    assert get_load_metrics(warehouse, "true") == [
        ("open", 1, 2, to_utc("2024-02-01 10:00:00"), False)
    ]
    much_later = Warehouse(spark, warehouse.root, clock=lambda: NOW + timedelta(days=1))
    assert loads.resume(much_later, None) == loads.LoadReport()

    delete_last_commit(tmp_path / "load_event_days")
    too_late = raw_event(
        3, "open", "2024-02-01 23:00:00", "C2", received_at=JUST_AFTER_DEADLINE
    )
    stream(
        warehouse,
        too_late,
        raw_event(4, "send", "2024-02-02", received_at=JUST_AFTER_DEADLINE),
    )
    closed = [
        ("open", 1, 2, to_utc("2024-02-01 10:00:00"), True),
        ("send", 2, 1, to_utc("2024-02-02"), False),
    ]
    assert get_load_metrics(warehouse) == closed
    quiet_types = "bounce", "click", "send", "unsubscribe"
    assert get_load_metrics(warehouse, "total = 0") == [
        (name, 1, 0, None, True) for name in quiet_types
    ]
    assert values(warehouse.activities.read(), "id") == [1, 3, 4]
    assert exportable_windows(warehouse.load_log.read()).isEmpty()

    stream(
        warehouse,
        make_raw_forward(7, "W1", "2024-02-01 12:00:00", "C3", received_at=DEADLINE),
    )
    stream(
        warehouse,
        make_raw_forward(5, "W1", "2024-02-03", "C3", received_at=JUST_AFTER_DEADLINE),
    )
    assert values(warehouse.deliveries.read(), "start_ts") == [
        to_utc("2024-02-01 12:00:00")
    ]
    assert values(exportable_windows(warehouse.load_log.read()), "window_from") == [
        date(2024, 2, 1)
    ]
    (output,) = exports.export_next_ready(warehouse)
    assert (output.event_rows, output.forward_rows) == (2, 1)
    assert values(warehouse.contacts.read(), "contact_email") == [
        "NOT FOUND",
        "NOT FOUND",
        "first@shop.example",
    ]


def test_a_stop_before_the_log_counts_nothing_twice_and_loaded_days_are_left_alone(
    spark, frames, stream, tmp_path, monkeypatch
):
    def die(*_) -> None:
        raise OSError("made-up crash")

    loaded = frames.load_log(
        make_log_row(9, "send", "2024-01-26", "2024-02-02", total=50, finished_at=NOW)
    )
    warehouse = Warehouse(
        spark, tmp_path / "warehouse", load_log=loaded, clock=lambda: NOW
    )
    undated = raw_event(3, "send", None, received_at=to_utc("2024-02-02"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LoadLog, "advance_stream", die)
        stream(
            warehouse,
            raw_event(1, "send", "2024-02-01"),
            raw_event(2, "send", "2024-02-02"),
            undated,
        )
    stream(warehouse, raw_event(4, "send", "2024-02-02 01:00:00"))
    assert get_load_metrics(warehouse) == [
        ("send", 2, 2, to_utc("2024-02-02 01:00:00"), False),
        ("send", 26, 50, None, True),
    ]
    assert values(warehouse.activities.read(), "id") == [1, 2, 3, 4]
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        stream(warehouse, raw_event(4, "send", "2024-02-02 01:00:00"), name="anew")


def test_a_batch_of_events_reads_the_profiles_once(spark, frames, tmp_path):
    provider = frames.provider(
        profiles=[make_profile(who, "new@shop.example") for who in ("C1", "C2", "C3")]
    )
    profiles = ReadCounter(provider.contact_profiles)
    provider.contact_profiles = profiles.rows
    pull = [
        raw_event(1, "open", "2024-02-01"),
        raw_event(2, "bounce", "2024-02-01", "C2", bounce_type="sub_perm"),
    ]
    write_rows(tmp_path / "landed" / "0.parquet", pull, schemas.ACTIVITY_FEED)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    run_once(
        spark,
        partial(
            days.load_event_days, warehouse=warehouse, provider=provider, period=PERIOD
        ),
        tmp_path,
    )
    assert values(warehouse.contacts.read(), "contact_id") == ["C1", "C2"]
    assert profiles.reads == 1


def test_only_the_contacts_of_stored_events_are_stored(spark, frames, tmp_path):
    """Made-up contacts, each named after what is odd about its events or its profile."""
    addressed = ("twice", "twice", "soft", "untyped", "no message", "stored", "0", None)
    profiles = [make_profile(who, "new@shop.example") for who in addressed]
    profiles += [
        make_profile("blank", ""),
        make_profile("zero", "0"),
        make_profile("opened too", None),
    ]
    bouncing = (
        "twice",
        "twice",
        "stored",
        "opened too",
        "blank",
        "zero",
        "no profile",
        "0",
        None,
    )
    hard = partial(
        raw_event, activity_type="bounce", time="2024-02-01", bounce_type="sub_perm"
    )
    pull = [
        *(hard(seq, contact=who) for seq, who in enumerate(bouncing)),
        hard(10, contact="soft", bounce_type="soft"),
        hard(11, contact="untyped", bounce_type=None),
        hard(12, contact="untyped", activity_type=None),
        hard(13, contact="no message", message_id=None),
        raw_event(14, "open", "2024-02-01", "opened too"),
        *[raw_event(15, "send", None, "undated")] * 2,
    ]
    write_rows(tmp_path / "landed" / "0.parquet", pull, schemas.ACTIVITY_FEED)
    provider = frames.provider(profiles=profiles)
    stored = frames.contacts(contact("stored", "old@shop.example"))
    warehouse = Warehouse(spark, tmp_path / "warehouse", contacts=stored)
    run_once(
        spark,
        partial(
            days.load_event_days, warehouse=warehouse, provider=provider, period=PERIOD
        ),
        tmp_path,
    )
    assert values(warehouse.activities.read(), "id") == [0, 1, 2, 14, 15, 15]
    assert values(warehouse.contacts.read(), "contact_id", "contact_email") == [
        ("opened too", ""),
        ("stored", "old@shop.example"),
        ("twice", "new@shop.example"),
        ("undated", "NOT FOUND"),
    ]


def test_only_the_recipients_of_stored_forwards_are_stored(spark, stream, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    repeated = make_raw_forward(1, "W1", "2024-02-01", "C1", "C1", None, "0")
    refused = make_raw_forward(3, None, "2024-02-01", "C3"), make_raw_forward(
        4, "W2", None, "C4"
    )
    empty = make_raw_forward(5, "W3", "2024-02-01", recipients=None)
    stream(
        warehouse,
        repeated,
        repeated,
        make_raw_forward(2, "W1", "2024-02-02", "C2"),
        *refused,
        empty,
    )
    assert values(warehouse.contacts.read(), "contact_id") == ["C1", "C2"]


def test_advancing_the_log_shuffles_nothing(spark, frames, tmp_path):
    loaded = frames.load_log(make_log_row(9, "open", "2023-01-01", None))
    warehouse = Warehouse(spark, tmp_path, load_log=loaded, clock=lambda: NOW)
    arrived = [
        Load(
            "send",
            DateWindow.of_day(PERIOD.start),
            position=to_utc("2024-02-01 10:00:00"),
            total=2,
        )
    ]
    with track_shuffle_rows_per_task(spark) as shuffled:
        for batch_id in (0, 1, 1):
            warehouse.load_log.advance_stream(
                ["send"], PERIOD, batch_id, arrived, PERIOD.start
            )
    assert values(warehouse.load_log.read(), "id", "total") == [(9, 0), (10, 4)]
    assert sum(shuffled) == 0
