"""Tests for ingestion from a fake provider API: pagination, retries, rate limiting and resumable pulls."""

from collections import Counter
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from time import monotonic, time

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from mailwake.periods import DateWindow
from mailwake.plans import loads
from mailwake.plans.load_log import LoadLog
from mailwake.plans.pulls import ingest_raw_feeds, read_landed_feed
from mailwake.plans.stepping import Pace
from mailwake.plans.warehouse import Warehouse
from mailwake.sources import remote
from mailwake.sources.paged import PagedService, read_pages, stream_pages
from mailwake.sources.remote import (
    RequestSender,
    RequestFailedError,
    RequestPolicy,
    lookup_in_batches,
)
from mailwake.sources.tables import TableFolder
from mailwake.streaming import running
from tests.builders import NOW, to_utc, raw_event, make_raw_forward, values
from tests.comparing import assert_same_rows

FAST_RETRY_POLICY = RequestPolicy(attempts=3, first_pause=0.01, workers=3)
DAYS = DateWindow.of("2024-02-01", "2024-02-04")

EVENTS = [
    *(
        raw_event(seq, "open", "2024-02-01 10:00:00.250", f"C{seq}")
        for seq in range(2500)
    ),
    raw_event(3000, "open", "2024-02-02", None),
    raw_event(3001, "send", "2024-02-03 23:59:59.999999"),
    raw_event(3002, "send", "2024-02-01"),
]
OUT_OF_WINDOW_EVENTS = [
    raw_event(4000, "open", "2024-01-31 23:59:59.999999"),
    raw_event(4001, "open", "2024-02-04"),
]
FORWARDS = [
    make_raw_forward(1, "W1", "2024-02-02", "C1", "C2"),
    make_raw_forward(2, "", "2024-02-03", recipients=[None]),
]


def provider(
    request_log: Path,
    failures: dict[tuple[str, int, int], int] | None = None,
    overlap: int = 0,
) -> PagedService:
    """Build a fake paginated service that logs every request to ``request_log``.

    ``failures`` maps (event type, day, page) to the number of times that request fails before it succeeds.
    """
    rows = [*EVENTS, *OUT_OF_WINDOW_EVENTS, *FORWARDS]
    remaining_failures = dict(failures or {})

    def read_page(event_type, start, page, size):
        assert TaskContext.get() is not None
        with request_log.open("a") as log:
            log.write(f"{event_type} {start.day} {page}\n")
        if remaining_failures.get((event_type, start.day, page)):
            remaining_failures[event_type, start.day, page] -= 1
            raise ConnectionError("made-up outage")
        matching_rows = (
            row
            for row in rows
            if event_type in (row.get("activity_type"), row.get("delivery_type"))
        )
        sorted_rows = sorted(
            (row.get("activity_ts") or row["start_ts"], row["seq"], row)
            for row in matching_rows
        )
        offset = (page - 1) * (size - overlap)
        return [row for event_ts, _, row in sorted_rows if event_ts >= start][
            offset : offset + size
        ]

    return PagedService(read_page, page_size=1000, policy=FAST_RETRY_POLICY)


def count_requests(request_log: Path) -> Counter:
    return Counter(request_log.read_text().splitlines())


def test_read_pages_pushes_down_type_and_start_and_retries_only_failed_requests(
    spark, frames, tmp_path
):
    service = provider(tmp_path / "calls", failures={("open", 1, 2): 2})
    rows = read_pages(
        spark, service, ["open"], DateWindow.of("2024-02-01", "2024-02-03")
    ).toArrow()
    assert_same_rows(
        rows.drop_columns("request_id"), frames.activity_feed(*EVENTS[:-2])
    )
    assert count_requests(tmp_path / "calls") == {
        "open 1 1": 1,
        "open 1 2": 3,
        "open 1 3": 1,
        "open 2 1": 1,
    }
    assert sorted(Counter(rows["request_id"].to_pylist()).values()) == [
        1,
        500,
        1000,
        1000,
    ]


def test_overlapping_pages_are_deduplicated_and_filters_do_not_leak_between_queries(
    spark, frames, tmp_path
):
    df = read_pages(
        spark, provider(tmp_path / "calls", overlap=7), ["send", "open"], DAYS
    ).drop("request_id")
    is_send = col("activity_type") == "send"
    assert values(df.filter(is_send), "seq") == [3001, 3002]
    assert_same_rows(
        df.filter(is_send).union(df.filter("activity_type = 'open'")),
        frames.activity_feed(*EVENTS),
    )


@pytest.mark.parametrize(
    "page", [EVENTS[:2], EVENTS[1::-1]], ids=["never turned", "out of order"]
)
def test_repeated_or_out_of_order_pages_are_rejected(spark, page):
    with pytest.raises(PySparkException, match="out of order or repeats"):
        read_pages(
            spark,
            PagedService(lambda *_: page),
            ["open"],
            DateWindow.of_day(DAYS.start),
        ).count()


def test_stream_pages_resumes_from_checkpointed_offset(spark, frames, tmp_path):
    service = provider(tmp_path / "calls")
    path = f"{tmp_path}/rows"
    for cutoff in (to_utc("2024-02-02"), to_utc("2024-02-04")):
        stream = stream_pages(
            spark,
            service,
            ["send", "open"],
            to_utc("2024-02-01"),
            lambda until=cutoff: until,
        )
        running.run_available_now(
            spark,
            stream.writeStream.format("parquet").option("path", path),
            f"{tmp_path}/checkpoint",
        )
    assert_same_rows(
        spark.read.parquet(path).drop("request_id"), frames.activity_feed(*EVENTS)
    )
    assert set(count_requests(tmp_path / "calls").values()) == {1}


def test_failed_pull_is_logged_resumes_from_checkpoint_and_loads_into_warehouse(
    spark, frames, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse", clock=lambda: NOW)
    landing_path = f"{tmp_path}/landing"
    pull_args = (
        landing_path,
        DAYS.start,
        DAYS.end,
        ["send", "open", "forwardtoafriend"],
        Pace.every(2),
    )
    with pytest.raises(PySparkException, match="made-up outage"):
        ingest_raw_feeds(
            warehouse,
            provider(tmp_path / "first", failures={("send", 3, 1): 99}),
            *pull_args,
        )
    log = warehouse.pull_log.read()
    assert values(log, "event_type", "total", "last_event_at", "finished_at") == [
        ("open", 2501, to_utc("2024-02-02"), None),
        ("send", 1, to_utc("2024-02-01"), None),
    ]
    assert all("made-up outage" in message for message in values(log, "message"))

    assert (
        len(
            ingest_raw_feeds(
                warehouse, provider(tmp_path / "second"), *pull_args
            ).finished
        )
        == 3
    )
    assert {
        call.split()[1]
        for call in count_requests(tmp_path / "second")
        if not call.startswith("forward")
    } == {"3"}
    outcomes = values(warehouse.pull_log.read(), "total", "message", "finished_at")
    assert outcomes == [(total, None, NOW) for total in (2, 2, 2501)]
    assert (
        ingest_raw_feeds(warehouse, provider(tmp_path / "third"), *pull_args).chosen
        == []
        and not (tmp_path / "third").exists()
    )

    tables = TableFolder(spark, landing_path)
    source = frames.provider()
    assert_same_rows(tables.activity_feed, frames.activity_feed(*EVENTS))
    assert (
        tables.delivery_feed.orderBy("seq").collect()
        == frames.delivery_feed(*FORWARDS).collect()
    )
    source.activity_feed, source.delivery_feed = (
        tables.activity_feed,
        tables.delivery_feed,
    )
    loads.load(warehouse, source, DAYS.start, DAYS.end)
    assert (
        warehouse.activities.read().count(),
        warehouse.deliveries.read().count(),
    ) == (2502, 2)


def test_pull_interrupted_between_write_and_log_update_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    def raise_interrupt(*_) -> None:
        raise KeyboardInterrupt

    pull_args = (
        provider(tmp_path / "calls"),
        f"{tmp_path}/landing",
        DAYS.start,
        DAYS.end,
        ["send"],
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(LoadLog, "finish", raise_interrupt)
        ingest_raw_feeds(
            Warehouse(spark, tmp_path / "warehouse", clock=lambda: NOW), *pull_args
        )
    retry_warehouse = Warehouse(
        spark, tmp_path / "warehouse", clock=lambda: NOW + timedelta(hours=3)
    )
    ingest_raw_feeds(retry_warehouse, *pull_args, Pace.every(2))
    assert values(
        read_landed_feed(spark, f"{tmp_path}/landing", "activity"), "seq"
    ) == [3001, 3002]
    assert values(retry_warehouse.pull_log.read(), "total") == [2]


def test_invalid_arguments_are_rejected_before_any_request(spark, tmp_path):
    service = provider(tmp_path / "calls")
    for invalid_args in (
        ("2024-02-01", "2024-02-01"),
        ("2024-02-01", "2024-02-02", ["view"]),
    ):
        with pytest.raises(ValueError):
            ingest_raw_feeds(
                Warehouse(spark, tmp_path), service, str(tmp_path), *invalid_args
            )
    with pytest.raises(ValueError):
        PagedService(service.read_page, page_size=999)
    with pytest.raises(ValueError):
        read_pages(spark, service, ["send", "forwardtoafriend"], DAYS)
    assert not list(tmp_path.iterdir())


def test_lookup_retries_only_failed_batch_and_respects_rate_limit(frames, tmp_path):
    request_log = tmp_path / "calls"
    failed_batches = []

    def fetch(ids):
        with request_log.open("a") as log:
            log.write(f"{ids[0]} {TaskContext.get().partitionId()} {time()}\n")
        yield {"contact_id": ids[0]}
        if ids == ["f"] and not failed_batches:
            failed_batches.append(ids)
            raise TimeoutError("made-up outage half way through an answer")

    policy = RequestPolicy(first_pause=0.01, per_second=10, workers=2)
    lookup_df = lookup_in_batches(
        frames.texts(*"abcdefgh").toDF("contact_id"), fetch, batch_size=1, policy=policy
    )
    assert values(lookup_df.filter("found"), "contact_id") == list("abcdefgh")
    log_entries = [line.split() for line in request_log.read_text().splitlines()]
    assert sorted(contact_id for contact_id, _, _ in log_entries) == sorted("abcdeffgh")
    for worker in "01":
        timestamps = [
            float(ts) for _, partition_id, ts in log_entries if partition_id == worker
        ]
        assert min(later - earlier for earlier, later in pairwise(timestamps)) > 0.15


def test_exponential_backoff_is_capped_and_non_retryable_errors_propagate(monkeypatch):
    delays = []
    errors = [ConnectionError() for _ in range(5)]
    errors[3].retry_after = 60
    monkeypatch.setattr(
        remote, "sleep", lambda seconds: seconds and delays.append(seconds)
    )
    monkeypatch.setattr(remote, "uniform", lambda low, high: low)

    def raise_next_error() -> None:
        raise errors.pop(0)

    sender = RequestSender(
        RequestPolicy(first_pause=1, longest_pause=3, retry_on=(OSError,)), workers=1
    )
    with pytest.raises(RequestFailedError, match="5 times"):
        sender.send("first", raise_next_error)
    with pytest.raises(IndexError):
        sender.send("second", raise_next_error)
    assert delays == [1, 2, 3, 60] and sender.send("third", monotonic) > 0
