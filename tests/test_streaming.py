"""Tests that streaming jobs produce the same output across restarts and batch retries, and evict expired state."""

from collections.abc import Callable
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name

from mailwake import schemas
from mailwake.operators.events import accept_events
from mailwake.plans.warehouse import Warehouse
from mailwake.queries.catalogue import CATALOGUE
from mailwake.session import settings
from mailwake.sources.tables import TableFolder
from mailwake.streaming import jobs, running
from tests.builders import to_utc, contact, make_profile, raw_event, values, write_rows
from tests.comparing import ReadCounter, assert_same_rows, run_sql

STREAMING_QUERY_NAMES = [
    name
    for name in CATALOGUE
    if name.startswith("stream_") and name != "stream_close_days"
]


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def build_job_and_reader(
    name: str, tables: TableFolder, folder: Path
) -> tuple[running.Job, Callable[[], DataFrame]]:
    spark, path = tables.spark, str(folder / "output")
    warehouse = Warehouse(
        spark,
        folder / "warehouse",
        deliveries=tables.deliveries,
        contacts=tables.contacts,
    )
    job_kwargs = {"warehouse": warehouse, "provider": tables}
    read_output = partial(spark.read.parquet, path)
    return {
        "stream_ingest_activities": (
            partial(jobs.ingest_activities, **job_kwargs),
            warehouse.activities.read_own,
        ),
        "stream_forward_upserts": (
            partial(jobs.upsert_forwards, warehouse=warehouse),
            warehouse.deliveries.read,
        ),
        "stream_dedupe_events": (
            partial(jobs.append_distinct_events, path=path),
            read_output,
        ),
        "stream_daily_totals": (
            partial(jobs.append_daily_totals, path=path),
            read_output,
        ),
        "stream_send_click_matches": (
            partial(jobs.append_send_click_matches, path=path),
            read_output,
        ),
        "stream_response_feed": (
            partial(jobs.write_response_feed, **job_kwargs, path=path),
            partial(jobs.read_response_feed, spark, path),
        ),
        "stream_engagement_totals": (
            partial(jobs.update_engagement_totals, path=path),
            partial(jobs.read_engagement_totals, spark, path),
        ),
        "stream_bounce_alerts": (
            partial(jobs.update_bounce_alerts, path=path),
            jobs.bounce_alert_table(spark, path).read,
        ),
    }[name]


def run_once(
    spark: SparkSession, job: running.Job, folder: Path, schema=schemas.ACTIVITY_FEED
) -> None:
    running.run_available_now(
        spark,
        job(running.read_landed_stream(spark, f"{folder}/landed", schema)),
        f"{folder}/checkpoint",
    )


def delete_last_commit(folder: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    last_commit = max(
        folder.glob("checkpoint/commits/[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_output_is_exactly_once_across_restarts_and_batch_retry(
    spark, awkward_folder, tmp_path, name
):
    tables = TableFolder(spark, awkward_folder)
    source = "delivery_feed" if name == "stream_forward_upserts" else "activity_feed"
    feed = pq.read_table(tables.path_of(source)).sort_by("seq")
    tenth = len(feed) // 10
    for index, batch in enumerate(
        [feed[:tenth], feed[tenth : 7 * tenth], feed[7 * tenth :]]
    ):
        write_rows(
            tmp_path / "landed" / f"{index}.parquet",
            batch.to_pylist(),
            getattr(tables, source).schema,
        )
        job, read_output = build_job_and_reader(name, tables, tmp_path)
        should_crash = index == 1
        with settings(
            spark,
            {"spark.sql.streaming.noDataMicroBatches.enabled": str(not should_crash)},
        ):
            run_once(spark, job, tmp_path, getattr(tables, source).schema)
        if should_crash:
            delete_last_commit(tmp_path)
    expected = run_sql(awkward_folder, CATALOGUE[name].sql)
    assert_same_rows(read_output().select(expected.column_names), expected)


@pytest.mark.parametrize(
    "name, column, expected",
    [
        (
            "stream_dedupe_events",
            "activity_type",
            ["bounce", *["click"] * 3, *["send"] * 3],
        ),
        ("stream_daily_totals", "total", [1, 1, 1, 1, 2]),
        ("stream_send_click_matches", "send_seq", [1, 2, 5, 8]),
        ("stream_bounce_alerts", "sends", [2] * 6),
    ],
)
def test_state_is_retained_through_lateness_limit_and_then_evicted(
    spark, awkward_folder, tmp_path, name, column, expected
):
    first_ts = "2024-02-01 23:59:59.999"
    deadline_ts = "2024-02-03 23:59:59.999"
    later_ts = "2024-03-01"
    deadline_fields = {"received_at": to_utc(deadline_ts), "bounce_type": "sub_perm"}
    batches = [
        [
            raw_event(1, "send", first_ts),
            raw_event(2, "send", deadline_ts, "C2"),
            raw_event(3, "click", deadline_ts, "C2"),
        ],
        [raw_event(4, "send", "2034-01-01", **deadline_fields)],
        [
            raw_event(seq, event_type, first_ts, **deadline_fields)
            for seq, event_type in enumerate(["send", "click", "bounce"], 5)
        ],
        [raw_event(8, "send", later_ts, "C3"), raw_event(9, "click", later_ts, "C3")],
    ]
    job, read_output = build_job_and_reader(
        name, TableFolder(spark, awkward_folder), tmp_path
    )
    (tmp_path / "landed").mkdir()
    writer = job(
        running.read_landed_stream(spark, f"{tmp_path}/landed", schemas.ACTIVITY_FEED)
    )
    query = running.start(spark, writer, f"{tmp_path}/checkpoint")
    try:
        for index, batch in enumerate(batches):
            write_rows(tmp_path / "next.parquet", batch, schemas.ACTIVITY_FEED)
            (tmp_path / "next.parquet").rename(tmp_path / "landed" / f"{index}.parquet")
            query.processAllAvailable()
        operators = [
            operator
            for progress in query.recentProgress
            for operator in progress.stateOperators
        ]
    finally:
        query.stop()
    assert values(read_output(), column) == expected
    assert sum(operator.numRowsDroppedByWatermark for operator in operators) == 0
    assert sum(operator.numRowsRemoved for operator in operators) >= 5


def test_streamed_contact_is_looked_up_only_once(spark, frames, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    path = str(tmp_path / "feed")
    profile_versions = [
        [make_profile("C1", "first@shop.example")],
        [
            make_profile(contact_id, "second@shop.example")
            for contact_id in ("C1", "C2")
        ],
    ]
    for index, profiles in enumerate(profile_versions):
        batch = [
            raw_event(2 * index + n, "open", "2024-02-01", contact_id)
            for n, contact_id in enumerate(["C1", "C2"])
        ]
        write_rows(
            tmp_path / "landed" / f"{index}.parquet", batch, schemas.ACTIVITY_FEED
        )
        provider = frames.provider(profiles=profiles)
        run_once(
            spark,
            partial(
                jobs.write_response_feed,
                warehouse=warehouse,
                provider=provider,
                path=path,
            ),
            tmp_path,
        )
    emails = ["first@shop.example", "NOT FOUND"]
    assert values(jobs.read_response_feed(spark, path), "seq", "contact_email") == list(
        enumerate(emails * 2)
    )
    assert values(warehouse.contacts.read(), "contact_id", "contact_email") == list(
        zip(["C1", "C2"], emails)
    )


@pytest.mark.parametrize("failing_batch", [1, 3])
def test_failed_replay_resumes_in_order(frames, tmp_path, failing_batch):
    feed = frames.activity_feed(
        *(raw_event(seq, "open", "2024-02-01") for seq in reversed(range(40)))
    )
    batches, pending_failures = [], [failing_batch]

    def record_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in pending_failures:
            raise OSError(f"stopped in batch {pending_failures.pop()}")
        batches.append(values(batch_df, "seq"))

    run_replay = partial(
        running.replay,
        feed,
        "seq",
        lambda df: df.writeStream.foreachBatch(record_batch),
        str(tmp_path),
        pulls=4,
    )
    with pytest.raises(StreamingQueryException, match="stopped in batch"):
        run_replay()
    run_replay()
    assert len(batches) == 4 and [seq for batch in batches for seq in batch] == list(
        range(40)
    )


def test_skewed_join_keys_are_split_and_each_pair_matches_once(spark, tmp_path):
    event_types = ["send", "click"]
    skewed_events = [
        raw_event(seq, event_types[seq // 12 % 2], "2024-02-01", f"C{seq % 12}")
        for seq in range(12 * 80)
    ]
    write_rows(tmp_path / "landed" / "0.parquet", skewed_events, schemas.ACTIVITY_FEED)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        run_once(
            spark,
            partial(jobs.append_send_click_matches, path=f"{tmp_path}/pairs"),
            tmp_path,
        )
    pairs = spark.read.parquet(f"{tmp_path}/pairs")
    assert pairs.count() == pairs.distinct().count() == 12 * 40 * 40
    assert (
        max(values(pairs.groupBy("contact_id", input_file_name()).count(), "count"))
        < 40 * 40 / 2
    )


def test_batch_reads_contacts_and_profiles_at_most_once(spark, frames, tmp_path):
    contact_ids = [f"C{index}" for index in range(30)]
    batch = [
        raw_event(
            seq, event_type, "2024-02-01", contact_ids[seq * 9], bounce_type="sub_perm"
        )
        for seq, event_type in enumerate(["open", "bounce"] * 2)
    ]
    for name, job in {
        "events": jobs.ingest_activities,
        "feed": partial(jobs.write_response_feed, path=f"{tmp_path}/out"),
    }.items():
        contact_counter = ReadCounter(
            frames.contacts(
                *(
                    contact(contact_id, "old@shop.example")
                    for contact_id in contact_ids[:15]
                )
            )
        )
        profile_counter = ReadCounter(
            frames.profiles(
                *(
                    make_profile(contact_id, "new@shop.example")
                    for contact_id in contact_ids
                )
            )
        )
        provider = SimpleNamespace(
            contact_profiles=profile_counter.rows, messages=frames.messages("M1")
        )
        warehouse = Warehouse(
            spark, tmp_path / name / "warehouse", contacts=contact_counter.rows
        )
        warehouse.contacts.rewrite(lambda df: df)
        warehouse.contacts._read = lambda _, df=contact_counter.rows: df
        write_rows(
            tmp_path / name / "landed" / "0.parquet", batch, schemas.ACTIVITY_FEED
        )
        run_once(
            spark, partial(job, warehouse=warehouse, provider=provider), tmp_path / name
        )
        assert (profile_counter.reads, contact_counter.reads - 1) == (1, name == "feed")
    assert values(jobs.read_response_feed(spark, f"{tmp_path}/out"), "seq") == [
        0,
        1,
        2,
        3,
    ]


def test_response_feed_computes_accepted_events_once_per_batch(
    spark, frames, tmp_path, monkeypatch
):
    read_counters = []

    def spy_accept_events(batch_df: DataFrame, profiles: DataFrame) -> DataFrame:
        read_counters.append(ReadCounter(accept_events(batch_df, profiles)))
        return read_counters[-1].rows

    monkeypatch.setattr(jobs, "accept_events", spy_accept_events)
    batch = [
        raw_event(1, "open", "2024-02-01"),
        raw_event(2, "bounce", "2024-02-01", "C2", bounce_type="sub_perm"),
    ]
    write_rows(tmp_path / "landed" / "0.parquet", batch, schemas.ACTIVITY_FEED)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    path = str(tmp_path / "feed")
    provider = frames.provider(profiles=[make_profile("C2", "new@shop.example")])
    run_once(
        spark,
        partial(
            jobs.write_response_feed, warehouse=warehouse, provider=provider, path=path
        ),
        tmp_path,
    )
    assert values(jobs.read_response_feed(spark, path), "contact_email") == [
        "NOT FOUND",
        "new@shop.example",
    ]
    assert [counter.reads for counter in read_counters] == [1]


def test_response_feed_handles_nulls_duplicates_and_batches_without_new_contacts(
    spark, frames, tmp_path
):
    """Synthetic contacts: C1 is stored twice, C2 is stored without an email, C3 has two profiles, C4 has no email."""
    existing_contacts = frames.contacts(
        *[contact("C1", "old@shop.example")] * 2, contact("C2", None)
    )
    profiles = [
        *(
            make_profile(contact_id, "new@shop.example")
            for contact_id in ("C2", "C3", "C3", None)
        ),
        make_profile("C4", None),
    ]
    make_raw_event = partial(raw_event, time="2024-02-01", bounce_type="sub_perm")
    batches = [
        [],
        [
            make_raw_event(1, "open", contact=None),
            make_raw_event(2, "bounce", contact="C4"),
            make_raw_event(3, None),
            make_raw_event(4, "open", time=None),
        ],
        [
            make_raw_event(5, "open"),
            make_raw_event(6, "open", contact="C2"),
            *[make_raw_event(7, "bounce", contact="C3")] * 2,
        ],
        [make_raw_event(8, "click", contact="C3")],
    ]
    warehouse = Warehouse(spark, tmp_path / "warehouse", contacts=existing_contacts)
    path = str(tmp_path / "feed")
    job = partial(
        jobs.write_response_feed,
        warehouse=warehouse,
        provider=frames.provider(profiles=profiles),
        path=path,
    )
    for index, batch in enumerate(batches):
        write_rows(
            tmp_path / "landed" / f"{index}.parquet", batch, schemas.ACTIVITY_FEED
        )
        run_once(spark, job, tmp_path)
    expected = [
        *[(5, "old@shop.example")] * 2,
        *((seq, "new@shop.example") for seq in (6, 7, 7, 8)),
    ]
    assert (
        values(jobs.read_response_feed(spark, path), "seq", "contact_email") == expected
    )
    assert values(warehouse.contacts.read(), "contact_id") == [
        "C1",
        "C1",
        "C2",
        "C2",
        "C3",
    ]
    assert warehouse.contacts.versions.latest() == 1


def test_engagement_totals_use_no_state_store_and_have_one_row_per_email(
    spark, tmp_path
):
    for seq in range(5):
        batch = [
            raw_event(seq, "open", f"2024-02-0{5 - seq}"),
            raw_event(9, "open", "2024-02-09", f"new {seq}"),
        ]
        write_rows(tmp_path / "landed" / f"{seq}.parquet", batch, schemas.ACTIVITY_FEED)
        run_once(
            spark,
            partial(jobs.update_engagement_totals, path=f"{tmp_path}/totals"),
            tmp_path,
        )
    totals = values(
        jobs.read_engagement_totals(spark, f"{tmp_path}/totals"),
        "opened_count",
        "opened_at_first",
    )
    assert totals == [(1, to_utc("2024-02-09"))] * 5 + [(5, to_utc("2024-02-01"))]
    assert not (tmp_path / "checkpoint" / "state").exists()
