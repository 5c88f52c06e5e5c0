"""Tests for query plan properties that matter at scale: scan pruning, shuffle counts and skew handling."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from mailwake.operators.contacts import iter_contact_id_pages, page_contact_ids
from mailwake.operators.joins import lookup
from mailwake.periods import DateWindow
from mailwake.plans import loads
from mailwake.plans.contacts import find_missing_contacts
from mailwake.plans.exports import stored_responses
from mailwake.plans.totals import merge_batch
from mailwake.plans.warehouse import Warehouse
from mailwake.queries.catalogue import CATALOGUE
from mailwake.reports.timing import engagement_sessions
from mailwake.session import MAX_PUSHDOWN_VALUES, settings
from mailwake.sources.delimited import write_compressed_feed
from mailwake.sources.partitioned import write_partitioned
from mailwake.sources.totals import KeyPartitioning
from tests.builders import (
    contact,
    list_data_files,
    make_event,
    raw_event,
    make_raw_forward,
    values,
)
from tests.comparing import (
    ReadCounter,
    get_physical_plan,
    track_input_rows_per_task,
    track_shuffle_rows_per_task,
)

# Scale down the thresholds so Spark plans a few megabytes as it would plan terabytes under the defaults.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}

ROW_COUNT = 240_000


@pytest.fixture
def lopsided(spark) -> DataFrame:
    """Return a skewed synthetic fact table in which a third of the rows share one contact and one day."""
    return spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "id",
        "nullif(CAST(if(id % 3 = 0, 0, id % 5000) AS STRING), '') AS contact_id",
        "timestamp_seconds(1700000000 + if(id % 3 = 0, 0, id % 40) * 86400) AS sent_at",
    )


def test_lookup_splits_skewed_key_even_after_group_by_on_join_key(spark, lopsided):
    with settings(spark, LARGE_SCALE_SETTINGS):
        joined_df = lookup(
            lopsided, lopsided.groupBy("contact_id").count(), "contact_id", "left"
        )
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("count").alias("rows"), F.max("id"))
            .collect()
        )
    assert sum(partition.rows for partition in partition_stats) == ROW_COUNT
    assert max(partition.rows for partition in partition_stats) < ROW_COUNT / 10


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, lopsided, tmp_path):
    with settings(spark, LARGE_SCALE_SETTINGS):
        write_partitioned(lopsided, str(tmp_path), "sent_at")
    assert (
        len(
            list_data_files(
                tmp_path / "event_month=2023-11-01" / "event_date=2023-11-14"
            )
        )
        > 4
    )


def test_response_feed_pushes_down_filters_and_uses_no_python_udfs(
    spark, sample_folder
):
    plan = get_physical_plan(CATALOGUE["response_feed"].run(spark, sample_folder))
    assert "GreaterThanOrEqual(activity_ts" in plan and "LessThan(start_ts" in plan
    assert not re.search(
        "received_at|first_name|Python|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("hard_bounce_feed", 0),
        ("pack_activity_ids", 0),
        ("engagement_rollup", 1),
        ("upsert_deliveries", 1),
    ],
)
def test_query_has_expected_shuffle_count(spark, sample_folder, name, shuffles):
    assert (
        get_physical_plan(CATALOGUE[name].run(spark, sample_folder)).count("Exchange")
        == shuffles
    )


@pytest.mark.parametrize(
    "name",
    [
        *(
            "campaign_cell_response",
            "campaign_action_totals",
            "cell_lift_test",
            "message_funnel",
            "forward_follow_up",
        ),
        *(
            "time_to_first_open",
            "engagement_sessions",
            "automated_click_bursts",
            "opt_out_send_pressure",
        ),
        *(
            "orphan_responses",
            "rolling_active_contacts",
            "missing_contact_pages",
            "approx_audience_overlap",
        ),
        *(
            "load_coverage_gaps",
            "incomplete_windows",
            "exportable_windows",
            "daily_volume_forecast",
        ),
    ],
)
def test_reports_avoid_cross_joins_broadcasts_and_single_partition_stages(
    spark, sample_folder, name
):
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = get_physical_plan(CATALOGUE[name].run(spark, sample_folder))
    assert not re.search("Cartesian|NestedLoop|Broadcast|SinglePartition|Python", plan)


@pytest.mark.parametrize(
    "name",
    ["message_funnel", "time_to_first_open", "cell_lift_test", "engagement_sessions"],
)
def test_activities_are_scanned_once(spark, sample_folder, name):
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert (
            get_physical_plan(CATALOGUE[name].run(spark, sample_folder)).count(
                "activities.parquet"
            )
            == 1
        )


def test_compressed_feed_is_computed_once(frames, tmp_path):
    read_counter = ReadCounter(frames.texts(*"abcdef"))
    write_compressed_feed(read_counter.rows.distinct(), f"{tmp_path}/feed")
    assert read_counter.reads == 1


def test_load_step_reads_feed_once(spark, frames, tmp_path):
    provider = frames.provider(
        [
            raw_event(1, "open", "2024-02-01"),
            raw_event(2, "bounce", "2024-02-01", contact=""),
        ]
    )
    read_counter = ReadCounter(provider.activity_feed)
    provider.activity_feed = read_counter.rows
    loads.load_activities(Warehouse(spark, tmp_path), provider, "2024-02")
    assert read_counter.reads == 1


def test_sessionization_splits_skewed_contact_across_tasks(spark):
    """A third of the synthetic opens belong to one contact, who opens a different message every two minutes for 111 days."""
    opens_df = spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS contact_id",
        "string(id % 200) AS message_id",
        "timestamp_seconds(1700000000 + id * 40) AS sent_at",
        "'open' AS activity_type",
    )
    with settings(spark, LARGE_SCALE_SETTINGS), track_shuffle_rows_per_task(
        spark
    ) as shuffle_counts:
        multi_open_sessions = values(
            engagement_sessions(opens_df).filter("opens > 1"), "opens", "message_count"
        )
    assert (
        multi_open_sessions == [(ROW_COUNT / 3, 200)]
        and max(shuffle_counts) < ROW_COUNT / 12
    )


@pytest.fixture
def with_forwards(spark, tmp_path) -> Warehouse:
    """Return a warehouse seeded with 60,000 synthetic forwards, 2,160 per day."""
    history_df = spark.range(60_000).selectExpr(
        "concat('W', id) AS delivery_id",
        "'C1' AS contact_id",
        "timestamp_seconds(1700000000 + id * 40) AS start_ts",
    )
    warehouse = Warehouse(spark, tmp_path)
    warehouse.deliveries.upsert(history_df)
    return warehouse


def test_small_upsert_avoids_full_scan_and_shuffle_of_existing_keys(
    spark, frames, with_forwards
):
    with settings(spark, LARGE_SCALE_SETTINGS):
        with track_shuffle_rows_per_task(spark) as shuffle_counts:
            with_forwards.upsert_forwards(
                frames.delivery_feed(make_raw_forward(1, "W30000", "2024-02-01", "C1"))
            )
        with track_input_rows_per_task(spark) as input_counts:
            with_forwards.upsert_forwards(
                frames.delivery_feed(make_raw_forward(2, "W40000", "2024-02-01", "C1"))
            )
    assert 2000 < sum(shuffle_counts) < 2500 and 2000 < sum(input_counts) < 6000
    assert with_forwards.deliveries.read().count() == 60_000
    updated_df = with_forwards.read_forwards(DateWindow.of("2024-02", "2024-03"))
    assert values(updated_df, "delivery_id") == ["W30000", "W40000"]


@pytest.mark.parametrize("size", [MAX_PUSHDOWN_VALUES, MAX_PUSHDOWN_VALUES + 1])
def test_upsert_does_not_shuffle_index_at_or_above_pushdown_limit(
    spark, frames, with_forwards, size
):
    raw_forwards = (
        make_raw_forward(i, f"W{i}", "2024-02-01", "C1")
        for i in range(30_000, 30_000 + size)
    )
    with settings(spark, LARGE_SCALE_SETTINGS), track_shuffle_rows_per_task(
        spark
    ) as shuffle_counts:
        with_forwards.upsert_forwards(frames.delivery_feed(*raw_forwards))
    assert (
        sum(shuffle_counts) < 20 * size
        and with_forwards.deliveries.read().count() == 60_000
    )


def test_small_batch_reads_and_rewrites_only_affected_totals_partitions(
    spark, frames, tmp_path
):
    initial_totals_df = spark.range(64_000).selectExpr(
        "concat('C', id div 200) AS contact_id",
        "concat('M', id % 200) AS message_id",
        "1L AS opened_count",
    )
    warehouse = Warehouse(
        spark,
        tmp_path,
        message_totals=initial_totals_df,
        key_groups=KeyPartitioning(16, 2),
    )
    merge_batch(warehouse, frames.activities(), "adoption")
    partitions_before = set(warehouse.message_totals.table.current_folders())
    opens_df = frames.activities(make_event(1, "open", None))
    with settings(spark, LARGE_SCALE_SETTINGS):
        with track_input_rows_per_task(spark) as input_counts:
            merge_batch(warehouse, opens_df, "monday")
        with track_shuffle_rows_per_task(spark) as shuffle_counts:
            merge_batch(warehouse, opens_df, "tuesday")
    assert sum(input_counts) < 4000 and sum(shuffle_counts) < 8000
    assert (
        len(partitions_before) == 32
        and len(
            partitions_before - set(warehouse.message_totals.table.current_folders())
        )
        == 1
    )
    assert values(warehouse.message_totals.read().groupBy("opened_count").count()) == [
        (1, 63_999),
        (3, 1),
    ]


def test_contacts_use_bucketed_join_and_export_still_splits_skewed_key(
    spark, frames, lopsided, tmp_path
):
    contacts_df = spark.range(4990).selectExpr(
        "string(id) AS contact_id", "'' AS contact_email"
    )
    warehouse = Warehouse(spark, tmp_path)
    warehouse.contacts.rewrite(lambda _: contacts_df)
    warehouse.contacts.append(
        lambda _: frames.contacts(contact("4990", "late@shop.example"))
    )
    events_df = lopsided.selectExpr(
        "contact_id", "timestampadd(SECOND, pmod(hash(id), 86400), sent_at) AS sent_at"
    )
    warehouse = Warehouse(
        spark,
        tmp_path,
        activities=frames.activities().unionByName(events_df, allowMissingColumns=True),
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        missing_df = find_missing_contacts(warehouse, lopsided)
        assert sorted(row.contact_id for row in missing_df.collect()) == [
            str(i) for i in range(4991, 5000)
        ]
        contacts_subplan = "".join(
            re.findall(
                r"\n *\+-.*", get_physical_plan(missing_df).partition("LeftAnti")[2]
            )
        )
        assert (
            "Bucketed: true" in contacts_subplan and "Exchange" not in contacts_subplan
        )
        responses_df = stored_responses(warehouse, DateWindow.of("2023-11", "2024-01"))
        partition_stats = (
            responses_df.groupBy(spark_partition_id())
            .agg(count("*").alias("rows"), F.max("event_time"))
            .collect()
        )
    assert max(partition.rows for partition in partition_stats) < ROW_COUNT / 10


@pytest.mark.parametrize("bucketed", [False, True])
def test_find_missing_contacts_does_not_broadcast_contacts_table(
    spark, frames, sample_folder, tmp_path, bucketed
):
    contacts_df = spark.read.parquet(f"{sample_folder}/contacts.parquet")
    warehouse = Warehouse(spark, tmp_path, contacts=contacts_df)
    if bucketed:
        warehouse.contacts.rewrite(lambda df: df)
    batch_df = frames.activities(
        make_event(1, "open", None, contacts_df.first().contact_id),
        make_event(2, "open", None, "C2"),
    )
    missing_df = find_missing_contacts(warehouse, batch_df)
    assert missing_df.collect() == [("C2", 1)]
    assert "Broadcast" not in get_physical_plan(missing_df)


def test_keyset_pagination_pushes_down_filter_and_returns_all_ids(spark, sample_folder):
    ids_df = spark.read.parquet(f"{sample_folder}/contacts.parquet").select(
        "contact_id"
    )
    plan = get_physical_plan(page_contact_ids(ids_df, after="8"))
    assert (
        "GreaterThan(contact_id,8)" in plan
        and "TakeOrderedAndProject(limit=100," in plan
    )
    pages = list(iter_contact_id_pages(ids_df, limit=300))
    assert sum(pages, []) == values(ids_df) and {len(page) for page in pages[:-1]} == {
        300
    }
    assert (
        list(iter_contact_id_pages(ids_df, limit=300, after=pages[1][-1])) == pages[2:]
    )
