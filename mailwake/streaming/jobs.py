"""Streaming jobs. Each takes a stream and returns its writer; the caller sets the checkpoint and trigger.

Spark may replay the last micro-batch after a restart, so every sink here is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, to_date
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from mailwake import schemas
from mailwake.functions.actions import is_activity_type
from mailwake.functions.times import is_plausible_time
from mailwake.operators.contacts import attach_contacts
from mailwake.operators.engagement import merge_reading_totals
from mailwake.operators.events import (
    accept_events,
    has_mail_key,
    normalize_activities,
    filter_profiles_for_bounces,
    to_activities,
)
from mailwake.operators.joins import KeyBloomFilter, filter_affected_partitions
from mailwake.operators.responses import project_response_rows
from mailwake.periods import DateWindow
from mailwake.plans.contacts import contacts_of_batch
from mailwake.plans.warehouse import Warehouse
from mailwake.schemas import DATE, BOOLEAN, LONG, STRING, TIME
from mailwake.scratch import owned_scratch
from mailwake.session import cached, cached_now
from mailwake.sources.delimited import PIPE_DELIMITED_OPTIONS, read_delimited
from mailwake.sources.tables import ProviderTables
from mailwake.sources.totals import KeyPartitioning, TotalsTable
from mailwake.sources.versioned import VersionedTable
from mailwake.streaming import events
from mailwake.vocabulary import CLICK, OPEN, SEND

BOUNCE_ALERTS = schemas.build_schema(
    message_id=STRING, window_start=TIME, sends=LONG, hard_bounces=LONG, alert=BOOLEAN
)

STREAMED_FEED = schemas.extend_schema(
    StructType(schemas.build_schema(seq=LONG).fields + schemas.RESPONSE_FEED.fields),
    event_date=DATE,
    batch_id=LONG,
)


def ingest_activities(
    feed: DataFrame, warehouse: Warehouse, provider: ProviderTables
) -> DataStreamWriter:
    """Append accepted events, including late ones, to the warehouse's event table, skipping existing IDs."""

    def write_batch(batch: DataFrame, _: int) -> None:
        with cached(batch):
            store_event_batch(
                warehouse,
                batch,
                provider.messages,
                filter_profiles_for_bounces(batch, provider.contact_profiles),
            )

    return feed.filter(is_plausible_time("activity_ts")).writeStream.foreachBatch(
        write_batch
    )


def store_event_batch(
    warehouse: Warehouse, batch: DataFrame, messages: DataFrame, profiles: DataFrame
) -> None:
    """Store a batch of raw events, checking for existing IDs only within the batch's date range."""
    event_date = to_date("activity_ts")
    min_seq, max_seq, start, end = batch.agg(
        F.min("seq"), F.max("seq"), F.min(event_date), F.max(event_date) + 1
    ).first()
    if min_seq is not None:
        activities = to_activities(batch, messages, profiles)
        warehouse.activities.add(
            activities, start and DateWindow(start, end), ids=(min_seq, max_seq)
        )


def upsert_forwards(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert forwards from a delivery stream into the warehouse. The stream must be ordered by ``seq``."""
    return feed.writeStream.foreachBatch(
        lambda batch, _: warehouse.upsert_forwards(batch)
    )


def write_response_feed(
    feed: DataFrame, warehouse: Warehouse, provider: ProviderTables, path: str
) -> DataStreamWriter:
    """Store each batch's new contacts and write its feed rows, ``seq`` first, partitioned by event date and batch ID.

    Contacts and profiles are each scanned once per batch through the same Bloom filter, and only the rows matching the
    batch are reused. Accepted events are computed once and shared by the new-contact lookup and the feed output.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        contact_filter = KeyBloomFilter(batch, ["contact_id"])
        profiles = contact_filter.maybe_in(provider.contact_profiles)
        responses = accept_events(batch, profiles).selectExpr(
            "seq",
            "contact_id",
            "activity_type AS event_type",
            "activity_ts AS event_time",
        )
        with (
            cached_now(batch),
            cached(contact_filter.words),
            cached(profiles),
            cached(responses),
            owned_scratch(warehouse.spark),
            contacts_of_batch(
                warehouse, profiles, responses, contact_filter.maybe_in
            ) as contacts,
        ):
            enriched_df = attach_contacts(responses, contacts).withColumns(
                {"event_date": to_date("event_time"), "batch_id": lit(batch_id)}
            )
            writer = (
                project_response_rows(enriched_df, "seq", "event_date", "batch_id")
                .hint("rebalance", "event_date")
                .write
            )
            writer.options(**PIPE_DELIMITED_OPTIONS, partitionOverwriteMode="dynamic")
            writer.partitionBy("event_date", "batch_id").csv(path, mode="overwrite")

    return (
        feed.filter(is_plausible_time("activity_ts"))
        .drop("activity_id", "received_at")
        .writeStream.foreachBatch(write_batch)
    )


def read_response_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows written by :func:`write_response_feed`."""
    return read_delimited(spark, path, STREAMED_FEED).select(
        "seq", "event_date", *schemas.RESPONSE_FEED.names
    )


def append_distinct_events(feed: DataFrame, path: str) -> DataStreamWriter:
    """Append the first occurrence of each on-time event."""
    return _build_append_writer(events.deduplicate_events(feed), path)


def append_daily_totals(feed: DataFrame, path: str) -> DataStreamWriter:
    """Append each day's totals once, after on-time events can no longer change them."""
    return _build_append_writer(events.daily_totals(feed), path)


def append_send_click_matches(
    feed: DataFrame, path: str, spread: int = events.JOIN_SALT_BUCKETS
) -> DataStreamWriter:
    """Append each matching send-click pair as soon as both events have arrived."""
    return _build_append_writer(events.join_clicks_to_sends(feed, spread=spread), path)


def update_engagement_totals(
    feed: DataFrame, path: str, groups: KeyPartitioning = KeyPartitioning()
) -> DataStreamWriter:
    """Merge each batch's sends, opens and clicks exactly once into the affected partitions of the totals table.

    The table has one row per mail key after every batch, and the streaming query is stateless.
    """
    table = engagement_table(feed.sparkSession, path, groups)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(normalize_activities(batch), merge_reading_totals, batch_id)

    is_counted = (
        is_activity_type(SEND, OPEN, CLICK) & has_mail_key() & isnotnull("activity_ts")
    )
    return feed.filter(is_counted).writeStream.foreachBatch(merge_batch)


def engagement_table(
    spark: SparkSession, path: str, groups: KeyPartitioning = KeyPartitioning()
) -> TotalsTable:
    return TotalsTable(spark, path, schemas.MAIL_TOTALS, groups=groups)


def read_engagement_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the current engagement totals for every mail key."""
    return engagement_table(spark, path).read()


def update_bounce_alerts(feed: DataFrame, path: str) -> DataStreamWriter:
    """Upsert each batch's changed windows into the alerts table. Only the last few daily partitions are rewritten."""
    table = bounce_alert_table(feed.sparkSession, path)

    def upsert_batch(batch: DataFrame, _: int) -> None:
        version = table.version()
        with (
            cached(batch.withColumn("day", to_date("window_start"))) as updates_df,
            owned_scratch(table.spark),
        ):
            existing_df = filter_affected_partitions(
                table.read(version), updates_df, "day"
            )
            unchanged_df = existing_df.join(
                updates_df, ["message_id", "window_start"], "left_anti"
            )
            table.replace_partitions(unchanged_df.unionByName(updates_df), version)

    return (
        events.bounce_alerts(feed)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )


def bounce_alert_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the alerts table, partitioned by the ``day`` on which each window starts."""
    return VersionedTable(
        spark, path, BOUNCE_ALERTS, partitions=schemas.build_schema(day=DATE)
    )


def _build_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Build a Parquet append writer. The file sink's metadata log ensures readers see every row exactly once."""
    return df.writeStream.outputMode("append").format("parquet").option("path", path)
