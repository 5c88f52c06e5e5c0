"""Queries that run each step of the event ingestion pipeline in isolation."""

from pyspark.sql import DataFrame, SparkSession

from mailwake.operators import columns, events
from mailwake.plans.quarantine import quarantine_events
from mailwake.queries import shared_sql as sql
from mailwake.queries.common import BACKLOG_WINDOW, open_tables
from mailwake.scratch import new_scratch_path


def filter_activity_types(spark: SparkSession, folder: str) -> DataFrame:
    """Filter raw events to the five tracked activity types."""
    return events.filter_activity_types(open_tables(spark, folder).activity_feed)


FILTER_ACTIVITY_TYPES_SQL = f"SELECT * FROM activity_feed WHERE {sql.IS_TRACKED_TYPE}"


def filter_load_window(spark: SparkSession, folder: str) -> DataFrame:
    """Filter raw events to the backlog window, including events at exactly midnight on its end date."""
    feed_df = open_tables(spark, folder).activity_feed
    return events.filter_load_window(
        feed_df, "activity_ts", BACKLOG_WINDOW, inclusive_end=True
    )


FILTER_LOAD_WINDOW_SQL = "SELECT * FROM activity_feed WHERE activity_ts BETWEEN '2024-01-22' AND '2024-03-04'"


def validate_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Add a reject reason to each raw event, naming the first of its three IDs that is empty, if any."""
    return events.validate_activities(open_tables(spark, folder).activity_feed)


_EMPTY_ID_CASES = """
    WHEN coalesce(contact_id, '') IN ('', '0') THEN 'no_contact_id'
    WHEN coalesce(message_id, '') IN ('', '0') THEN 'no_message_id'
    WHEN coalesce(delivery_id, '') IN ('', '0') THEN 'no_delivery_id'"""

VALIDATE_ACTIVITIES_SQL = (
    f"SELECT *, CASE {_EMPTY_ID_CASES} END AS reject_reason FROM activity_feed"
)


def filter_hard_bounces(spark: SparkSession, folder: str) -> DataFrame:
    """Filter raw events to hard bounces and non-bounce events."""
    return events.filter_hard_bounces(open_tables(spark, folder).activity_feed)


FILTER_HARD_BOUNCES_SQL = f"SELECT * FROM activity_feed WHERE activity_type IS DISTINCT FROM 'bounce' OR {sql.IS_HARD_BOUNCE}"


def keep_addressable_bounces(spark: SparkSession, folder: str) -> DataFrame:
    """Drop raw bounce events for contacts that have no email value in the provider's profiles."""
    tables = open_tables(spark, folder)
    return events.keep_addressable_bounces(
        tables.activity_feed, tables.contact_profiles
    )


KEEP_ADDRESSABLE_BOUNCES_SQL = f"""
SELECT * FROM activity_feed WHERE activity_type IS DISTINCT FROM 'bounce' OR {sql.HAS_EMAIL}
"""


def attach_message_names(spark: SparkSession, folder: str) -> DataFrame:
    """Left join raw events to messages to add the message name."""
    tables = open_tables(spark, folder)
    return events.attach_message_names(tables.activity_feed, tables.messages)


ATTACH_MESSAGE_NAMES_SQL = (
    "SELECT * FROM activity_feed LEFT JOIN messages USING (message_id)"
)


def normalize_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize raw events of the tracked types to the warehouse schema."""
    return events.normalize_activities(
        events.filter_activity_types(open_tables(spark, folder).activity_feed)
    )


NORMALIZE_ACTIVITIES_SQL = f"""
SELECT seq AS id, contact_id, message_id, delivery_id, date_trunc('second', activity_ts) AS sent_at, {sql.COUNTER_COLUMNS},
       activity_type
FROM activity_feed WHERE {sql.IS_TRACKED_TYPE}
"""


def quarantine_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the raw events that loads reject, and return each with the first validation rule it fails."""
    tables = open_tables(spark, folder)
    rejected_df = quarantine_events(
        tables.activity_feed,
        tables.contact_profiles,
        new_scratch_path(spark, "quarantine"),
    )
    return rejected_df.select(
        "seq", "reject_reason", "activity_id", "activity_type", "contact_id"
    )


QUARANTINE_ACTIVITIES_SQL = f"""
SELECT seq,
       CASE WHEN ({sql.IS_TRACKED_TYPE}) IS NOT TRUE THEN 'untracked_type'
            WHEN activity_ts IS NULL OR activity_ts < '2000-01-01' THEN 'bad_time'
            {_EMPTY_ID_CASES}
            WHEN activity_type = 'bounce' AND NOT {sql.HAS_EMAIL} THEN 'bounce_without_email'
            WHEN activity_type = 'bounce' AND ({sql.IS_HARD_BOUNCE}) IS NOT TRUE THEN 'not_hard_bounce'
       END AS reject_reason,
       activity_id, activity_type, contact_id
FROM activity_feed WHERE reject_reason IS NOT NULL
"""


def dedupe_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stored events and report the number of copies of each."""
    deduped_df = events.dedupe_activities(open_tables(spark, folder).activities)
    return deduped_df.select("id", *events.EVENT_KEY, "message_name", "copies")


DEDUPE_ACTIVITIES_SQL = """
SELECT id, contact_id, message_id, delivery_id, activity_type, sent_at, message_name, count(*) OVER same AS copies
FROM activities
WINDOW same AS (PARTITION BY contact_id, message_id, delivery_id, activity_type, sent_at)
QUALIFY id = min(id) OVER same
"""

_ID_KINDS = ("contact", "message", "delivery")


def pack_activity_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each raw event's three IDs to binary and back to strings, and return both forms."""
    to_binary = {f"{kind}_id": f"{kind}_bin" for kind in _ID_KINDS}
    to_text = {f"{kind}_bin": f"{kind}_text" for kind in _ID_KINDS}
    packed_df = columns.convert_ids(
        open_tables(spark, folder).activity_feed, to_binary, to="binary"
    )
    return columns.convert_ids(packed_df, to_text, to="text").select(
        "seq", *to_binary.values(), *to_text.values()
    )


PACK_ACTIVITY_IDS_SQL = r"""
WITH digits AS (
    SELECT seq, nullif(regexp_extract(lower(replace(COLUMNS('(contact|message|delivery)_id'), '-', '')),
                                      '^([0-9a-f]{32}|[0-9a-f]{36})$'), '')
    FROM activity_feed)
SELECT seq, unhex(contact_id) AS contact_bin, unhex(message_id) AS message_bin, unhex(delivery_id) AS delivery_bin,
       coalesce(try_cast(contact_id AS UUID)::VARCHAR, contact_id) AS contact_text,
       coalesce(try_cast(message_id AS UUID)::VARCHAR, message_id) AS message_text,
       coalesce(try_cast(delivery_id AS UUID)::VARCHAR, delivery_id) AS delivery_text
FROM digits
"""
